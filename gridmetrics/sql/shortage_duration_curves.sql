-- Duration curves of system unserved energy and of capacity shortage.
, s AS (
    SELECT g.model, g.timestamp, coalesce(a.use, 0) AS use, coalesce(a.use, 0) + coalesce(a.res, 0) AS shortage
    FROM grid g LEFT JOIN (
        SELECT model, timestamp,
               sum(value) FILTER (WHERE object = 'regions' AND property = 'Unserved Energy') AS use,
               sum(value) FILTER (WHERE object = 'reserves' AND property = 'Shortage') AS res
        FROM fi GROUP BY ALL
    ) a USING (model, timestamp)
),
v AS (SELECT * FROM s UNPIVOT (value_mw FOR variant IN (use, shortage)))
SELECT model, variant, row_number() OVER (PARTITION BY model, variant ORDER BY value_mw DESC, timestamp) - 1 AS rank, value_mw
FROM v
