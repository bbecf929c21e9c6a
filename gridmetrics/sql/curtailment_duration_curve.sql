-- Duration curve of system-wide hourly VRE curtailment.
, s AS (
    SELECT g.model, g.timestamp, coalesce(a.x, 0) AS curtailed_mw
    FROM grid g LEFT JOIN (
        SELECT model, timestamp,
               coalesce(sum(value) FILTER (WHERE property = 'Available Capacity'), 0)
               - coalesce(sum(value) FILTER (WHERE property = 'Generation'), 0) AS x
        FROM fi WHERE object = 'generators' AND category IN ('Solar', 'Wind') GROUP BY ALL
    ) a USING (model, timestamp)
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY curtailed_mw DESC, timestamp) - 1 AS rank, curtailed_mw FROM s
