-- Hourly capacity shortage (reserve shortage plus unserved energy) with monthly and whole-run maxima.
, s AS (
    SELECT g.model, g.timestamp, coalesce(a.x, 0) AS shortage_mw
    FROM grid g LEFT JOIN (
        SELECT model, timestamp,
               sum(value) FILTER (WHERE (object = 'reserves' AND property = 'Shortage')
                                  OR (object = 'regions' AND property = 'Unserved Energy')) AS x
        FROM fi GROUP BY ALL
    ) a USING (model, timestamp)
)
SELECT model, 'interval' AS grain, timestamp AS period, shortage_mw FROM s
UNION ALL
SELECT model, 'month', CAST(last_day(timestamp) AS TIMESTAMP), max(shortage_mw) FROM s GROUP BY ALL
UNION ALL
SELECT model, 'all', CAST(NULL AS TIMESTAMP), max(shortage_mw) FROM s GROUP BY model
