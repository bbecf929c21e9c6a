-- Minimum, maximum and mean of system available capacity, and its daily minimum.
, s AS (
    SELECT g.model, g.timestamp, coalesce(a.x, 0) AS av
    FROM grid g LEFT JOIN (
        SELECT model, timestamp, sum(value) FILTER (WHERE (object = 'generators' AND property = 'Available Capacity')
                                                   OR (object = 'batteries' AND property = 'Generation Capacity')) AS x
        FROM fi GROUP BY ALL
    ) a USING (model, timestamp)
)
SELECT model, CAST(NULL AS DATE) AS day, min(av) AS min_mw, max(av) AS max_mw, avg(av) AS mean_mw FROM s GROUP BY model
UNION ALL
SELECT model, CAST(timestamp AS DATE), min(av), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM s GROUP BY ALL
