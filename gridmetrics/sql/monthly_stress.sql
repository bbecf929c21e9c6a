-- Each month's highest unserved energy and lowest available capacity, with when they occur.
, s AS (
    SELECT g.model, g.timestamp, coalesce(a.use, 0) AS use, coalesce(a.av, 0) AS av
    FROM grid g LEFT JOIN (
        SELECT model, timestamp,
               sum(value) FILTER (WHERE object = 'regions' AND property = 'Unserved Energy') AS use,
               sum(value) FILTER (WHERE (object = 'generators' AND property = 'Available Capacity')
                                  OR (object = 'batteries' AND property = 'Generation Capacity')) AS av
        FROM fi GROUP BY ALL
    ) a USING (model, timestamp)
)
SELECT model, CAST(date_trunc('month', timestamp) AS DATE) AS month, 'max_use' AS metric,
       max(use) AS value, arg_min(timestamp, (-use, timestamp)) AS at
FROM s GROUP BY model, month
UNION ALL
SELECT model, CAST(date_trunc('month', timestamp) AS DATE), 'min_available',
       min(av), arg_min(timestamp, (av, timestamp))
FROM s GROUP BY model, CAST(date_trunc('month', timestamp) AS DATE)
