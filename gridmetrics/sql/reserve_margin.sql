-- Hourly system reserve margin relative to the day's peak load, and its daily minimum.
, s AS (
    SELECT g.model, g.timestamp, coalesce(a.av, 0) AS av, coalesce(a.load, 0) AS load
    FROM grid g LEFT JOIN (
        SELECT model, timestamp,
               sum(value) FILTER (WHERE (object = 'generators' AND property = 'Available Capacity')
                                  OR (object = 'batteries' AND property = 'Generation Capacity')) AS av,
               sum(value) FILTER (WHERE object = 'regions' AND property = 'Load') AS load
        FROM fi GROUP BY ALL
    ) a USING (model, timestamp)
),
m AS (
    SELECT model, timestamp,
           CASE WHEN max(load) OVER (PARTITION BY model, CAST(timestamp AS DATE)) = 0 THEN NULL
                ELSE (av - load) / max(load) OVER (PARTITION BY model, CAST(timestamp AS DATE)) END AS margin
    FROM s
)
SELECT model, timestamp, margin, min(margin) OVER (PARTITION BY model, CAST(timestamp AS DATE)) AS daily_min_margin FROM m
