-- Hourly spare capacity above load per region, in MW and relative to load.
, d AS (
    SELECT g.model, f.region, g.timestamp,
           coalesce(s.ga, 0) AS ga, coalesce(s.load, 0) AS load
    FROM grid g JOIN area_flags f ON f.model = g.model
    LEFT JOIN (
        SELECT model, region, timestamp,
               sum(value) FILTER (WHERE object = 'generators' AND property = 'Available Capacity') AS ga,
               sum(value) FILTER (WHERE object = 'regions' AND property = 'Load') AS load
        FROM fi WHERE region IS NOT NULL GROUP BY ALL
    ) s ON s.model = g.model AND s.region = f.region AND s.timestamp = g.timestamp
)
SELECT model, region, timestamp, ga - load AS reserve_mw, CASE WHEN load = 0 THEN NULL ELSE (ga - load) / load END AS margin
FROM d
