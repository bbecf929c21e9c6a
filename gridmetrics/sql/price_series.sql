-- Hourly unweighted mean price per region and for the system.
, p AS (SELECT model, region, timestamp, value FROM fi WHERE object = 'regions' AND property = 'Price' AND region IS NOT NULL AND value IS NOT NULL)
SELECT model, region, timestamp, avg(value) AS price FROM p GROUP BY ALL
UNION ALL
SELECT model, 'Overall', timestamp, avg(value) FROM p GROUP BY model, timestamp
