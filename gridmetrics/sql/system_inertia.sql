-- Hourly system inertia by technology, by region and in total, with the total's daily minimum.
, p AS (
    SELECT model, name, timestamp, any_value(category) AS category, any_value(region) AS region,
           any_value(value) FILTER (WHERE property = 'Units') AS units,
           any_value(value) FILTER (WHERE property = 'Units Generating') AS gen,
           any_value(value) FILTER (WHERE property = 'Installed Capacity') AS cap,
           bool_or(property = 'Units') AND bool_or(property = 'Units Generating')
               AND bool_or(property = 'Installed Capacity') AS complete,
           any_value(inertia_low) AS lo, any_value(inertia_hi) AS hi
    FROM fi WHERE object = 'generators' GROUP BY model, name, timestamp
),
i AS (
    SELECT model, category, region, timestamp,
           CASE WHEN units = 0 THEN NULL ELSE gen / units * cap * lo END AS il,
           CASE WHEN units = 0 THEN NULL ELSE gen / units * cap * hi END AS ih
    FROM p WHERE complete
),
t AS (SELECT model, timestamp, sum(il) AS il, sum(ih) AS ih FROM i GROUP BY ALL)
SELECT model, 'category' AS group_by, category AS group_value, timestamp, sum(il) AS inertia_low, sum(ih) AS inertia_high,
       CAST(NULL AS DOUBLE) AS daily_min_low
FROM i WHERE category IS NOT NULL GROUP BY ALL
UNION ALL
SELECT model, 'region', region, timestamp, sum(il), sum(ih), CAST(NULL AS DOUBLE) FROM i WHERE region IS NOT NULL GROUP BY ALL
UNION ALL
SELECT model, 'total', CAST(NULL AS VARCHAR), timestamp, il, ih,
       min(il) OVER (PARTITION BY model, CAST(timestamp AS DATE)) FROM t
