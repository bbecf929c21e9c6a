-- Hourly demand before load shedding: customer load plus unserved energy (MW).
, reg AS (SELECT DISTINCT model, region FROM fi WHERE object = 'regions' AND region IS NOT NULL),
v AS (
    SELECT model, region, timestamp,
           sum(value) FILTER (WHERE property IN ('Customer Load', 'Unserved Energy')) AS x
    FROM fi WHERE object = 'regions' GROUP BY ALL
),
d AS (
    SELECT g.model, r.region, g.timestamp, coalesce(v.x, 0) AS customer_load_mw
    FROM grid g JOIN reg r USING (model) LEFT JOIN v USING (model, region, timestamp)
)
SELECT model, region, timestamp, customer_load_mw FROM d
UNION ALL
SELECT model, 'Overall', timestamp, sum(customer_load_mw) FROM d GROUP BY model, timestamp
