-- Daily unserved energy (GWh) and its largest hourly value (MW) per region and system.
, reg AS (SELECT DISTINCT model, region FROM fi WHERE object = 'regions' AND region IS NOT NULL),
v AS (
    SELECT model, region, timestamp, sum(value) FILTER (WHERE property = 'Unserved Energy') AS x
    FROM fi WHERE object = 'regions' GROUP BY ALL
),
d AS (
    SELECT g.model, r.region, g.timestamp, coalesce(v.x, 0) AS use_mw
    FROM grid g JOIN reg r USING (model) LEFT JOIN v USING (model, region, timestamp)
),
a AS (
    SELECT model, region, timestamp, use_mw FROM d
    UNION ALL
    SELECT model, 'Overall', timestamp, sum(use_mw) FROM d GROUP BY model, timestamp
)
SELECT model, region, CAST(timestamp AS DATE) AS day, sum(use_mw) / 1000 AS use_gwh, max(use_mw) AS max_use_mw
FROM a GROUP BY ALL
