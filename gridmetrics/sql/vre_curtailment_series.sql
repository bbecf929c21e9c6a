-- Hourly available and dispatched VRE output and curtailment per region and technology (MW).
, reg AS (SELECT model, region FROM area_flags WHERE has_regions),
v AS (
    SELECT model, region, category, timestamp,
           sum(value) FILTER (WHERE property = 'Available Capacity') AS av,
           sum(value) FILTER (WHERE property = 'Generation') AS gen
    FROM fi WHERE object = 'generators' AND category IN ('Solar', 'Wind') GROUP BY ALL
),
d AS (
    SELECT g.model, r.region, c.category, g.timestamp, coalesce(v.av, 0) AS available_mw, coalesce(v.gen, 0) AS generation_mw
    FROM grid g JOIN reg r USING (model) CROSS JOIN (VALUES ('Solar'), ('Wind')) c(category)
    LEFT JOIN v ON v.model = g.model AND v.region = r.region AND v.category = c.category AND v.timestamp = g.timestamp
),
a AS (
    SELECT * FROM d
    UNION ALL SELECT model, 'Overall', category, timestamp, sum(available_mw), sum(generation_mw) FROM d GROUP BY ALL
)
SELECT model, region, category, timestamp, available_mw, generation_mw, available_mw - generation_mw AS curtailed_mw FROM a
