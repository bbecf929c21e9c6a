-- One- and three-hour change of each technology's output per region and system.
, regs AS (SELECT DISTINCT model, region FROM fi WHERE object IN ('generators', 'batteries') AND region IS NOT NULL),
cats AS (SELECT DISTINCT model, category FROM fi WHERE object IN ('generators', 'batteries') AND category IS NOT NULL),
v AS (
    SELECT model, region, category, timestamp, sum(value) FILTER (WHERE property = 'Generation') AS x
    FROM fi WHERE object IN ('generators', 'batteries') AND region IS NOT NULL AND category IS NOT NULL GROUP BY ALL
),
d AS (
    SELECT g.model, r.region, c.category, g.timestamp, coalesce(v.x, 0) AS x
    FROM grid g JOIN regs r USING (model) JOIN cats c USING (model)
    LEFT JOIN v ON v.model = g.model AND v.region = r.region AND v.category = c.category AND v.timestamp = g.timestamp
),
a AS (SELECT * FROM d UNION ALL SELECT model, 'Overall', category, timestamp, sum(x) FROM d GROUP BY model, category, timestamp)
SELECT model, region, category, timestamp,
       CASE WHEN row_number() OVER w <= 1 THEN 0 ELSE x - lag(x, 1) OVER w END AS ramp1_mw,
       CASE WHEN row_number() OVER w <= 3 THEN 0 ELSE x - lag(x, 3) OVER w END AS ramp3_mw
FROM a WINDOW w AS (PARTITION BY model, region, category ORDER BY timestamp)
