-- Change of each scenario's annual generation by technology against the first scenario.
, g AS (
    SELECT model, category, sum(value) FILTER (WHERE property = 'Generation') AS x
    FROM fa WHERE object IN ('generators', 'batteries') AND region IS NOT NULL AND category IS NOT NULL GROUP BY ALL
),
cats AS (SELECT DISTINCT category FROM g),
models AS (SELECT DISTINCT model FROM g),
d AS (
    SELECT m.model, c.category, coalesce(g.x, 0) AS v
    FROM models m CROSS JOIN cats c LEFT JOIN g ON g.model = m.model AND g.category = c.category
),
a AS (SELECT * FROM d UNION ALL SELECT model, 'Total', sum(v) FROM d GROUP BY model),
ref AS (SELECT category, v AS rv FROM a WHERE model = (SELECT min(model) FROM models))
SELECT a.model, a.category, a.v - coalesce(ref.rv, 0) AS delta_gwh,
       CASE WHEN coalesce(ref.rv, 0) = 0 THEN 0 ELSE (a.v - ref.rv) / ref.rv END AS delta_rel
FROM a LEFT JOIN ref ON ref.category = a.category
