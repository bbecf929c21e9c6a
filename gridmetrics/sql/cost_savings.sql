-- Cost savings of every scenario against every other, per technology (million USD).
, capex AS (
    SELECT f.model, f.category,
           coalesce(sum(f.value * coalesce(e.capex, 0)) FILTER (WHERE f.property = 'Installed Capacity'), 0) / 1e3 AS c
    FROM fa f JOIN ent e ON e.object = f.object AND e.name = f.name
    WHERE f.object IN ('generators', 'batteries') AND f.region IS NOT NULL AND f.category IS NOT NULL
    GROUP BY ALL
),
c AS (
    SELECT model, category, sum(c) AS c FROM (
        SELECT model, category, cost_musd AS c FROM opex UNION ALL SELECT model, category, c FROM capex
    ) GROUP BY ALL
),
models AS (SELECT DISTINCT model FROM c),
pairs AS (SELECT a.model AS ref, b.model AS model FROM models a JOIN models b ON a.model <> b.model),
keys AS (
    SELECT DISTINCT p.ref, p.model, c.category FROM pairs p JOIN c ON c.model = p.ref OR c.model = p.model
),
tot AS (SELECT model, sum(c) AS t FROM c GROUP BY model)
SELECT k.ref, k.model, k.category, coalesce(r.c, 0) - coalesce(m.c, 0) AS saving_musd,
       CASE WHEN coalesce(t.t, 0) = 0 THEN NULL ELSE (coalesce(r.c, 0) - coalesce(m.c, 0)) / t.t END AS saving_rel
FROM keys k
LEFT JOIN c r ON r.model = k.ref AND r.category = k.category
LEFT JOIN c m ON m.model = k.model AND m.category = k.category
LEFT JOIN tot t ON t.model = k.ref
