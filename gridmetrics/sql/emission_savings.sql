-- CO2 savings by technology and by region, and pollutant savings, of every scenario against every other.
, c AS (SELECT * FROM co2_gen WHERE region IS NOT NULL AND category IS NOT NULL),
items AS (
    SELECT model, 'category' AS dimension, category AS key_value, sum(co2_t) AS v FROM c GROUP BY ALL
    UNION ALL SELECT model, 'region', region, sum(co2_t) FROM c GROUP BY ALL
    UNION ALL SELECT model, 'pollutant', split_part(parent, '_', 1), sum(value) / 1e6
    FROM far WHERE object = 'emissions_generators' GROUP BY ALL
),
tot AS (SELECT model, sum(co2_t) AS t FROM c GROUP BY model),
models AS (SELECT DISTINCT model FROM items),
pairs AS (SELECT a.model AS ref, b.model AS model FROM models a JOIN models b ON a.model <> b.model),
keys AS (
    SELECT DISTINCT p.ref, p.model, i.dimension, i.key_value
    FROM pairs p JOIN items i ON i.model = p.ref OR i.model = p.model
)
SELECT k.ref, k.model, k.dimension, k.key_value, coalesce(r.v, 0) - coalesce(m.v, 0) AS saving,
       CASE WHEN k.dimension = 'pollutant'
            THEN CASE WHEN coalesce(r.v, 0) = 0 THEN NULL ELSE (coalesce(r.v, 0) - coalesce(m.v, 0)) / r.v END
            ELSE CASE WHEN coalesce(t.t, 0) = 0 THEN NULL ELSE (coalesce(r.v, 0) - coalesce(m.v, 0)) / t.t END END AS saving_rel
FROM keys k
LEFT JOIN items r ON r.model = k.ref AND r.dimension = k.dimension AND r.key_value = k.key_value
LEFT JOIN items m ON m.model = k.model AND m.dimension = k.dimension AND m.key_value = k.key_value
LEFT JOIN tot t ON t.model = k.ref
