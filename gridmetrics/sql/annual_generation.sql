-- Annual generation (GWh) per region and technology, zero-filled, with totals.
, g AS (
    SELECT model, region, category, sum(value) FILTER (WHERE property = 'Generation') AS x
    FROM fa WHERE object IN ('generators', 'batteries') AND region IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
),
regs AS (SELECT DISTINCT region FROM g),
cats AS (SELECT DISTINCT category FROM g),
models AS (SELECT DISTINCT model FROM g),
d AS (
    SELECT m.model, r.region, c.category, coalesce(g.x, 0) AS generation_gwh
    FROM models m CROSS JOIN regs r CROSS JOIN cats c
    LEFT JOIN g ON g.model = m.model AND g.region = r.region AND g.category = c.category
)
SELECT model, region, category, generation_gwh FROM d
UNION ALL SELECT model, 'Overall', category, sum(generation_gwh) FROM d GROUP BY ALL
UNION ALL SELECT model, region, 'Total', sum(generation_gwh) FROM d GROUP BY ALL
UNION ALL SELECT model, 'Overall', 'Total', sum(generation_gwh) FROM d GROUP BY ALL
