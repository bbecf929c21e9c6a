-- Undiscounted cost per MWh generated per technology (USD/MWh).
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
g AS (
    SELECT model, category, coalesce(sum(value) FILTER (WHERE property = 'Generation'), 0) AS g
    FROM fa WHERE object IN ('generators', 'batteries') AND category IS NOT NULL GROUP BY ALL
)
SELECT coalesce(c.model, g.model) AS model, coalesce(c.category, g.category) AS category,
       CASE WHEN coalesce(g.g, 0) = 0 THEN NULL ELSE 1000 * coalesce(c.c, 0) / g.g END AS lcoe_usd_per_mwh
FROM c FULL JOIN g ON c.model = g.model AND c.category = g.category
