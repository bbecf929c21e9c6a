-- Annual total system costs: operating costs plus annualised investment (million USD).
, capex AS (
    SELECT f.model, f.region, f.category, 'Capex' AS component,
           coalesce(sum(f.value * coalesce(e.capex, 0)) FILTER (WHERE f.property = 'Installed Capacity'), 0) / 1e3 AS cost_musd
    FROM fa f JOIN ent e ON e.object = f.object AND e.name = f.name
    WHERE f.object IN ('generators', 'batteries') AND f.region IS NOT NULL AND f.category IS NOT NULL
    GROUP BY ALL
)
SELECT model, region, category, component, cost_musd FROM opex
UNION ALL SELECT * FROM capex
