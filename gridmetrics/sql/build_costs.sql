-- Annualised build cost of new capacity per technology (million USD), all-zero rows left out.
, b AS (
    SELECT model, category, coalesce(sum(value) FILTER (WHERE property = 'Annualized Build Cost'), 0) / 1e3 AS build_cost_musd
    FROM fa WHERE object IN ('generators', 'batteries') AND category IS NOT NULL GROUP BY ALL
)
SELECT model, category, build_cost_musd FROM b
WHERE category IN (SELECT category FROM b GROUP BY category HAVING max(abs(build_cost_musd)) > 0)
  AND model IN (SELECT model FROM b GROUP BY model HAVING max(abs(build_cost_musd)) > 0)
