-- Annual generation and capacity of each plant in each scenario, 0 where absent.
, p AS (
    SELECT model, name,
           sum(value) FILTER (WHERE property = 'Generation') AS g,
           sum(value) FILTER (WHERE (weo_tech IS DISTINCT FROM 'Battery' AND property = 'Installed Capacity')
                                 OR (weo_tech = 'Battery' AND property = 'Generation Capacity')) AS c
    FROM fa WHERE object IN ('generators', 'batteries') GROUP BY ALL
),
models AS (SELECT DISTINCT model FROM fa),
names AS (SELECT DISTINCT name FROM p)
SELECT m.model, n.name, coalesce(p.g, 0) AS generation_gwh, coalesce(p.c, 0) AS capacity_mw
FROM models m CROSS JOIN names n LEFT JOIN p ON p.model = m.model AND p.name = n.name
