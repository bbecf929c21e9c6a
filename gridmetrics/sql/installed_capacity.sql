-- Installed capacity (MW) per region and technology, batteries by power rating, with totals.
, d AS (
    SELECT model, region, category,
           coalesce(sum(value) FILTER (WHERE (weo_tech IS DISTINCT FROM 'Battery' AND property = 'Installed Capacity')
                                        OR (weo_tech = 'Battery' AND property = 'Generation Capacity')), 0) AS capacity_mw
    FROM fa WHERE object IN ('generators', 'batteries') AND region IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT model, region, category, capacity_mw FROM d
UNION ALL SELECT model, 'Overall', category, sum(capacity_mw) FROM d GROUP BY ALL
UNION ALL SELECT model, region, 'Total', sum(capacity_mw) FROM d GROUP BY ALL
UNION ALL SELECT model, 'Overall', 'Total', sum(capacity_mw) FROM d GROUP BY ALL
