-- Annual capacity factor per technology and region (fraction); 2040 has 366 days.
, d AS (
    SELECT model, region, category,
           coalesce(sum(value) FILTER (WHERE property = 'Generation'), 0) AS g,
           coalesce(sum(value) FILTER (WHERE (weo_tech IS DISTINCT FROM 'Battery' AND property = 'Installed Capacity')
                                        OR (weo_tech = 'Battery' AND property = 'Generation Capacity')), 0) AS c
    FROM fa WHERE object IN ('generators', 'batteries') AND region IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
),
a AS (
    SELECT model, region, category, g, c FROM d
    UNION ALL SELECT model, 'Overall', category, sum(g), sum(c) FROM d GROUP BY ALL
)
SELECT model, category, region,
       CASE WHEN c = 0 THEN 0 ELSE g / (c / 1000 * 24 * 366) END AS capacity_factor
FROM a
