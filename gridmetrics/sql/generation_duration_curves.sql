-- Duration curve of each technology's hourly output, absolute and relative to installed capacity.
, cats AS (SELECT DISTINCT model, category FROM fi WHERE object IN ('generators', 'batteries') AND category IS NOT NULL),
v AS (
    SELECT model, category, timestamp, sum(value) FILTER (WHERE property = 'Generation') AS x
    FROM fi WHERE object IN ('generators', 'batteries') AND category IS NOT NULL GROUP BY ALL
),
s AS (
    SELECT g.model, c.category, g.timestamp, coalesce(v.x, 0) AS generation_mw
    FROM grid g JOIN cats c USING (model)
    LEFT JOIN v ON v.model = g.model AND v.category = c.category AND v.timestamp = g.timestamp
),
cap AS (
    SELECT model, category,
           coalesce(sum(value) FILTER (WHERE (weo_tech IS DISTINCT FROM 'Battery' AND property = 'Installed Capacity')
                                        OR (weo_tech = 'Battery' AND property = 'Generation Capacity')), 0) AS c
    FROM fa WHERE object IN ('generators', 'batteries') AND region IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT s.model, s.category,
       row_number() OVER (PARTITION BY s.model, s.category ORDER BY s.generation_mw DESC, s.timestamp) - 1 AS rank,
       s.generation_mw,
       CASE WHEN coalesce(cap.c, 0) = 0 THEN NULL ELSE s.generation_mw / cap.c END AS normalised
FROM s LEFT JOIN cap ON cap.model = s.model AND cap.category = s.category
