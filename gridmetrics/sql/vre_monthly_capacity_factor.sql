-- Monthly VRE generation and availability per MW installed and as capacity factors.
, cap AS (
    SELECT model, category, sum(value) FILTER (WHERE property = 'Installed Capacity') AS capacity_mw
    FROM fa WHERE object = 'generators' AND category IN ('Solar', 'Wind') AND region IS NOT NULL GROUP BY ALL
),
hours AS (SELECT model, last_day(timestamp) AS month, count(*) AS h FROM grid GROUP BY ALL),
m AS (
    SELECT model, category, last_day(timestamp) AS month,
           coalesce(sum(value) FILTER (WHERE property = 'Generation'), 0) / 1000 AS generation_gwh,
           coalesce(sum(value) FILTER (WHERE property = 'Available Capacity'), 0) / 1000 AS available_gwh
    FROM fi WHERE object = 'generators' AND category IN ('Solar', 'Wind') AND region IS NOT NULL GROUP BY ALL
)
SELECT m.model, m.category, m.month, m.generation_gwh, m.available_gwh,
       CASE WHEN coalesce(c.capacity_mw, 0) = 0 THEN NULL ELSE m.generation_gwh / c.capacity_mw END AS gwh_per_mw,
       CASE WHEN coalesce(c.capacity_mw, 0) = 0 THEN NULL ELSE m.generation_gwh * 1000 / (c.capacity_mw * h.h) END AS cf,
       CASE WHEN coalesce(c.capacity_mw, 0) = 0 THEN NULL ELSE m.available_gwh * 1000 / (c.capacity_mw * h.h) END AS av_cf
FROM m LEFT JOIN cap c ON c.model = m.model AND c.category = m.category
JOIN hours h ON h.model = m.model AND h.month = m.month
