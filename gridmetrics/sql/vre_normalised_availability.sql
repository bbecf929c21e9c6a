-- Daily VRE availability relative to installed VRE capacity.
, cap AS (
    SELECT model, category, region, sum(value) FILTER (WHERE property = 'Installed Capacity') AS capacity_mw
    FROM fa WHERE object = 'generators' AND category IN ('Solar', 'Wind') GROUP BY ALL
),
d AS (
    SELECT model, category, region, CAST(timestamp AS DATE) AS day,
           coalesce(sum(value) FILTER (WHERE property = 'Available Capacity'), 0) / 1000 AS available_gwh
    FROM fi WHERE object = 'generators' AND category IN ('Solar', 'Wind') AND region IS NOT NULL GROUP BY ALL
)
SELECT d.model, d.category, d.region, d.day, cap.capacity_mw,
       CASE WHEN coalesce(cap.capacity_mw, 0) = 0 THEN 0 ELSE d.available_gwh * 1000 / (cap.capacity_mw * 24) END AS normalised
FROM d LEFT JOIN cap ON cap.model = d.model AND cap.category = d.category AND cap.region = d.region
