-- Daily available, generated and curtailed VRE energy per technology and region (GWh).
, d AS (
    SELECT model, category, region, CAST(timestamp AS DATE) AS day,
           coalesce(sum(value) FILTER (WHERE property = 'Available Capacity'), 0) / 1000 AS available_gwh,
           coalesce(sum(value) FILTER (WHERE property = 'Generation'), 0) / 1000 AS generation_gwh
    FROM fi WHERE object = 'generators' AND category IN ('Solar', 'Wind') AND region IS NOT NULL GROUP BY ALL
)
SELECT model, category, region, day, available_gwh, generation_gwh, available_gwh - generation_gwh AS curtailed_gwh FROM d
