-- Hourly available and provided spinning and regulating reserve per reserve type and technology (MW).
SELECT model, parent_type AS reserve_type, capacity_category, category, timestamp,
       coalesce(sum(value) FILTER (WHERE property = 'Available Response'), 0) AS available_mw,
       coalesce(sum(value) FILTER (WHERE property = 'Provision'), 0) AS provision_mw
FROM fir WHERE object LIKE 'reserves%' AND parent_type IN ('Spinning', 'Regulating')
  AND capacity_category IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
