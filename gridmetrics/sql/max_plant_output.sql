-- Largest hourly output of any single plant per region and technology (MW).
SELECT model, region, category, max(value) AS max_mw
FROM fi WHERE object IN ('generators', 'batteries') AND property = 'Generation'
  AND region IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
