-- Hourly curtailment of VRE with spill of hydro, bioenergy and geothermal per technology and region (MW).
SELECT model, category, region, timestamp,
       CASE WHEN category IN ('Solar', 'Wind')
            THEN coalesce(sum(value) FILTER (WHERE property = 'Available Capacity'), 0)
                 - coalesce(sum(value) FILTER (WHERE property = 'Generation'), 0)
            ELSE coalesce(sum(value) FILTER (WHERE property = 'Min Energy Violation'), 0) END AS curtailed_mw
FROM fi WHERE object = 'generators' AND region IS NOT NULL
  AND category IN ('Solar', 'Wind', 'Hydro', 'Bioenergy', 'Geothermal')
GROUP BY model, category, region, timestamp
