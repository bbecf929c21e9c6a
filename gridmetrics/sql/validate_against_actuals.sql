-- Modelled capacity and generation beside input plant capacity and recorded generation, per technology.
SELECT 'model_capacity' AS source, model, weo_tech AS technology,
       sum(value) FILTER (WHERE (weo_tech IS DISTINCT FROM 'Battery' AND property = 'Installed Capacity')
                          OR (weo_tech = 'Battery' AND property = 'Generation Capacity')) AS value
FROM fa WHERE object IN ('generators', 'batteries') GROUP BY ALL
UNION ALL
SELECT 'model_generation', model, weo_tech, sum(value) FILTER (WHERE property = 'Generation')
FROM fa WHERE object IN ('generators', 'batteries') GROUP BY ALL
UNION ALL
SELECT 'input_capacity_2025', NULL, validation_tech, sum(unit_size_mw * units_2025) FROM plant_register GROUP BY ALL
UNION ALL
SELECT 'input_capacity_2025_existing', NULL, validation_tech, sum(unit_size_mw * units_2025)
FROM plant_register WHERE built_before_2025 = 'Y' GROUP BY ALL
UNION ALL
SELECT 'input_capacity_2030', NULL, validation_tech, sum(unit_size_mw * units_2030) FROM plant_register GROUP BY ALL
UNION ALL
SELECT 'historical_generation', NULL, tech, sum(gwh) FROM historical_generation GROUP BY ALL
