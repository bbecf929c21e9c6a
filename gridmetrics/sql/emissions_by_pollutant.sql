-- Annual emissions from generators per pollutant (Mt).
SELECT model, split_part(parent, '_', 1) AS pollutant, sum(value) / 1e6 AS emissions_mt
FROM far WHERE object = 'emissions_generators' GROUP BY ALL
