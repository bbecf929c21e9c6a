-- Daily generation, spill and availability of hydro, bioenergy and geothermal plants (GWh).
, d AS (
    SELECT model, category, region, CAST(timestamp AS DATE) AS day,
           coalesce(sum(value) FILTER (WHERE property = 'Generation'), 0) / 1000 AS generation_gwh,
           coalesce(sum(value) FILTER (WHERE property = 'Min Energy Violation'), 0) / 1000 AS spill_gwh
    FROM fi WHERE object = 'generators' AND category IN ('Hydro', 'Bioenergy', 'Geothermal') AND region IS NOT NULL
    GROUP BY ALL
)
SELECT model, category, region, day, generation_gwh, spill_gwh, generation_gwh + spill_gwh AS available_gwh FROM d
