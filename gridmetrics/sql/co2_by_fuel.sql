-- Annual CO2 per fuel category, from emission-fuel relations.
SELECT model, category, sum(value) AS co2_t
FROM far WHERE object = 'emissions_fuels' AND contains(parent, 'CO2') GROUP BY ALL
