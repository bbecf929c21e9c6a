-- Each scenario's total CO2 beside the target of the year named in the scenario.
, t AS (
    SELECT s.model, s.raw_model AS raw_name, coalesce(sum(c.co2_t), 0) / 1e6 AS co2_mt
    FROM r_scen s LEFT JOIN co2_gen c ON c.model = s.model AND c.region IS NOT NULL AND c.category IS NOT NULL
    GROUP BY ALL
)
SELECT t.model, t.raw_name, t.co2_mt,
       coalesce(arg_max(k.target_mt, k.year) FILTER (WHERE contains(t.raw_name, CAST(k.year AS VARCHAR))), 0) AS target_mt
FROM t CROSS JOIN co2_targets k GROUP BY ALL
