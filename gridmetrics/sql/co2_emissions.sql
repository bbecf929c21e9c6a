-- Annual CO2 from generators per region and technology, with totals.
, c AS (SELECT * FROM co2_gen WHERE region IS NOT NULL AND category IS NOT NULL),
a AS (
    SELECT * FROM c
    UNION ALL SELECT model, 'Overall', category, sum(co2_t) FROM c GROUP BY ALL
    UNION ALL SELECT model, region, 'Total', sum(co2_t) FROM c GROUP BY ALL
    UNION ALL SELECT model, 'Overall', 'Total', sum(co2_t) FROM c GROUP BY ALL
)
SELECT model, region, category, co2_t, co2_t / 1e6 AS co2_mt FROM a
