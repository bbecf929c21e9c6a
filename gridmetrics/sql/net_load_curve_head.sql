-- The top one percent of each scenario's system net load duration curve.
, c AS (
    SELECT model, row_number() OVER (PARTITION BY model ORDER BY cl - av DESC, timestamp) - 1 AS rank,
           cl - av AS value_mw, count(*) OVER (PARTITION BY model) AS n
    FROM net_areas WHERE region = 'Overall'
)
SELECT model, rank, (rank + 1) / ceil(n * 0.01) * 0.01 AS x, value_mw
FROM c WHERE rank < ceil(n * 0.01)
