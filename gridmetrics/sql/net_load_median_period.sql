-- The hour whose system net load sits closest to the middle of its distribution.
, s AS (SELECT model, timestamp, cl - av AS v FROM net_areas WHERE region = 'Overall'),
r AS (
    SELECT model, timestamp, v,
           (rank() OVER (PARTITION BY model ORDER BY v) + (count(*) OVER (PARTITION BY model, v) - 1) / 2.0)
             / count(*) OVER (PARTITION BY model) AS pr
    FROM s
)
SELECT model, arg_min(timestamp, (abs(pr - 0.5), timestamp)) AS at, arg_min(v, (abs(pr - 0.5), timestamp)) AS value_mw
FROM r GROUP BY model
