-- Minimum, quartiles, median and maximum of system net load, with when each occurs.
, s AS (SELECT model, timestamp, cl - av AS v FROM net_areas WHERE region = 'Overall'),
p AS (
    SELECT model, v, row_number() OVER (PARTITION BY model ORDER BY v, timestamp) - 1 AS pos,
           count(*) OVER (PARTITION BY model) AS n
    FROM s
),
q AS (
    SELECT model, 'min' AS metric, min(v) AS value_mw FROM s GROUP BY model
    UNION ALL SELECT model, 'max', max(v) FROM s GROUP BY model
    UNION ALL SELECT model, 'q25', v FROM p WHERE pos = floor(0.25 * (n - 1))
    UNION ALL SELECT model, 'median', v FROM p WHERE pos = floor(0.5 * (n - 1))
    UNION ALL SELECT model, 'q75', v FROM p WHERE pos = floor(0.75 * (n - 1))
)
SELECT q.model, q.metric, q.value_mw, min(s.timestamp) AS at
FROM q JOIN s ON s.model = q.model AND s.v = q.value_mw GROUP BY ALL
