-- How much load shifting lowers the top 100 points of the system net load curve.
, o AS (
    SELECT model, row_number() OVER (PARTITION BY model ORDER BY nat + flex - av DESC, timestamp) - 1 AS rank,
           nat + flex - av AS v
    FROM net_areas WHERE region = 'Overall'
),
n AS (
    SELECT model, row_number() OVER (PARTITION BY model ORDER BY cl - av DESC, timestamp) - 1 AS rank, cl - av AS v
    FROM net_areas WHERE region = 'Overall'
)
SELECT o.model, avg(o.v - n.v) AS reduction_mw
FROM o JOIN n ON o.model = n.model AND o.rank = n.rank
WHERE o.rank < 100 GROUP BY o.model
