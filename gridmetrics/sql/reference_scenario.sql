-- The reference scenario for comparisons: the first by label, or the one with the most unserved energy.
, m AS (SELECT DISTINCT model FROM fi),
u AS (
    SELECT m.model, coalesce(sum(f.value) FILTER (WHERE f.object = 'regions' AND f.property = 'Unserved Energy'), 0) AS use
    FROM m LEFT JOIN fi f USING (model) GROUP BY m.model
)
SELECT 'first' AS rule, min(model) AS model FROM m
UNION ALL
SELECT 'most_use', arg_min(model, (-use, model)) FROM u
