-- Share of variable renewables before curtailment, from available VRE energy and other generation.
, a AS (
    SELECT model, region, sum(value) / 1000 AS a FROM fi
    WHERE object = 'generators' AND category IN ('Solar', 'Wind') AND property = 'Available Capacity' AND region IS NOT NULL
    GROUP BY ALL
),
n AS (
    SELECT model, region, sum(value) AS n FROM fa
    WHERE object IN ('generators', 'batteries') AND property = 'Generation' AND region IS NOT NULL
      AND (category IS NULL OR category NOT IN ('Solar', 'Wind'))
    GROUP BY ALL
),
j AS (
    SELECT coalesce(a.model, n.model) AS model, coalesce(a.region, n.region) AS region,
           coalesce(a.a, 0) AS a, coalesce(n.n, 0) AS n
    FROM a FULL JOIN n ON a.model = n.model AND a.region = n.region
),
t AS (SELECT * FROM j UNION ALL SELECT model, 'Overall', sum(a), sum(n) FROM j GROUP BY model)
SELECT model, region, a AS available_vre_gwh, CASE WHEN a + n = 0 THEN NULL ELSE a / (a + n) END AS share FROM t
