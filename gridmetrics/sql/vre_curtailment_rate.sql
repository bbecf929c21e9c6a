-- Annual utilisation of available VRE energy and the curtailment percentage.
, g AS (
    SELECT model, region,
           sum(value) FILTER (WHERE property = 'Generation') AS gen,
           sum(value) FILTER (WHERE property = 'Available Energy') AS av
    FROM fa WHERE object = 'generators' AND category IN ('Solar', 'Wind') AND region IS NOT NULL GROUP BY ALL
),
a AS (SELECT * FROM g UNION ALL SELECT model, 'Overall', sum(gen), sum(av) FROM g GROUP BY model)
SELECT model, region,
       CASE WHEN coalesce(av, 0) = 0 THEN NULL ELSE coalesce(gen, 0) / av END AS utilisation,
       CASE WHEN coalesce(av, 0) = 0 THEN NULL ELSE 100 * (1 - coalesce(gen, 0) / av) END AS curtailment_pct
FROM a
