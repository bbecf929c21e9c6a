-- Shares of renewable and variable renewable generation per region and system.
, g AS (
    SELECT model, region,
           sum(value) FILTER (WHERE category IN ('Solar', 'Wind', 'Hydro', 'Bioenergy', 'Geothermal', 'Marine', 'Other')) AS re,
           sum(value) FILTER (WHERE category IN ('Solar', 'Wind')) AS vre,
           sum(value) AS total
    FROM fa WHERE object IN ('generators', 'batteries') AND property = 'Generation' AND region IS NOT NULL
    GROUP BY ALL
),
a AS (SELECT * FROM g UNION ALL SELECT model, 'Overall', sum(re), sum(vre), sum(total) FROM g GROUP BY model)
SELECT model, region,
       CASE WHEN coalesce(total, 0) = 0 THEN NULL ELSE coalesce(re, 0) / total END AS re_share,
       CASE WHEN coalesce(total, 0) = 0 THEN NULL ELSE coalesce(vre, 0) / total END AS vre_share
FROM a
