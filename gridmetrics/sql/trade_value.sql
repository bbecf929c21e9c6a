-- Hourly value of net exports at neighbouring prices, and annual import costs and export revenues.
, nb AS (
    SELECT s.model, r.timestamp, avg(r.value) AS price FROM (
        SELECT raw_model, timestamp, name, sum(value) AS value FROM (
            SELECT DISTINCT r.model AS raw_model, r.name, r.timestamp, r.band,
                   CASE WHEN lower(CAST(r.value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE r.value END AS value
            FROM interval_results r JOIN i_scen s ON r.model = s.raw_model AND r.phase = s.phase
            WHERE r.object = 'regions' AND r.property = 'Price'
              AND NOT (month(r.timestamp) = 2 AND day(r.timestamp) = 29)
              AND NOT EXISTS (SELECT 1 FROM ent e WHERE e.object = 'regions' AND e.name = r.name)
        ) GROUP BY ALL
    ) r JOIN i_scen s ON s.raw_model = r.raw_model GROUP BY ALL
),
ex AS (
    SELECT model, timestamp, sum(value) FILTER (WHERE property = 'Net DC Export') AS exports
    FROM fi WHERE object = 'nodes' GROUP BY ALL
),
v AS (SELECT ex.model, ex.timestamp, nb.price * ex.exports AS value_usd FROM ex JOIN nb USING (model, timestamp))
SELECT model, timestamp, value_usd, CAST(NULL AS DOUBLE) AS costs_musd, CAST(NULL AS DOUBLE) AS revenues_musd FROM v
UNION ALL
SELECT model, CAST(NULL AS TIMESTAMP), CAST(NULL AS DOUBLE),
       -coalesce(sum(value_usd) FILTER (WHERE value_usd < 0), 0) / 1e6,
       -coalesce(sum(value_usd) FILTER (WHERE value_usd > 0), 0) / 1e6
FROM v GROUP BY model
