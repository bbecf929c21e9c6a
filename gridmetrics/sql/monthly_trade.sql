-- Monthly gross exports, gross imports, net exports and trade value of the system.
, ex AS (
    SELECT model, timestamp, sum(value) FILTER (WHERE property = 'Net DC Export') AS x
    FROM fi WHERE object = 'nodes' GROUP BY ALL
),
nb AS (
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
)
SELECT ex.model, last_day(ex.timestamp) AS month,
       sum(greatest(ex.x, 0)) / 1000 AS exports_gwh, sum(greatest(-ex.x, 0)) / 1000 AS imports_gwh,
       sum(ex.x) / 1000 AS net_gwh, coalesce(sum(nb.price * ex.x), 0) / 1e6 AS value_musd
FROM ex LEFT JOIN nb USING (model, timestamp) GROUP BY ALL
