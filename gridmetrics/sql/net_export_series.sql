-- Hourly net exports over DC links per region and for the system (MW); positive means export.
, reg AS (SELECT model, region FROM area_flags WHERE has_nodes),
d AS (
    SELECT g.model, r.region, g.timestamp, coalesce(s.nx, 0) AS net_export_mw
    FROM grid g JOIN reg r USING (model)
    LEFT JOIN area_sums s ON s.model = g.model AND s.region = r.region AND s.timestamp = g.timestamp
)
SELECT * FROM d UNION ALL SELECT model, 'Overall', timestamp, sum(net_export_mw) FROM d GROUP BY model, timestamp
