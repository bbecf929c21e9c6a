-- Hourly load and net load including positive net exports, per area.
, r AS (SELECT model, region FROM area_flags),
d AS (
    SELECT g.model, r.region, g.timestamp, coalesce(s.load, 0) AS load,
           coalesce(s.cl, 0) - coalesce(s.av, 0) AS net, coalesce(s.nx, 0) AS nx
    FROM grid g JOIN r USING (model)
    LEFT JOIN area_sums s ON s.model = g.model AND s.region = r.region AND s.timestamp = g.timestamp
),
t AS (
    SELECT * FROM d
    UNION ALL SELECT model, 'Overall', timestamp, sum(load), sum(net), sum(nx) FROM d GROUP BY model, timestamp
)
SELECT model, region, timestamp, load + greatest(nx, 0) AS load_exp_mw, net + greatest(nx, 0) AS net_load_exp_mw FROM t
