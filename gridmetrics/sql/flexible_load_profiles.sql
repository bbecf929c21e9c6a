-- Hourly EV, demand-shifting and electrolyser load after and before shifting (MW).
, kinds AS (SELECT * FROM (VALUES ('_EV', 'EV'), ('_Shift', 'DSM'), ('_Elec', 'Electrolyser')) t(token, kind)),
reg AS (SELECT DISTINCT model, region FROM fi WHERE object = 'purchasers' AND region IS NOT NULL),
v AS (
    SELECT f.model, k.kind, f.region, f.timestamp,
           sum(f.value) FILTER (WHERE f.property = 'Load') AS s,
           sum(f.value) FILTER (WHERE f.property = 'x') AS u
    FROM fi f JOIN kinds k ON contains(f.name, k.token)
    WHERE f.object = 'purchasers' GROUP BY ALL
),
d AS (
    SELECT g.model, k.kind, r.region, g.timestamp, coalesce(v.s, 0) AS shifted_mw, coalesce(v.u, 0) AS unshifted_mw
    FROM grid g JOIN reg r USING (model) CROSS JOIN kinds k
    LEFT JOIN v ON v.model = g.model AND v.kind = k.kind AND v.region = r.region AND v.timestamp = g.timestamp
)
SELECT model, kind, region, timestamp, shifted_mw, unshifted_mw FROM d
UNION ALL
SELECT model, kind, 'Overall', timestamp, sum(shifted_mw), sum(unshifted_mw) FROM d GROUP BY model, kind, timestamp
