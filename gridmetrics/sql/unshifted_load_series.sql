-- Hourly native demand and demand before flexible loads were shifted (MW).
, reg AS (SELECT DISTINCT model, region FROM fi WHERE object = 'regions' AND region IS NOT NULL),
v AS (
    SELECT model, region, timestamp,
           sum(value) FILTER (WHERE object = 'regions' AND property IN ('Native Load', 'Unserved Energy')) AS nat,
           sum(value) FILTER (WHERE object = 'purchasers' AND property = 'x'
                              AND (contains(name, '_EV') OR contains(name, '_Shift') OR contains(name, '_Elec'))) AS flex
    FROM fi WHERE object IN ('regions', 'purchasers') GROUP BY ALL
),
d AS (
    SELECT g.model, r.region, g.timestamp, coalesce(v.nat, 0) AS native_load_mw,
           coalesce(v.nat, 0) + coalesce(v.flex, 0) AS unshifted_load_mw
    FROM grid g JOIN reg r USING (model) LEFT JOIN v USING (model, region, timestamp)
)
SELECT model, region, timestamp, native_load_mw, unshifted_load_mw FROM d
UNION ALL
SELECT model, 'Overall', timestamp, sum(native_load_mw), sum(unshifted_load_mw) FROM d GROUP BY model, timestamp
