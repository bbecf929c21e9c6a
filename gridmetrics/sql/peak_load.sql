-- Coincident peak customer load and peak net load (GW) per region and system.
, reg AS (SELECT DISTINCT model, region FROM fi WHERE object = 'regions' AND region IS NOT NULL),
v AS (
    SELECT model, region, timestamp,
           sum(value) FILTER (WHERE object = 'regions' AND property IN ('Customer Load', 'Unserved Energy')) AS cl,
           sum(value) FILTER (WHERE object = 'generators' AND category IN ('Solar', 'Wind')
                              AND property = 'Available Capacity') AS vre
    FROM fi GROUP BY ALL
),
d AS (
    SELECT g.model, r.region, g.timestamp, coalesce(v.cl, 0) AS cl, coalesce(v.vre, 0) AS vre
    FROM grid g JOIN reg r USING (model) LEFT JOIN v USING (model, region, timestamp)
),
a AS (
    SELECT model, region, timestamp, cl, vre FROM d
    UNION ALL
    SELECT model, 'Overall', timestamp, sum(cl), sum(vre) FROM d GROUP BY model, timestamp
)
SELECT model, region, max(cl) / 1000 AS peak_load_gw, max(cl - vre) / 1000 AS peak_net_load_gw
FROM a GROUP BY ALL
