-- Annual reserve provision and peak-hour reserve availability per reserve type and sub-technology.
, o AS (SELECT model, timestamp, nat + flex - av AS orig FROM net_areas WHERE region = 'Overall'),
tops AS (
    SELECT model, timestamp FROM (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY orig DESC, timestamp) AS r FROM o
    ) WHERE r <= 100
),
rel AS (
    SELECT f.*, t.timestamp IS NOT NULL AS top FROM fir f
    LEFT JOIN tops t ON t.model = f.model AND t.timestamp = f.timestamp
    WHERE f.object LIKE 'reserves%' AND f.parent_type IN ('Spinning', 'Regulating') AND f.capacity_category IS NOT NULL
),
subs AS (SELECT DISTINCT r.model, r.capacity_category AS sub, t.reserve_type
         FROM rel r CROSS JOIN (VALUES ('Spinning'), ('Regulating')) t(reserve_type)),
s AS (
    SELECT model, parent_type AS reserve_type, capacity_category AS sub,
           sum(value) FILTER (WHERE property = 'Provision') AS p,
           sum(greatest(value, 0)) FILTER (WHERE property = 'Available Response' AND top) AS a
    FROM rel GROUP BY ALL
)
SELECT subs.model, subs.reserve_type, subs.sub AS sub_technology,
       greatest(coalesce(s.p, 0), 0) AS provision_mwh, coalesce(s.a, 0) AS peak_available_mw
FROM subs LEFT JOIN s ON s.model = subs.model AND s.reserve_type = subs.reserve_type AND s.sub = subs.sub
