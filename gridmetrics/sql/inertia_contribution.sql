-- Inertia supplied by each sub-technology during the 100 hours of lowest system inertia.
, p AS (
    SELECT model, name, timestamp, any_value(capacity_category) AS sub,
           any_value(value) FILTER (WHERE property = 'Units') AS units,
           any_value(value) FILTER (WHERE property = 'Units Generating') AS gen,
           any_value(value) FILTER (WHERE property = 'Installed Capacity') AS cap,
           bool_or(property = 'Units') AND bool_or(property = 'Units Generating')
               AND bool_or(property = 'Installed Capacity') AS complete,
           any_value(inertia_low) AS lo
    FROM fi WHERE object = 'generators' GROUP BY model, name, timestamp
),
i AS (SELECT model, sub, timestamp, CASE WHEN units = 0 THEN NULL ELSE gen / units * cap * lo END AS il FROM p WHERE complete),
low AS (
    SELECT model, timestamp FROM (
        SELECT model, timestamp, row_number() OVER (PARTITION BY model ORDER BY s, timestamp) AS r
        FROM (SELECT model, timestamp, sum(il) AS s FROM i GROUP BY ALL) WHERE s IS NOT NULL
    ) WHERE r <= 100
),
subs AS (SELECT DISTINCT model, sub FROM i WHERE sub IS NOT NULL)
SELECT subs.model, subs.sub AS sub_technology, coalesce(sum(i.il), 0) AS inertia_mws
FROM subs LEFT JOIN (SELECT i.* FROM i JOIN low USING (model, timestamp)) i ON i.model = subs.model AND i.sub = subs.sub
GROUP BY ALL
