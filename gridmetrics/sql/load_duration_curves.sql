-- Duration curves of customer load and of unshifted load per area.
, reg AS (SELECT model, region FROM area_flags WHERE has_regions),
d AS (
    SELECT g.model, r.region, g.timestamp, coalesce(s.cl, 0) AS customer,
           coalesce(s.nat, 0) + coalesce(s.flex, 0) AS unshifted
    FROM grid g JOIN reg r USING (model)
    LEFT JOIN area_sums s ON s.model = g.model AND s.region = r.region AND s.timestamp = g.timestamp
),
a AS (
    SELECT * FROM d
    UNION ALL SELECT model, 'Overall', timestamp, sum(customer), sum(unshifted) FROM d GROUP BY model, timestamp
),
v AS (SELECT * FROM a UNPIVOT (value_mw FOR variant IN (customer, unshifted)))
SELECT model, variant, region,
       row_number() OVER (PARTITION BY model, variant, region ORDER BY value_mw DESC, timestamp) - 1 AS rank,
       value_mw
FROM v WHERE value_mw IS NOT NULL
