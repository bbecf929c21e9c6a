-- Mean output of each sub-technology during the 100 highest unshifted net-load hours, with VRE and load-shifting rows.
, o AS (SELECT model, timestamp, nat + flex - av AS orig, nat + flex AS unshifted, cl - av AS net FROM net_areas WHERE region = 'Overall'),
tops AS (
    SELECT model, timestamp, orig FROM (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY orig DESC, timestamp) AS r FROM o
    ) WHERE r <= 100
),
ut AS (
    SELECT model, avg(unshifted) AS u FROM (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY unshifted DESC, timestamp) AS r FROM o
    ) WHERE r <= 100 GROUP BY model
),
k AS (SELECT model, count(*) AS k, avg(orig) AS o FROM tops GROUP BY model),
gen AS (
    SELECT f.model, f.capacity_category AS sub,
           CASE WHEN f.category IN ('Solar', 'Wind') THEN 0 ELSE f.value END AS v, f.timestamp
    FROM fi f WHERE f.object IN ('generators', 'batteries') AND f.property = 'Generation' AND f.capacity_category IS NOT NULL
),
subs AS (SELECT DISTINCT model, sub FROM gen),
main AS (
    SELECT subs.model, subs.sub AS sub_technology, coalesce(sum(g.v), 0) / any_value(k.k) AS contribution_mw
    FROM subs JOIN k USING (model)
    LEFT JOIN (SELECT gen.* FROM gen JOIN tops USING (model, timestamp)) g ON g.model = subs.model AND g.sub = subs.sub
    GROUP BY subs.model, subs.sub
),
co AS (SELECT model, row_number() OVER (PARTITION BY model ORDER BY orig DESC, timestamp) - 1 AS rank, orig AS v FROM o),
cn AS (SELECT model, row_number() OVER (PARTITION BY model ORDER BY net DESC, timestamp) - 1 AS rank, net AS v FROM o),
dsm AS (
    SELECT co.model, avg(co.v - cn.v) AS r FROM co JOIN cn ON co.model = cn.model AND co.rank = cn.rank
    WHERE co.rank < 100 GROUP BY co.model
)
SELECT * FROM main
UNION ALL SELECT k.model, 'VRE', ut.u - k.o FROM k JOIN ut USING (model)
UNION ALL SELECT model, 'DSMshift', r FROM dsm
