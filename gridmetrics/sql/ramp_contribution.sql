-- Mean upward ramp of each sub-technology during the top tenth of net-load ramps, with a load-shifting row.
, o AS (
    SELECT model, timestamp, nat + flex - av AS orig, cl - av AS net, count(*) OVER (PARTITION BY model) AS n
    FROM net_areas WHERE region = 'Overall'
),
r AS (
    SELECT model, timestamp, n,
           CASE WHEN row_number() OVER w = 1 THEN 0 ELSE net - lag(net) OVER w END AS rn,
           CASE WHEN row_number() OVER w = 1 THEN 0 ELSE orig - lag(orig) OVER w END AS ro
    FROM o WINDOW w AS (PARTITION BY model ORDER BY timestamp)
),
tops AS (
    SELECT model, timestamp FROM (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY rn DESC, timestamp) AS q FROM r
    ) WHERE q <= floor(0.1 * n)
),
k AS (SELECT model, any_value(floor(0.1 * n)) AS k FROM r GROUP BY model),
subs AS (
    SELECT DISTINCT model, capacity_category AS sub FROM fi
    WHERE object IN ('generators', 'batteries') AND property = 'Generation' AND capacity_category IS NOT NULL
),
gs AS (
    SELECT g.model, s.sub, g.timestamp, coalesce(v.x, 0) AS x
    FROM grid g JOIN subs s USING (model)
    LEFT JOIN (
        SELECT model, capacity_category AS sub, timestamp,
               sum(CASE WHEN category IN ('Solar', 'Wind') THEN 0 ELSE value END) AS x
        FROM fi WHERE object IN ('generators', 'batteries') AND property = 'Generation' AND capacity_category IS NOT NULL
        GROUP BY ALL
    ) v ON v.model = g.model AND v.sub = s.sub AND v.timestamp = g.timestamp
),
gr AS (
    SELECT model, sub, timestamp,
           greatest(CASE WHEN row_number() OVER w = 1 THEN 0 ELSE x - lag(x) OVER w END, 0) AS up
    FROM gs WINDOW w AS (PARTITION BY model, sub ORDER BY timestamp)
),
main AS (
    SELECT subs.model, subs.sub AS sub_technology, coalesce(sum(t.up), 0) / any_value(k.k) AS contribution_mw
    FROM subs JOIN k USING (model)
    LEFT JOIN (SELECT gr.* FROM gr JOIN tops USING (model, timestamp)) t ON t.model = subs.model AND t.sub = subs.sub
    GROUP BY subs.model, subs.sub
),
co AS (SELECT model, row_number() OVER (PARTITION BY model ORDER BY ro DESC, timestamp) - 1 AS rank, ro AS v FROM r),
cn AS (SELECT model, row_number() OVER (PARTITION BY model ORDER BY rn DESC, timestamp) - 1 AS rank, rn AS v FROM r),
dsm AS (
    SELECT co.model, avg(co.v - cn.v) AS c FROM co JOIN cn ON co.model = cn.model AND co.rank = cn.rank
    JOIN k ON k.model = co.model WHERE co.rank < k.k GROUP BY co.model
)
SELECT * FROM main UNION ALL SELECT model, 'DSMshift', c FROM dsm
