-- Daily swing of net load per area, with ranks of the days.
, d AS (
    SELECT model, region, CAST(timestamp AS DATE) AS day, max(cl - av) AS mx, min(cl - av) AS mn
    FROM net_areas GROUP BY ALL
),
c AS (
    SELECT model, region, day, mx - mn AS cycling_mw,
           CASE WHEN mx = 0 THEN NULL ELSE (mx - mn) / mx END AS cycling_pct
    FROM d
)
SELECT model, region, day, cycling_mw, cycling_pct,
       row_number() OVER (PARTITION BY model, region ORDER BY cycling_mw DESC NULLS LAST, day) - 1 AS rank_mw,
       row_number() OVER (PARTITION BY model, region ORDER BY cycling_pct DESC NULLS LAST, day) - 1 AS rank_pct
FROM c
