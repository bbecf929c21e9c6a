-- Hourly short-run marginal cost per region, its load-weighted system mean and the system duration curve.
, r AS (
    SELECT model, region, timestamp,
           max(value) FILTER (WHERE property = 'SRMC') AS srmc,
           sum(value) FILTER (WHERE property = 'Load') AS load
    FROM fi WHERE object = 'regions' AND property IN ('SRMC', 'Load') AND region IS NOT NULL GROUP BY ALL
),
sys AS (
    SELECT model, timestamp,
           CASE WHEN coalesce(sum(load) FILTER (WHERE srmc IS NOT NULL AND load IS NOT NULL), 0) = 0 THEN NULL
                ELSE sum(srmc * load) FILTER (WHERE srmc IS NOT NULL AND load IS NOT NULL)
                     / sum(load) FILTER (WHERE srmc IS NOT NULL AND load IS NOT NULL) END AS srmc
    FROM r GROUP BY ALL
)
SELECT model, region, timestamp, CAST(NULL AS BIGINT) AS rank, srmc FROM r
UNION ALL SELECT model, 'Overall', timestamp, CAST(NULL AS BIGINT), srmc FROM sys
UNION ALL SELECT model, 'Overall', CAST(NULL AS TIMESTAMP),
    row_number() OVER (PARTITION BY model ORDER BY srmc DESC, timestamp) - 1, srmc FROM sys WHERE srmc IS NOT NULL
