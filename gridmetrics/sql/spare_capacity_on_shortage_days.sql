-- Undispatched capacity by technology and regional unserved energy for every hour of load-shedding days.
, days AS (
    SELECT DISTINCT model, CAST(timestamp AS DATE) AS day FROM (
        SELECT model, timestamp, sum(value) AS use FROM fi
        WHERE object = 'regions' AND property = 'Unserved Energy' GROUP BY ALL
    ) WHERE use > 0
),
u AS (
    SELECT model, region, category, timestamp,
           greatest(coalesce(sum(value) FILTER (WHERE property = 'Available Capacity'), 0)
                    - coalesce(sum(value) FILTER (WHERE property = 'Generation'), 0), 0) AS undispatched_mw
    FROM fi WHERE object IN ('generators', 'batteries') AND category IS NOT NULL AND region IS NOT NULL GROUP BY ALL
),
d AS (
    SELECT u.*, coalesce(s.use, 0) AS use_mw FROM u
    JOIN days ON days.model = u.model AND days.day = CAST(u.timestamp AS DATE)
    LEFT JOIN area_sums s ON s.model = u.model AND s.region = u.region AND s.timestamp = u.timestamp
)
SELECT model, region, category, timestamp, undispatched_mw, use_mw FROM d
UNION ALL
SELECT d.model, 'Overall', d.category, d.timestamp, sum(d.undispatched_mw), any_value(t.use)
FROM d LEFT JOIN (
    SELECT model, timestamp, sum(value) AS use FROM fi
    WHERE object = 'regions' AND property = 'Unserved Energy' AND region IS NOT NULL GROUP BY ALL
) t ON t.model = d.model AND t.timestamp = d.timestamp
GROUP BY d.model, d.category, d.timestamp
