-- The system dispatch stack for seven days around each month's worst unserved-energy hour.
, s AS (
    SELECT g.model, g.timestamp, coalesce(a.use, 0) AS use
    FROM grid g LEFT JOIN (
        SELECT model, timestamp, sum(value) FILTER (WHERE object = 'regions' AND property = 'Unserved Energy') AS use
        FROM fi GROUP BY ALL
    ) a USING (model, timestamp)
),
ev AS (
    SELECT model, CAST(date_trunc('month', timestamp) AS DATE) AS event_month,
           CAST(arg_min(timestamp, (-use, timestamp)) AS DATE) AS anchor
    FROM s GROUP BY ALL
)
SELECT ev.model, ev.event_month, st.timestamp, st.series, st.value_gw
FROM ev JOIN system_stack st ON st.model = ev.model
 AND CAST(st.timestamp AS DATE) BETWEEN ev.anchor - INTERVAL 3 DAY AND ev.anchor + INTERVAL 3 DAY
