-- Hourly capacity out of service, forced and planned, per technology (MW).
, o AS (
    SELECT model, category, timestamp,
           coalesce(sum(value) FILTER (WHERE property = 'Forced Outage'), 0) AS forced_mw,
           coalesce(sum(value) FILTER (WHERE property = 'Maintenance'), 0) AS maintenance_mw
    FROM fi WHERE object = 'generators' AND property IN ('Forced Outage', 'Maintenance') AND category IS NOT NULL
    GROUP BY ALL
)
SELECT model, category, timestamp, forced_mw, maintenance_mw, forced_mw + maintenance_mw AS outage_mw FROM o
