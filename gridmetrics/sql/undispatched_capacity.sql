-- Hourly available but undispatched capacity per region and technology, clamped at zero after summing.
SELECT model, region, category, timestamp,
       greatest(coalesce(sum(value) FILTER (WHERE property = 'Available Capacity'), 0)
                - coalesce(sum(value) FILTER (WHERE property = 'Generation'), 0), 0) AS undispatched_mw
FROM fi WHERE object IN ('generators', 'batteries') AND category IS NOT NULL AND region IS NOT NULL GROUP BY ALL
