-- Hourly reserve shortage per reserve type.
SELECT model, coalesce(kind, split_part(name, '_', 1)) AS reserve_type, timestamp,
       coalesce(sum(value) FILTER (WHERE property = 'Shortage'), 0) AS shortage_mw
FROM fi WHERE object = 'reserves' GROUP BY ALL
