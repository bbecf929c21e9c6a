-- Hourly available capacity per technology, batteries at their power rating (MW).
SELECT model, category, timestamp,
       coalesce(sum(value) FILTER (WHERE (object = 'generators' AND property = 'Available Capacity')
                                   OR (object = 'batteries' AND property = 'Generation Capacity')), 0) AS available_mw
FROM fi WHERE object IN ('generators', 'batteries') AND category IS NOT NULL GROUP BY ALL
