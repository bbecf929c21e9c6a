-- Percentage of available renewable energy curtailed or spilled per technology and overall.
, c AS (
    SELECT model, category,
           CASE WHEN category IN ('Solar', 'Wind')
                THEN coalesce(sum(value) FILTER (WHERE property = 'Available Capacity'), 0)
                     - coalesce(sum(value) FILTER (WHERE property = 'Generation'), 0)
                ELSE coalesce(sum(value) FILTER (WHERE property = 'Min Energy Violation'), 0) END / 1000 AS cur,
           CASE WHEN category IN ('Solar', 'Wind')
                THEN coalesce(sum(value) FILTER (WHERE property = 'Available Capacity'), 0)
                ELSE coalesce(sum(value) FILTER (WHERE property = 'Generation'), 0)
                     + coalesce(sum(value) FILTER (WHERE property = 'Min Energy Violation'), 0) END / 1000 AS av
    FROM fi WHERE object = 'generators' AND region IS NOT NULL
      AND category IN ('Solar', 'Wind', 'Hydro', 'Bioenergy', 'Geothermal')
    GROUP BY model, category
),
t AS (SELECT * FROM c UNION ALL SELECT model, 'All', sum(cur), sum(av) FROM c GROUP BY model)
SELECT model, category, CASE WHEN av = 0 THEN 0 ELSE 100 * cur / av END AS rate_pct FROM t
