-- Annual generation minus load per region (TWh).
, g AS (
    SELECT model, region,
           sum(value) FILTER (WHERE object IN ('generators', 'batteries') AND property = 'Generation') AS gen,
           sum(value) FILTER (WHERE object = 'nodes' AND property = 'Load') AS load,
           bool_or(object IN ('generators', 'batteries') AND property = 'Generation'
                   OR object = 'nodes' AND property = 'Load') AS present
    FROM fa WHERE region IS NOT NULL GROUP BY ALL
)
SELECT model, region, (coalesce(gen, 0) - coalesce(load, 0)) / 1000 AS net_generation_twh FROM g WHERE present
