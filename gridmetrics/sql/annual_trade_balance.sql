-- Annual net exports per region (TWh) with an External row that balances each scenario.
, r AS (
    SELECT model, region, coalesce(sum(value) FILTER (WHERE property = 'Net DC Export'), 0) / 1000 AS net_export_twh
    FROM fa WHERE object = 'nodes' AND region IS NOT NULL GROUP BY ALL
)
SELECT * FROM r
UNION ALL SELECT model, 'External', -sum(net_export_twh) FROM r GROUP BY model
