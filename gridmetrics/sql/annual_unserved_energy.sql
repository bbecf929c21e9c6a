-- Annual unserved energy per region (GWh), from node results.
SELECT model, region, coalesce(sum(value) FILTER (WHERE property = 'Unserved Energy'), 0) AS use_gwh
FROM fa WHERE object = 'nodes' AND region IS NOT NULL GROUP BY model, region
