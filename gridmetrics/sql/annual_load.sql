-- Annual energy demand and customer demand per region (GWh), from node results.
SELECT model, region,
       coalesce(sum(value) FILTER (WHERE property = 'Load'), 0) AS load_gwh,
       coalesce(sum(value) FILTER (WHERE property IN ('Customer Load', 'Unserved Energy')), 0) AS customer_load_gwh
FROM fa WHERE object = 'nodes' AND region IS NOT NULL GROUP BY model, region
