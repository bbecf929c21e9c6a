-- The clean annual fact table.
SELECT model, object, name, property, timestamp, value, unit, category, capacity_category, island, region, subregion FROM fa
