-- The clean hourly fact table.
SELECT model, object, name, property, timestamp, value, category, capacity_category, island, region, subregion FROM fi
