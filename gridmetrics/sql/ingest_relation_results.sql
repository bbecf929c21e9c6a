-- The clean relation table: hourly reserve providers and annual emissions, with the child's attributes.
SELECT model, 'interval' AS timescale, object, parent, child, property, timestamp, value, parent_type,
       category, capacity_category, region, subregion
FROM fir
UNION ALL
SELECT f.model, 'year', f.object, f.parent, f.child, f.property, f.timestamp, f.value,
       CASE WHEN f.object LIKE 'reserves%' THEN coalesce(rk.kind, split_part(f.parent, '_', 1))
            ELSE split_part(f.parent, '_', 1) END,
       f.category, f.capacity_category, f.region, f.subregion
FROM far f LEFT JOIN (SELECT name, any_value(kind) AS kind FROM ent WHERE object = 'reserves' GROUP BY name) rk
    ON rk.name = f.parent
