-- The wet and dry months: highest and lowest hydro generation in the first scenario.
, first AS (SELECT min(model) AS model FROM grid),
m AS (
    SELECT DISTINCT g.model, month(g.timestamp) AS m FROM grid g JOIN first USING (model)
),
e AS (
    SELECT f.model, month(f.timestamp) AS m, sum(f.value) AS e
    FROM fi f JOIN first USING (model)
    WHERE f.object = 'generators' AND f.property = 'Generation' AND f.category = 'Hydro' GROUP BY ALL
),
x AS (SELECT m.model, m.m, coalesce(e.e, 0) AS e FROM m LEFT JOIN e USING (model, m))
SELECT model AS scenario, CAST(arg_min(m, (-e, m)) AS INTEGER) AS wet_month, CAST(arg_min(m, (e, m)) AS INTEGER) AS dry_month
FROM x GROUP BY model
