-- Shared cleaning rules for the reference SQL (DuckDB dialect).
-- NaN means missing.  It is recognised by the value's text: DuckDB may answer
-- isnan() from Parquet column statistics, which miss NaN values.
-- Each report file continues this WITH list: it starts with ", name AS (...)"
-- or directly with its final SELECT.
WITH
-- Scenarios of the hourly table: the phase kept and the display label.
i_phase AS (
    SELECT model AS raw_model,
           CASE WHEN bool_or(phase = 'ST') THEN 'ST' ELSE 'LT' END AS phase
    FROM interval_results GROUP BY model
),
i_lab AS (
    SELECT p.raw_model, p.phase, trim(a.label) AS alias_label
    FROM i_phase p LEFT JOIN scenario_aliases a ON a.raw_name = p.raw_model
),
i_scen AS (
    SELECT raw_model, phase,
           CASE WHEN alias_label IS NULL OR count(*) OVER (PARTITION BY alias_label) > 1
                THEN raw_model ELSE alias_label END AS model
    FROM i_lab
),
-- Scenarios of the annual table, by the same rules.
a_phase AS (
    SELECT model AS raw_model,
           CASE WHEN bool_or(phase = 'ST') THEN 'ST' ELSE 'LT' END AS phase
    FROM annual_results GROUP BY model
),
a_lab AS (
    SELECT p.raw_model, p.phase, trim(a.label) AS alias_label
    FROM a_phase p LEFT JOIN scenario_aliases a ON a.raw_name = p.raw_model
),
a_scen AS (
    SELECT raw_model, phase,
           CASE WHEN alias_label IS NULL OR count(*) OVER (PARTITION BY alias_label) > 1
                THEN raw_model ELSE alias_label END AS model
    FROM a_lab
),
-- The entity index: one row per (object, name); sub-technology simplified.
ent AS (
    SELECT DISTINCT
        CASE lower(trim(object_type))
            WHEN 'generator' THEN 'generators' WHEN 'battery' THEN 'batteries'
            WHEN 'node' THEN 'nodes' WHEN 'region' THEN 'regions' WHEN 'line' THEN 'lines'
            WHEN 'reserve' THEN 'reserves' WHEN 'purchaser' THEN 'purchasers'
            WHEN 'fuel' THEN 'fuels' WHEN 'fuel contract' THEN 'fuelcontracts' END AS object,
        name, island, region, subregion, category,
        replace(replace(replace(replace(replace(replace(capacity_category,
            'NEW ', ''), ' 1', ''), ' 2', ''), ' 3', ''), ' 4', ''), ' 5', '') AS capacity_category,
        weo_tech, cost_tech, cofiring, cofiring_category, storage_duration,
        inertia_low, inertia_hi, vom, ramp_cost, capex, fom, reg_from, reg_to, kind
    FROM entities
),
-- Clean hourly facts.
i_rows AS (
    SELECT DISTINCT r.model AS raw_model, r.object, r.name, r.property, r.timestamp, r.band,
           CASE WHEN lower(CAST(r.value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE r.value END AS value
    FROM interval_results r JOIN i_scen s ON r.model = s.raw_model AND r.phase = s.phase
    WHERE NOT (r.object = 'generators' AND r.property NOT IN (
              'Available Capacity', 'Generation', 'Installed Capacity', 'Min Energy Violation', 'Units',
              'Units Generating', 'Units Out', 'Units Started', 'Forced Outage', 'Maintenance', 'Firm Capacity'))
      AND NOT (month(r.timestamp) = 2 AND day(r.timestamp) = 29)
),
i_sum AS (
    SELECT raw_model, object, name, property, timestamp, sum(value) AS value
    FROM i_rows GROUP BY ALL
),
fi AS (
    SELECT s.model, g.object, g.name, g.property, g.timestamp,
           CASE WHEN g.object = 'batteries' AND g.property = 'Installed Capacity'
                THEN CASE WHEN e.storage_duration IS NULL OR e.storage_duration = 0 THEN NULL
                          ELSE g.value / e.storage_duration END
                ELSE g.value END AS value,
           e.category, e.capacity_category, e.island, e.region, e.subregion,
           e.weo_tech, e.cofiring, e.cofiring_category, e.storage_duration, e.inertia_low, e.inertia_hi,
           e.vom, e.ramp_cost, e.kind
    FROM i_sum g JOIN i_scen s ON g.raw_model = s.raw_model
    JOIN ent e ON e.object = g.object AND e.name = g.name
),
grid AS (SELECT DISTINCT model, timestamp FROM fi),
-- Clean annual facts.
a_rows AS (
    SELECT DISTINCT r.model AS raw_model, r.object, r.name, r.property, r.timestamp,
           CASE WHEN lower(CAST(r.value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE r.value END AS value, r.unit
    FROM annual_results r JOIN a_scen s ON r.model = s.raw_model AND r.phase = s.phase
),
fa AS (
    SELECT s.model, g.object, g.name, g.property, g.timestamp,
           CASE WHEN g.object = 'batteries' AND g.property = 'Installed Capacity'
                THEN CASE WHEN e.storage_duration IS NULL OR e.storage_duration = 0 THEN NULL
                          ELSE g.value / e.storage_duration END
                ELSE g.value END AS value,
           g.unit, e.category, e.capacity_category, e.island, e.region, e.subregion,
           e.weo_tech, e.cost_tech, e.cofiring, e.cofiring_category, e.reg_from, e.reg_to, e.kind
    FROM a_rows g JOIN a_scen s ON g.raw_model = s.raw_model
    JOIN ent e ON e.object = g.object AND e.name = g.name
)
,
-- Hourly sums per area that the net load reports share, 0 where absent.
area_flags AS (
    SELECT model, region,
           bool_or(object = 'regions') AS has_regions,
           bool_or(object = 'generators' AND category IN ('Solar', 'Wind')) AS has_vre,
           bool_or(object = 'nodes') AS has_nodes
    FROM fi WHERE region IS NOT NULL
      AND object IN ('regions', 'generators', 'batteries', 'purchasers', 'nodes')
    GROUP BY ALL
),
area_sums AS (
    SELECT model, region, timestamp,
        sum(value) FILTER (WHERE object = 'regions' AND property IN ('Customer Load', 'Unserved Energy')) AS cl,
        sum(value) FILTER (WHERE object = 'regions' AND property = 'Load') AS load,
        sum(value) FILTER (WHERE object = 'regions' AND property = 'Unserved Energy') AS use,
        sum(value) FILTER (WHERE object = 'regions' AND property IN ('Native Load', 'Unserved Energy')) AS nat,
        sum(value) FILTER (WHERE object = 'regions' AND property IN ('Battery Load', 'Pump Load')) AS sl,
        sum(value) FILTER (WHERE object = 'generators' AND category IN ('Solar', 'Wind')
                           AND property = 'Available Capacity') AS av,
        sum(value) FILTER (WHERE object = 'generators' AND category IN ('Solar', 'Wind')
                           AND property = 'Generation') AS gv,
        sum(value) FILTER (WHERE object = 'batteries' AND property = 'Generation') AS sg,
        sum(value) FILTER (WHERE object = 'purchasers' AND property = 'x'
                           AND (contains(name, '_EV') OR contains(name, '_Shift') OR contains(name, '_Elec'))) AS flex,
        sum(value) FILTER (WHERE object = 'nodes' AND property = 'Net DC Export') AS nx
    FROM fi WHERE region IS NOT NULL GROUP BY ALL
),
-- Areas with region or VRE facts, dense over the grid, plus the system row.
net_regions AS (
    SELECT g.model, f.region, g.timestamp,
           coalesce(s.cl, 0) AS cl, coalesce(s.load, 0) AS load, coalesce(s.use, 0) AS use,
           coalesce(s.nat, 0) AS nat, coalesce(s.sl, 0) AS sl, coalesce(s.av, 0) AS av,
           coalesce(s.gv, 0) AS gv, coalesce(s.sg, 0) AS sg, coalesce(s.flex, 0) AS flex, coalesce(s.nx, 0) AS nx
    FROM grid g JOIN area_flags f ON f.model = g.model AND (f.has_regions OR f.has_vre)
    LEFT JOIN area_sums s ON s.model = g.model AND s.region = f.region AND s.timestamp = g.timestamp
),
net_areas AS (
    SELECT * FROM net_regions
    UNION ALL
    SELECT model, 'Overall' AS region, timestamp, sum(cl), sum(load), sum(use), sum(nat), sum(sl), sum(av),
           sum(gv), sum(sg), sum(flex), sum(nx)
    FROM net_regions GROUP BY model, timestamp
),
net_ramps AS (
    SELECT model, region, timestamp, cl - av AS net,
           CASE WHEN row_number() OVER w <= 1 THEN 0 ELSE (cl - av) - lag(cl - av, 1) OVER w END AS ramp1_mw,
           CASE WHEN row_number() OVER w <= 3 THEN 0 ELSE (cl - av) - lag(cl - av, 3) OVER w END AS ramp3_mw,
           max(cl) OVER (PARTITION BY model, region, CAST(timestamp AS DATE)) AS day_peak
    FROM net_areas
    WINDOW w AS (PARTITION BY model, region ORDER BY timestamp)
)
,
-- Annual parent-child facts (emissions), by the annual rules, with the child's attributes.
r_phase AS (
    SELECT model AS raw_model,
           CASE WHEN bool_or(phase = 'ST') THEN 'ST' ELSE 'LT' END AS phase
    FROM annual_relations GROUP BY model
),
r_lab AS (
    SELECT p.raw_model, p.phase, trim(a.label) AS alias_label
    FROM r_phase p LEFT JOIN scenario_aliases a ON a.raw_name = p.raw_model
),
r_scen AS (
    SELECT raw_model, phase,
           CASE WHEN alias_label IS NULL OR count(*) OVER (PARTITION BY alias_label) > 1
                THEN raw_model ELSE alias_label END AS model
    FROM r_lab
),
r_rows AS (
    SELECT DISTINCT r.model AS raw_model, r.object, r.parent, r.child, r.property, r.timestamp,
           CASE WHEN lower(CAST(r.value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE r.value END AS value
    FROM annual_relations r JOIN r_scen s ON r.model = s.raw_model AND r.phase = s.phase
),
far AS (
    SELECT s.model, g.object, g.parent, g.child, g.property, g.timestamp, g.value,
           e.category, e.capacity_category, e.region, e.subregion
    FROM r_rows g JOIN r_scen s ON g.raw_model = s.raw_model
    JOIN ent e ON e.name = g.child AND e.object = CASE g.object
        WHEN 'emissions_generators' THEN 'generators' WHEN 'emissions_fuels' THEN 'fuels'
        WHEN 'reserves_generators' THEN 'generators' WHEN 'reserves_batteries' THEN 'batteries' END
),
co2_gen AS (
    SELECT model, region, category, sum(value) AS co2_t
    FROM far WHERE object = 'emissions_generators' AND contains(parent, 'CO2') GROUP BY ALL
)
,
-- Hourly parent-child facts (reserve providers), with the child's attributes and the parent's type.
ir_phase AS (
    SELECT model AS raw_model,
           CASE WHEN bool_or(phase = 'ST') THEN 'ST' ELSE 'LT' END AS phase
    FROM interval_relations GROUP BY model
),
ir_lab AS (
    SELECT p.raw_model, p.phase, trim(a.label) AS alias_label
    FROM ir_phase p LEFT JOIN scenario_aliases a ON a.raw_name = p.raw_model
),
ir_scen AS (
    SELECT raw_model, phase,
           CASE WHEN alias_label IS NULL OR count(*) OVER (PARTITION BY alias_label) > 1
                THEN raw_model ELSE alias_label END AS model
    FROM ir_lab
),
ir_rows AS (
    SELECT DISTINCT r.model AS raw_model, r.object, r.parent, r.child, r.property, r.timestamp,
           CASE WHEN lower(CAST(r.value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE r.value END AS value
    FROM interval_relations r JOIN ir_scen s ON r.model = s.raw_model AND r.phase = s.phase
    WHERE NOT (month(r.timestamp) = 2 AND day(r.timestamp) = 29)
),
fir AS (
    SELECT s.model, g.object, g.parent, g.child, g.property, g.timestamp, g.value,
           CASE WHEN g.object LIKE 'reserves%' THEN coalesce(rk.kind, split_part(g.parent, '_', 1))
                ELSE split_part(g.parent, '_', 1) END AS parent_type,
           e.category, e.capacity_category, e.region, e.subregion
    FROM ir_rows g JOIN ir_scen s ON g.raw_model = s.raw_model
    JOIN ent e ON e.name = g.child AND e.object = CASE g.object
        WHEN 'emissions_generators' THEN 'generators' WHEN 'emissions_fuels' THEN 'fuels'
        WHEN 'reserves_generators' THEN 'generators' WHEN 'reserves_batteries' THEN 'batteries' END
    LEFT JOIN (SELECT name, any_value(kind) AS kind FROM ent WHERE object = 'reserves' GROUP BY name) rk
        ON rk.name = g.parent
),
-- Operating cost components per scenario, region and technology (million USD).
ramp_cost_rows AS (
    SELECT model, region, category, sum(change * coalesce(ramp_cost, 0)) / 1e6 AS cost_musd
    FROM (
        SELECT model, region, category, ramp_cost,
               CASE WHEN row_number() OVER w = 1 THEN 0 ELSE coalesce(abs(value - lag(value) OVER w), 0) END AS change
        FROM fi WHERE object = 'generators' AND property = 'Generation'
        WINDOW w AS (PARTITION BY model, name ORDER BY timestamp)
    ) WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY ALL
),
opex AS (
    SELECT f.model, f.region, f.category, c.component, c.cost_musd
    FROM (
        SELECT model, region, category,
               coalesce(sum(value) FILTER (WHERE property = 'Emissions Cost'), 0) / 1e3 AS em,
               coalesce(sum(value) FILTER (WHERE property = 'Fuel Cost'), 0) / 1e3 AS fuel,
               coalesce(sum(value) FILTER (WHERE property = 'Start & Shutdown Cost'), 0) / 1e3 AS ss,
               coalesce(sum(value * coalesce(vom, 0)) FILTER (WHERE property = 'Generation'), 0) / 1e3 AS vom,
               bool_or(property = 'Emissions Cost') AS has_em, bool_or(property = 'Fuel Cost') AS has_fuel,
               bool_or(property = 'Start & Shutdown Cost') AS has_ss, bool_or(property = 'Generation') AS has_vom
        FROM (SELECT f.*, e.vom FROM fa f JOIN ent e ON e.object = f.object AND e.name = f.name) f
        WHERE object IN ('generators', 'batteries') AND region IS NOT NULL AND category IS NOT NULL
        GROUP BY ALL
    ) f, LATERAL (VALUES ('Emissions', em, has_em), ('Fuel', fuel, has_fuel),
                         ('Start & Shutdown', ss, has_ss), ('VO&M', vom, has_vom)) c(component, cost_musd, present)
    WHERE c.present
    UNION ALL
    SELECT model, region, category, 'Ramp', cost_musd FROM ramp_cost_rows
)
,
-- The hourly dispatch stack per area (MW): generation by technology, trade, load parts,
-- net load, curtailment and unserved energy, for every area with facts.
stack_fixed AS (
    SELECT g.model, f.region, g.timestamp,
           coalesce(s.nx, 0) AS nx, coalesce(s.load, 0) AS load, coalesce(s.sl, 0) AS sl,
           coalesce(s.cl, 0) - coalesce(s.av, 0) + coalesce(s.sl, 0) AS net,
           coalesce(s.av, 0) - coalesce(s.gv, 0) AS curt, coalesce(s.use, 0) AS use
    FROM grid g JOIN area_flags f ON f.model = g.model
    LEFT JOIN area_sums s ON s.model = g.model AND s.region = f.region AND s.timestamp = g.timestamp
),
stack_gen AS (
    SELECT g.model, f.region, g.timestamp, c.category AS series, coalesce(v.x, 0) AS value_mw
    FROM grid g JOIN area_flags f ON f.model = g.model
    JOIN (SELECT DISTINCT model, category FROM fi WHERE object IN ('generators', 'batteries') AND category IS NOT NULL) c
        ON c.model = g.model
    LEFT JOIN (
        SELECT model, region, category, timestamp, sum(value) FILTER (WHERE property = 'Generation') AS x
        FROM fi WHERE object IN ('generators', 'batteries') AND region IS NOT NULL AND category IS NOT NULL GROUP BY ALL
    ) v ON v.model = g.model AND v.region = f.region AND v.category = c.category AND v.timestamp = g.timestamp
),
system_stack AS (
    SELECT model, timestamp, series, value_mw / 1000 AS value_gw FROM (
        SELECT model, timestamp, series, sum(value_mw) AS value_mw FROM stack_gen GROUP BY ALL
        UNION ALL
        SELECT model, timestamp, series, value_mw FROM (
            SELECT model, timestamp,
                   greatest(sum(nx), 0) AS "Exports", greatest(-sum(nx), 0) AS "Imports",
                   sum(load) AS "Total Load", sum(sl) AS "Storage Load", sum(load) - sum(sl) AS "Underlying Load",
                   sum(net) AS "Net Load", sum(net) + greatest(sum(nx), 0) AS "Net Load w/ Exports",
                   sum(curt) AS "Curtailment", sum(use) AS "Unserved Energy"
            FROM stack_fixed GROUP BY model, timestamp
        ) UNPIVOT (value_mw FOR series IN ("Exports", "Imports", "Total Load", "Storage Load", "Underlying Load",
                                            "Net Load", "Net Load w/ Exports", "Curtailment", "Unserved Energy"))
    )
)
