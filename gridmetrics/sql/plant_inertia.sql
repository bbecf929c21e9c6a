-- Hourly inertia of each plant (MW.s) from units online, capacity and its inertia constants.
, p AS (
    SELECT model, name, timestamp,
           any_value(value) FILTER (WHERE property = 'Units') AS units,
           any_value(value) FILTER (WHERE property = 'Units Generating') AS gen,
           any_value(value) FILTER (WHERE property = 'Installed Capacity') AS cap,
           bool_or(property = 'Units') AND bool_or(property = 'Units Generating')
               AND bool_or(property = 'Installed Capacity') AS complete,
           any_value(inertia_low) AS lo, any_value(inertia_hi) AS hi
    FROM fi WHERE object = 'generators' GROUP BY ALL
)
SELECT model, name, timestamp,
       CASE WHEN units = 0 THEN NULL ELSE gen / units * cap * lo END AS inertia_low,
       CASE WHEN units = 0 THEN NULL ELSE gen / units * cap * hi END AS inertia_high
FROM p WHERE complete
