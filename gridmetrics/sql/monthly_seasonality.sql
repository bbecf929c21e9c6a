-- Monthly energy (TWh) of every system dispatch-stack series.
SELECT model, last_day(timestamp) AS month, series, sum(value_gw) / 1000 AS value_twh FROM system_stack GROUP BY ALL
