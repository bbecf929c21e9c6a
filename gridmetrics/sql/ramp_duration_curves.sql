-- Duration curves of the system's one- and three-hour net load ramps.
, r AS (
    SELECT model, timestamp, ramp1_mw, ramp3_mw,
           CASE WHEN day_peak = 0 THEN NULL ELSE 100 * ramp1_mw / day_peak END AS ramp1_pct,
           CASE WHEN day_peak = 0 THEN NULL ELSE 100 * ramp3_mw / day_peak END AS ramp3_pct
    FROM net_ramps WHERE region = 'Overall'
),
v AS (SELECT * FROM r UNPIVOT (value FOR variant IN (ramp1_mw, ramp3_mw, ramp1_pct, ramp3_pct)))
SELECT model, variant, row_number() OVER (PARTITION BY model, variant ORDER BY value DESC, timestamp) - 1 AS rank, value
FROM v WHERE value IS NOT NULL
