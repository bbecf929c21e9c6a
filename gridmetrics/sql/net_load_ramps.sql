-- One- and three-hour net load ramps (MW and % of the day's peak customer load).
SELECT model, region, timestamp, ramp1_mw, ramp3_mw,
       CASE WHEN day_peak = 0 THEN NULL ELSE 100 * ramp1_mw / day_peak END AS ramp1_pct,
       CASE WHEN day_peak = 0 THEN NULL ELSE 100 * ramp3_mw / day_peak END AS ramp3_pct
FROM net_ramps
