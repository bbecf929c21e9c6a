-- Largest upward one- and three-hour net load ramps per area.
SELECT model, region, max(ramp1_mw) AS max_ramp1_mw, max(ramp3_mw) AS max_ramp3_mw,
       max(CASE WHEN day_peak = 0 THEN NULL ELSE 100 * ramp1_mw / day_peak END) AS max_ramp1_pct,
       max(CASE WHEN day_peak = 0 THEN NULL ELSE 100 * ramp3_mw / day_peak END) AS max_ramp3_pct
FROM net_ramps GROUP BY model, region
