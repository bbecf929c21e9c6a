-- Daily mean and maximum system net load and the day's largest one-hour ramp.
SELECT model, CAST(timestamp AS DATE) AS day, avg(net) AS mean_mw, max(net) AS max_mw,
       max(ramp1_mw) FILTER (WHERE hour(timestamp) <> 0 OR minute(timestamp) <> 0) AS max_ramp_mw
FROM net_ramps WHERE region = 'Overall' GROUP BY ALL
