-- Periods and days per scenario, periods per day and the length of a period in hours.
, r AS (
    SELECT model, count(DISTINCT timestamp) AS periods, count(DISTINCT CAST(timestamp AS DATE)) AS days
    FROM fi WHERE object = 'regions' GROUP BY model
)
SELECT model, periods, days, periods / days AS periods_per_day, 24 / (periods / days) AS step_hours FROM r
