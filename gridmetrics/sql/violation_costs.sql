-- Annual fuel-contract and minimum-energy violation costs booked to technologies (million USD).
SELECT model, 'Gas' AS category, 'Take-or-Pay' AS component, coalesce(sum(value), 0) / 1e3 AS cost_musd
FROM fa WHERE object = 'fuelcontracts' AND property = 'Take-or-Pay Violation Cost' GROUP BY model
UNION ALL
SELECT model, 'Coal', 'Min Energy Violation', coalesce(sum(mev * ac), 0) / 1e3 FROM (
    SELECT model, name,
           sum(value) FILTER (WHERE property = 'Min Energy Violation') AS mev,
           sum(value) FILTER (WHERE property = 'Average Cost') AS ac
    FROM fa WHERE object = 'generators' AND category = 'Coal'
      AND property IN ('Min Energy Violation', 'Average Cost') GROUP BY ALL
) GROUP BY model
