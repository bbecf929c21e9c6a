-- Hourly regional dispatch stack (MW).
, fixed AS (
    SELECT model, region, timestamp,
           greatest(nx, 0) AS "Exports", greatest(-nx, 0) AS "Imports", load AS "Total Load", sl AS "Storage Load",
           load - sl AS "Underlying Load", net AS "Net Load", net + greatest(nx, 0) AS "Net Load w/ Exports",
           curt AS "Curtailment", use AS "Unserved Energy"
    FROM stack_fixed
)
SELECT model, region, timestamp, series, value_mw FROM stack_gen
UNION ALL
SELECT model, region, timestamp, series, value_mw FROM fixed
UNPIVOT (value_mw FOR series IN ("Exports", "Imports", "Total Load", "Storage Load", "Underlying Load",
                                 "Net Load", "Net Load w/ Exports", "Curtailment", "Unserved Energy"))
