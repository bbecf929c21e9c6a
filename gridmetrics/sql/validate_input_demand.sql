-- Input demand energy and peak, scaled for losses, beside the modelled load per region.
SELECT 'input' AS source, region, sum(mw) * 1.066 / 1000 AS energy_gwh, max(mw) * 1.066 AS peak_mw
FROM input_demand WHERE mw IS NOT NULL AND NOT (month(datetime) = 2 AND day(datetime) = 29)
GROUP BY region
UNION ALL
SELECT model, region, sum(x) / 1000, max(x) FROM (
    SELECT model, region, timestamp, sum(value) AS x FROM fi
    WHERE object = 'regions' AND property = 'Load' AND region IS NOT NULL GROUP BY ALL
) GROUP BY model, region
