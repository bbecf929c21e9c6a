-- Annual exports, imports and net exports per transmission corridor.
, c AS (
    SELECT model, reg_from, reg_to,
           coalesce(sum(value) FILTER (WHERE property = 'Flow'), 0) AS exports_gwh,
           coalesce(sum(value) FILTER (WHERE property = 'Flow Back'), 0) AS imports_gwh
    FROM fa WHERE object = 'lines' GROUP BY ALL
)
SELECT model, reg_from, reg_to, exports_gwh, imports_gwh, exports_gwh - imports_gwh AS net_gwh FROM c
