-- Duration curves of net load and its four variants per area.
, v AS (
    SELECT model, region, timestamp, variant, value_mw FROM (
        SELECT model, region, timestamp, cl - av AS net, cl - gv AS curtail, nat + flex - av AS orig,
               cl - av - sg + sl AS sto, cl - gv - sg + sl AS sto_curtail
        FROM net_areas
    ) UNPIVOT (value_mw FOR variant IN (net, curtail, orig, sto, sto_curtail))
)
SELECT model, variant, region,
       row_number() OVER (PARTITION BY model, variant, region ORDER BY value_mw DESC, timestamp) - 1 AS rank,
       value_mw
FROM v WHERE value_mw IS NOT NULL
