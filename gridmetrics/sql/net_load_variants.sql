-- Hourly net load after curtailment, before load shifting and with storage (MW).
SELECT model, region, timestamp,
       cl - gv AS curtail,
       nat + flex - av AS orig,
       cl - av - sg + sl AS sto,
       cl - gv - sg + sl AS sto_curtail
FROM net_areas
