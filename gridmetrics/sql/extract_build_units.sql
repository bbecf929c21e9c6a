-- Expansion build decisions scaled by the 1.05 planning margin, rounded half to even.
SELECT model, member, name, CAST(year AS INTEGER) AS year,
       CAST(round_even(CAST(value AS DECIMAL(28, 8)) * 1.05, 0) AS DOUBLE) AS value
FROM build_units
