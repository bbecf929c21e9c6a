-- Hourly net load: customer demand minus available variable renewables (MW).
SELECT model, region, timestamp, cl - av AS net_load_mw FROM net_areas
