-- Hourly system dispatch stack (GW), trade netted across regions before the split.
SELECT model, timestamp, series, value_gw FROM system_stack
