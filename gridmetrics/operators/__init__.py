"""Relational building blocks shared by the metrics: dense series over a
scenario's grid, system totals, duration curves, lags, daily peaks, extremes
with their timestamps, quantiles, top periods and scenario comparisons."""
