"""Spark-native post-processing of power-system simulation results.

The package turns long tables of annual and hourly simulation outputs for many
scenarios into the metrics planners ask for: demand, generation mix, capacity
factors, curtailment, net load, ramps, duration curves, adequacy, inertia,
trade, costs, emissions and scenario comparisons.  Every metric is a lazy
DataFrame built from one shared set of cleaned fact tables, keyed by scenario,
so a single Spark job covers all scenarios at once.
"""

from gridmetrics.study import Study

__all__ = ["Study"]
