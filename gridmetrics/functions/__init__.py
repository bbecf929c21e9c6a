"""Column expressions used across the metrics (all JVM-side built-ins)."""

from gridmetrics.functions.scalar import (
    feb29,
    nan_to_null,
    norm_object_type,
    pollutant,
    ratio,
    simplify_technology,
    sumif,
)

__all__ = [
    "feb29",
    "nan_to_null",
    "norm_object_type",
    "pollutant",
    "ratio",
    "simplify_technology",
    "sumif",
]
