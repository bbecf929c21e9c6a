"""Scalar column helpers.

Everything here returns a `Column` made of Spark built-ins so it stays inside
whole-stage code generation; nothing evaluates in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN and NULL both mean "missing"; keep only NULL."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def norm_object_type(c: str | Column) -> Column:
    """Object type compared ignoring case and surrounding spaces."""
    return F.lower(F.trim(col(c)))


def simplify_technology(c: str | Column) -> Column:
    """Drop every 'NEW ' and then every space followed by a digit 1 to 5.

    The replacements run one after another in this order, as plain string
    replacements, so NULL passes through unchanged.
    """
    c = col(c)
    for token in ("NEW ", " 1", " 2", " 3", " 4", " 5"):
        c = F.replace(c, F.lit(token), F.lit(""))
    return c


def feb29(ts: str | Column) -> Column:
    ts = col(ts)
    return (F.month(ts) == 2) & (F.dayofmonth(ts) == 29)


def sumif(cond: Column, value: str | Column = "value") -> Column:
    """sum(value) over the rows meeting `cond`; NULL when none do."""
    return F.sum(F.when(cond, col(value)))


def ratio(a: str | Column, b: str | Column) -> Column:
    """a / b; NULL where b is 0 or either is NULL."""
    return F.try_divide(col(a), col(b))


def pollutant(parent: str | Column) -> Column:
    """Pollutant family: the relation parent up to its first underscore."""
    return F.substring_index(col(parent), "_", 1)
