"""Shared hourly aggregates.

Most hourly metrics are sums of a few properties per scenario, region and
period.  `area_measures` computes all of them in one pass over the clean
facts (one shuffle, with map-side partial aggregation), dense over each
scenario's grid and the regions that have any such fact.  Metrics select
and combine its columns; ratios, clamps and maxima are applied only after
summing to the level they report (regions or the system).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.operators.series import dense_keys, dense_sum
from gridmetrics.settings import FLEXIBLE_LOAD_KINDS, OVERALL, VRE
from gridmetrics.study import Study



def is_vre() -> Column:
    return (F.col("object") == "generators") & F.col("category").isin(*VRE)


def is_flexible_purchaser() -> Column:
    c = F.lit(False)
    for token, _ in FLEXIBLE_LOAD_KINDS:
        c = c | F.col("name").contains(token)
    return (F.col("object") == "purchasers") & c


def _region(props: Sequence[str]) -> Column:
    return (F.col("object") == "regions") & F.col("property").isin(*props)


# Shared hourly measures: name -> which facts it sums.
MEASURE_NAMES = (
    "load", "customer_load", "use", "native_load", "storage_load", "vre_available", "vre_generation",
    "storage_generation", "flex_x", "net_export", "gen_available", "available",
)


def measure_rules() -> dict[str, Column]:
    """Each shared measure and the condition on a fact row that makes it count."""
    return {
        "load": _region(["Load"]),
        "customer_load": _region(["Customer Load", "Unserved Energy"]),
        "use": _region(["Unserved Energy"]),
        "native_load": _region(["Native Load", "Unserved Energy"]),
        "storage_load": _region(["Battery Load", "Pump Load"]),
        "vre_available": is_vre() & (F.col("property") == "Available Capacity"),
        "vre_generation": is_vre() & (F.col("property") == "Generation"),
        "storage_generation": (F.col("object") == "batteries") & (F.col("property") == "Generation"),
        "flex_x": is_flexible_purchaser() & (F.col("property") == "x"),
        "net_export": (F.col("object") == "nodes") & (F.col("property") == "Net DC Export"),
        "gen_available": (F.col("object") == "generators") & (F.col("property") == "Available Capacity"),
        "available": ((F.col("object") == "generators") & (F.col("property") == "Available Capacity"))
        | ((F.col("object") == "batteries") & (F.col("property") == "Generation Capacity")),
    }

_OBJECTS = ("regions", "generators", "batteries", "purchasers", "nodes")
_PROPERTIES = (
    "Load", "Customer Load", "Unserved Energy", "Native Load", "Battery Load", "Pump Load",
    "Available Capacity", "Generation", "x", "Net DC Export", "Generation Capacity",
)

def domain_flags() -> dict[str, Column]:
    """Flags of an area: which kinds of hourly facts it has."""
    return {
        "has_regions": F.col("object") == "regions",
        "has_vre": is_vre(),
        "has_nodes": F.col("object") == "nodes",
        "has_generation": F.col("object").isin("generators", "batteries"),
        "has_generators": F.col("object") == "generators",
    }


def area_domain(study: Study) -> DataFrame:
    """(model, region) with flags telling which kinds of facts the region has."""
    f = study.present(*_OBJECTS).where(F.col("region").isNotNull())
    return f.groupBy("model", "region").agg(*[F.max(c).alias(n) for n, c in domain_flags().items()])


def _all_measures(study: Study) -> DataFrame:
    rules = measure_rules()
    f = study.interval.where(F.col("object").isin(*_OBJECTS) & F.col("property").isin(*_PROPERTIES)).where(
        reduce(Column.__or__, rules.values()))
    rows = f.select("model", "region", "timestamp", *[F.when(rules[n], F.col("value")).alias(n) for n in MEASURE_NAMES])
    regions = area_domain(study).select("model", "region")
    dense = dense_keys(study.grid, regions)
    return dense_sum(rows, ["model", "region", "timestamp"], MEASURE_NAMES, dense)


def area_measures(study: Study, names: Sequence[str] = MEASURE_NAMES) -> DataFrame:
    """Shared hourly sums per (model, region, timestamp), 0 where absent.

    All of them are summed in one pass and kept with the study, in buckets by
    scenario and period: reports read the columns they name and add regions up
    without a shuffle.  Facts of entities without a region are kept under a NULL
    region: regional reports leave them out, system totals include them."""
    return study.hourly_sums("area_sums", _all_measures).select("model", "region", "timestamp", *names)


def area_series(
    study: Study,
    columns: dict[str, Column],
    domain_flag: Column | None = None,
    overall: bool = True,
    measures: DataFrame | None = None,
) -> DataFrame:
    """Regional series of derived columns, plus an 'Overall' system row.

    `columns` are expressions over the shared measures; only those that they
    use are read.  The system row sums the measures over the
    kept regions first and then evaluates the expressions, so non-linear ones
    (clamps, ratios) are system-level.
    """
    if measures is None:
        measures = area_measures(study)
    m = measures.where(F.col("region").isNotNull())
    if domain_flag is not None:
        dom = area_domain(study).where(domain_flag).select("model", "region")
        m = m.join(dom, ["model", "region"], "left_semi")
    if overall:
        sums = [c for c in m.columns if c in MEASURE_NAMES]
        tot = m.groupBy("model", "timestamp").agg(*[F.sum(c).alias(c) for c in sums])
        m = m.unionByName(tot.withColumn("region", F.lit(OVERALL)).select(*m.columns))
    return m.select("model", "region", "timestamp", *[e.alias(n) for n, e in columns.items()])


def system_series(study: Study, columns: dict[str, Column]) -> DataFrame:
    """System-level (all regions summed) series of derived columns."""
    m = area_measures(study)
    sums = [c for c in m.columns if c in MEASURE_NAMES]
    tot = m.groupBy("model", "timestamp").agg(*[F.sum(c).alias(c) for c in sums])
    return tot.select("model", "timestamp", *[e.alias(n) for n, e in columns.items()])


def net_load_expr() -> Column:
    return F.col("customer_load") - F.col("vre_available")
