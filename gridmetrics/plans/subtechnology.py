"""Views below the usual level of detail: sub-technologies, single regions, single lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions import sumif
from gridmetrics.operators.series import dense_keys, dense_sum, domain, duration_curve, lag_difference, with_total
from gridmetrics.plans import netload, renewables
from gridmetrics.plans.generation import capacity_rows, fleet_annual, generation_series, installed_capacity
from gridmetrics.settings import FLEET, OVERALL
from gridmetrics.study import Study, report

# Scenarios whose raw name contains this text run co-firing plants on their second fuel.
COFIRING_SCENARIOS = "Base"


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


@report
def subtechnology_dispatch(study: Study) -> DataFrame:
    """Hourly generation, ramps, available and spare capacity (MW) of each sub-technology
    per scenario and region.  The system row adds up the regions' columns."""
    known = F.col("region").isNotNull() & F.col("capacity_category").isNotNull()
    present = study.present(*FLEET).where(known).withColumnRenamed("capacity_category", "sub_technology")
    rows = study.summed(*FLEET, properties=("Generation", "Available Capacity")).where(known).select(
        "model", "region", F.col("capacity_category").alias("sub_technology"), "timestamp",
        F.when(F.col("property") == "Generation", F.col("value")).alias("generation_mw"),
        F.when(F.col("property") == "Available Capacity", F.col("value")).alias("available_mw"))
    series = ["model", "region", "sub_technology"]
    dense = dense_keys(study.grid, domain(present, "model", "region"), domain(present, "model", "sub_technology"))
    s = dense_sum(rows, [*series, "timestamp"], ["generation_mw", "available_mw"], dense)
    s = s.withColumn("undispatched_mw", F.greatest(F.col("available_mw") - F.col("generation_mw"), F.lit(0.0)))
    s = lag_difference(s, series, "generation_mw", 1, "ramp1_mw", ranges=study.ranges)
    s = lag_difference(s, series, "generation_mw", 3, "ramp3_mw", ranges=study.ranges)
    values = ["generation_mw", "available_mw", "undispatched_mw", "ramp1_mw", "ramp3_mw"]
    return with_total(s.select(*series, "timestamp", *values), [*series, "timestamp"], "region", values)


@report
def subtechnology_fleet(study: Study, cofiring_scenarios: str = COFIRING_SCENARIOS) -> DataFrame:
    """Annual generation and capacity by sub-technology.  In co-firing scenarios (raw names that
    contain cofiring_scenarios) co-firing plants count under their co-firing category."""
    cofires = (F.col("scenario").contains(cofiring_scenarios) & F.coalesce(F.col("cofiring") == "Y", F.lit(False))
               & F.col("cofiring_category").isNotNull())
    f = fleet_annual(study).select(
        "model", "region", F.when(cofires, F.col("cofiring_category")).otherwise(F.col("category")).alias("category"),
        F.when(cofires, F.col("cofiring_category")).otherwise(F.col("capacity_category")).alias("sub_technology"),
        "property", "weo_tech", "value")
    keys = ["model", "region", "category", "sub_technology"]
    return f.dropna(subset=keys).groupBy(*keys).agg(
        _z(sumif(F.col("property") == "Generation")).alias("generation_gwh"), _z(sumif(capacity_rows())).alias("capacity_mw"))


@report
def generation_duration_by_region(study: Study) -> DataFrame:
    """Duration curve of each technology's hourly output per region, absolute and relative to
    the capacity installed there."""
    keys = ["model", "region", "category"]
    curve = duration_curve(generation_series(study).where(F.col("region") != OVERALL), keys, "generation_mw", ranges=study.ranges)
    c = curve.join(installed_capacity(study), keys, "left")
    return c.select(*keys, "rank", "generation_mw",
                    (F.col("generation_mw") / F.nullif(F.col("capacity_mw"), F.lit(0.0))).alias("normalised"))


@report
def curtailment_by_region_daily(study: Study) -> DataFrame:
    """Daily curtailment of variable renewables per region (GWh) and its share of the energy available."""
    s = renewables.vre_curtailment_series(study).groupBy("model", "region", F.to_date("timestamp").alias("day")).agg(
        (F.sum("available_mw") / 1000).alias("available_gwh"), (F.sum("generation_mw") / 1000).alias("generation_gwh"))
    s = s.withColumn("curtailed_gwh", F.col("available_gwh") - F.col("generation_gwh"))
    return s.withColumn("curtailed_share", F.col("curtailed_gwh") / F.nullif(F.col("available_gwh"), F.lit(0.0)))


@report
def unshifted_net_load_ramps(study: Study) -> DataFrame:
    """One- and three-hour ramps (MW) of net load as it would be without load shifting."""
    s = netload.net_load_variants(study)
    s = lag_difference(s, ["model", "region"], "orig", 1, "ramp1_mw", ranges=study.ranges)
    s = lag_difference(s, ["model", "region"], "orig", 3, "ramp3_mw", ranges=study.ranges)
    return s.select("model", "region", "timestamp", "ramp1_mw", "ramp3_mw")


@report
def line_flow_series(study: Study) -> DataFrame:
    """Hourly flow, limits (MW) and loading (%) of each line and of each corridor, the lines
    between the same two regions in the same direction."""
    f = study.lines.where(F.col("object") == "lines")
    lines = f.groupBy("model", "name", "timestamp", "reg_from", "reg_to").agg(
        sumif(F.col("property") == "Flow").alias("flow_mw"),
        sumif(F.col("property") == "Export Limit").alias("export_limit_mw"),
        F.abs(sumif(F.col("property") == "Import Limit")).alias("import_limit_mw"))
    corridors = lines.where("reg_from is not null and reg_to is not null").groupBy("model", "timestamp", "reg_from", "reg_to").agg(
        *[F.sum(c).alias(c) for c in ("flow_mw", "export_limit_mw", "import_limit_mw")]
    ).withColumn("name", F.concat_ws("-", "reg_from", "reg_to"))
    both = lines.withColumn("level", F.lit("line")).unionByName(corridors.withColumn("level", F.lit("corridor")))
    limit = F.when(F.col("flow_mw") >= 0, F.col("export_limit_mw")).otherwise(F.col("import_limit_mw"))
    return both.select("model", "level", "name", "timestamp", "reg_from", "reg_to", "flow_mw", "export_limit_mw", "import_limit_mw",
                       (100 * F.abs("flow_mw") / F.nullif(limit, F.lit(0.0))).alias("loading_pct"))


@report
def series_completeness(study: Study) -> DataFrame:
    """Hourly series with missing periods or values, and their longest gap.

    Only the values that exist are read: each one's place in its scenario's periods tells
    how many are missing before it, so no row is made for a missing period."""
    place = F.row_number().over(Window.partitionBy("model").orderBy("timestamp"))
    grid = study.grid.withColumn("place", place)
    series = ["model", "object", "name", "property"]
    values = study.interval.where(F.col("value").isNotNull()).select(*series, "timestamp").join(grid, ["model", "timestamp"])
    before = F.lag("place", 1, 0).over(Window.partitionBy(*series).orderBy("place"))
    gaps = values.withColumn("after", before).withColumn("missing", F.col("place") - F.col("after") - 1)

    def gap(length: Column, start: Column) -> Column:
        return F.struct(length.cast("long").alias("length"), (-start).cast("long").alias("start"))

    found = gaps.groupBy(*series).agg(
        F.count("*").alias("n"), F.max("place").alias("last"),
        F.min(F.when(F.col("missing") > 0, F.col("after") + 1)).alias("first"), F.max(gap(F.col("missing"), F.col("after") + 1)).alias("longest"))
    totals = grid.groupBy("model").agg(F.count("*").alias("expected_periods"))
    s = study.presence.select(*series).distinct().join(totals, "model").join(found, series, "left")
    last = F.coalesce("last", F.lit(0))
    s = s.select(
        *series, "expected_periods", (F.col("expected_periods") - F.coalesce("n", F.lit(0))).alias("missing_periods"),
        F.coalesce("first", last + 1).alias("first"),
        F.greatest("longest", gap(F.col("expected_periods") - last, last + 1)).alias("longest")).where("missing_periods > 0")
    at = grid.select("model", F.col("timestamp").alias("first_missing"), F.col("place").alias("first"))
    gap_at = grid.select("model", F.col("timestamp").alias("longest_gap_start"), F.col("place").alias("start"))
    return s.withColumn("start", -F.col("longest.start")).join(at, ["model", "first"]).join(gap_at, ["model", "start"]).select(
        *series, "expected_periods", "missing_periods", "first_missing", F.col("longest.length").alias("longest_gap_periods"), "longest_gap_start")
