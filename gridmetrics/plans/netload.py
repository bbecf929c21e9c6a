"""Net load and flexibility: net load and its variants, duration curves,
ramps, daily cycling, quantiles and the effect of load shifting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.operators.series import (
    day_window,
    duration_curve,
    lag_difference,
    quantiles_at,
)
from gridmetrics.plans.base import area_series, net_load_expr
from gridmetrics.settings import CURVE_HEAD_FRACTION, OVERALL, TOP_K
from gridmetrics.study import Study, report

def net_domain():
    """Areas with region facts or VRE plants."""
    return F.col("has_regions") | F.col("has_vre")
VARIANTS = ("curtail", "orig", "sto", "sto_curtail")


def _variant_columns() -> dict:
    cl, av, gv = F.col("customer_load"), F.col("vre_available"), F.col("vre_generation")
    sg, sl = F.col("storage_generation"), F.col("storage_load")
    unshifted = F.col("native_load") + F.col("flex_x")
    curtail = cl - gv
    return {
        "curtail": curtail,
        "orig": unshifted - av,
        "sto": cl - av - sg + sl,
        "sto_curtail": curtail - sg + sl,
    }


@report
def net_load(study: Study) -> DataFrame:
    """Customer demand minus available VRE per scenario, region and hour,
    with a system total."""
    return area_series(study, {"net_load_mw": net_load_expr()}, net_domain())


@report
def net_load_variants(study: Study) -> DataFrame:
    """Net load after curtailment, before load shifting and with storage."""
    return area_series(study, _variant_columns(), net_domain())


@report
def net_load_duration_curves(study: Study) -> DataFrame:
    """Duration curves of net load and its four variants per scenario and area."""
    cols = {"net": net_load_expr(), **_variant_columns()}
    s = area_series(study, cols, net_domain())
    long = s.unpivot(["model", "region", "timestamp"], list(cols), "variant", "value_mw")
    curve = duration_curve(long, ["model", "variant", "region"], "value_mw", ranges=study.ranges)
    return curve.select("model", "variant", "region", "rank", "value_mw")


def _ramps(study: Study) -> DataFrame:
    s = area_series(study, {"net": net_load_expr(), "cl": F.col("customer_load")}, net_domain())
    keys = ["model", "region"]
    s = lag_difference(s, keys, "net", 1, "ramp1_mw", ranges=study.ranges)
    s = lag_difference(s, keys, "net", 3, "ramp3_mw", ranges=study.ranges)
    peak = F.max("cl").over(day_window(keys))
    s = s.withColumn("_peak", peak)
    for n in ("ramp1", "ramp3"):
        s = s.withColumn(
            f"{n}_pct", F.when(F.col("_peak") == 0, F.lit(None).cast("double")).otherwise(
                F.lit(100.0) * F.col(f"{n}_mw") / F.col("_peak"))
        )
    return s


@report
def net_load_ramps(study: Study) -> DataFrame:
    """One- and three-hour net load ramps in MW and % of the day's peak customer load."""
    return _ramps(study).select("model", "region", "timestamp", "ramp1_mw", "ramp3_mw", "ramp1_pct", "ramp3_pct")


@report
def peak_ramps(study: Study) -> DataFrame:
    """Largest upward ramps per scenario and area (areas summed first)."""
    r = _ramps(study)
    return r.groupBy("model", "region").agg(
        *[F.max(c).alias(f"max_{c}") for c in ("ramp1_mw", "ramp3_mw", "ramp1_pct", "ramp3_pct")]
    )


@report
def ramp_duration_curves(study: Study) -> DataFrame:
    """Duration curves of the system's ramp series."""
    r = _ramps(study).where(F.col("region") == OVERALL)
    cols = ["ramp1_mw", "ramp3_mw", "ramp1_pct", "ramp3_pct"]
    long = r.unpivot(["model", "timestamp"], cols, "variant", "value")
    return duration_curve(long, ["model", "variant"], "value", ranges=study.ranges)


@report
def daily_cycling(study: Study) -> DataFrame:
    """Daily swing of net load per scenario and area, with ranks."""
    s = net_load(study).withColumn("day", F.to_date("timestamp"))
    d = s.groupBy("model", "region", "day").agg(F.max("net_load_mw").alias("mx"), F.min("net_load_mw").alias("mn"))
    d = d.withColumn("cycling_mw", F.col("mx") - F.col("mn")).withColumn(
        "cycling_pct", F.when(F.col("mx") == 0, F.lit(None).cast("double")).otherwise(F.col("cycling_mw") / F.col("mx"))
    )
    w = Window.partitionBy("model", "region")
    d = d.withColumn("rank_mw", F.row_number().over(w.orderBy(F.col("cycling_mw").desc_nulls_last(), "day")) - 1)
    d = d.withColumn("rank_pct", F.row_number().over(w.orderBy(F.col("cycling_pct").desc_nulls_last(), "day")) - 1)
    return d.select(
        "model", "region", "day", "cycling_mw", "cycling_pct",
        F.col("rank_mw").cast("long").alias("rank_mw"), F.col("rank_pct").cast("long").alias("rank_pct"),
    )


@report
def daily_net_load(study: Study) -> DataFrame:
    """Daily mean and maximum system net load and the largest one-hour ramp
    (the midnight period left out)."""
    r = _ramps(study).where(F.col("region") == OVERALL).withColumn("day", F.to_date("timestamp"))
    not_midnight = F.date_format("timestamp", "HH:mm:ss.SSSSSS") != "00:00:00.000000"
    return r.groupBy("model", "day").agg(
        F.avg("net").alias("mean_mw"),
        F.max("net").alias("max_mw"),
        F.max(F.when(not_midnight, F.col("ramp1_mw"))).alias("max_ramp_mw"),
    )


def system_curves(study: Study, variants: tuple[str, ...] = ("net", "orig")) -> DataFrame:
    cols = {"net": net_load_expr(), **_variant_columns()}
    s = area_series(study, {v: cols[v] for v in variants}, net_domain()).where(F.col("region") == OVERALL)
    long = s.unpivot(["model", "timestamp"], list(variants), "variant", "value_mw")
    return duration_curve(long, ["model", "variant"], "value_mw", ranges=study.ranges)


@report
def dsm_peak_reduction(study: Study, k: int = TOP_K, series: DataFrame | None = None) -> DataFrame:
    """Mean over the top k ranks of (unshifted − actual) system net load curve.

    `series` may supply the system series (model, timestamp, net, orig) when a
    caller already has it."""
    if series is None:
        c = system_curves(study).where(F.col("rank") < k)
    else:
        long = series.unpivot(["model", "timestamp"], ["net", "orig"], "variant", "value_mw")
        c = duration_curve(long, ["model", "variant"], "value_mw", ranges=study.ranges).where(F.col("rank") < k)
    o = c.where(F.col("variant") == "orig").select("model", "rank", F.col("value_mw").alias("o"))
    n = c.where(F.col("variant") == "net").select("model", "rank", F.col("value_mw").alias("n"))
    return o.join(n, ["model", "rank"]).groupBy("model").agg(F.avg(F.col("o") - F.col("n")).alias("reduction_mw"))

def _system_net(study: Study) -> DataFrame:
    return net_load(study).where(F.col("region") == OVERALL).select("model", "timestamp", "net_load_mw")


@report
def net_load_curve_head(study: Study, fraction: float = CURVE_HEAD_FRACTION) -> DataFrame:
    """The top `fraction` of each scenario's system net load duration curve
    placed at x = (rank + 1) / m × fraction."""
    c = duration_curve(_system_net(study), ["model"], "net_load_mw", ranges=study.ranges)
    n = F.count(F.lit(1)).over(Window.partitionBy("model"))
    c = c.withColumn("_m", F.ceil(n * F.lit(fraction)))
    c = c.where(F.col("rank") < F.col("_m"))
    return c.select("model", "rank", ((F.col("rank") + 1) / F.col("_m") * F.lit(fraction)).alias("x"),
                    F.col("net_load_mw").alias("value_mw"))


@report
def net_load_quantiles(study: Study) -> DataFrame:
    """Min, lower quartile, median, upper quartile and max of system net load
    with the earliest timestamp holding each value."""
    quantiles = {"min": 0.0, "q25": 0.25, "median": 0.5, "q75": 0.75, "max": 1.0}
    found = quantiles_at(_system_net(study), ["model"], "net_load_mw", quantiles)
    return found.select("model", "metric", F.col("value").alias("value_mw"), "at")


@report
def approx_net_load_quantiles(study: Study, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of net load per scenario and area.

    Uses Spark's mergeable quantile sketch (`percentile_approx`), so each
    series is summarised map-side and never gathered whole in one task.
    """
    ps = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    s = net_load(study)
    agg = s.groupBy("model", "region").agg(
        F.percentile_approx("net_load_mw", ps, accuracy).alias("_q")
    )
    return agg.select(
        "model", "region",
        F.posexplode("_q").alias("_i", "value_mw"),
    ).select("model", "region", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1).alias("p"), "value_mw")


@report
def net_load_median_period(study: Study) -> DataFrame:
    """The period whose percentile rank (average rank / n) is closest to 0.5."""
    s = _system_net(study).where(F.col("net_load_mw").isNotNull())
    w = Window.partitionBy("model")
    s = s.withColumn("_rank", F.rank().over(w.orderBy("net_load_mw")))
    s = s.withColumn("_ties", F.count(F.lit(1)).over(Window.partitionBy("model", "net_load_mw")))
    s = s.withColumn("_n", F.count(F.lit(1)).over(w))
    pr = (F.col("_rank") + (F.col("_ties") - 1) / 2.0) / F.col("_n")
    s = s.withColumn("_d", F.abs(pr - F.lit(0.5)))
    best = s.groupBy("model").agg(F.min(F.struct("_d", "timestamp", "net_load_mw")).alias("_b"))
    return best.select("model", F.col("_b.timestamp").alias("at"), F.col("_b.net_load_mw").alias("value_mw"))
