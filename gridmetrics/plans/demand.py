"""Demand and unserved energy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions import sumif
from gridmetrics.operators.series import dense_keys, dense_sum, domain, duration_curve, with_total
from gridmetrics.plans.base import area_series, net_load_expr
from gridmetrics.settings import FLEXIBLE_LOAD_KINDS
from gridmetrics.study import Study, report



def _z(c):
    return F.coalesce(c, F.lit(0.0))


@report
def annual_load(study: Study) -> DataFrame:
    """Annual load and customer load (GWh) per scenario and region from node results."""
    n = study.of("nodes", annual=True).where(F.col("region").isNotNull())
    return n.groupBy("model", "region").agg(
        _z(sumif(F.col("property") == "Load")).alias("load_gwh"),
        _z(sumif(F.col("property").isin("Customer Load", "Unserved Energy"))).alias("customer_load_gwh"),
    )


@report
def annual_unserved_energy(study: Study) -> DataFrame:
    """Annual unserved energy (GWh) per scenario and region from node results."""
    n = study.of("nodes", annual=True).where(F.col("region").isNotNull())
    return n.groupBy("model", "region").agg(_z(sumif(F.col("property") == "Unserved Energy")).alias("use_gwh"))


@report
def load_series(study: Study) -> DataFrame:
    """Hourly total load (MW) per scenario and region, with a system total."""
    return area_series(study, {"load_mw": F.col("load")}, F.col("has_regions"))


@report
def customer_load_series(study: Study) -> DataFrame:
    """Hourly demand before load shedding: customer load plus unserved energy."""
    return area_series(study, {"customer_load_mw": F.col("customer_load")}, F.col("has_regions"))


@report
def storage_load_series(study: Study) -> DataFrame:
    """Hourly charging demand of batteries and pumped storage."""
    return area_series(study, {"storage_load_mw": F.col("storage_load")}, F.col("has_regions"))


@report
def unshifted_load_series(study: Study) -> DataFrame:
    """Hourly native demand and demand before flexible loads were shifted."""
    return area_series(
        study,
        {"native_load_mw": F.col("native_load"), "unshifted_load_mw": F.col("native_load") + F.col("flex_x")},
        F.col("has_regions"),
    )


@report
def flexible_load_profiles(study: Study) -> DataFrame:
    """Hourly EV, DSM and electrolyser load after (Load) and before (x) shifting."""
    p = study.of("purchasers").where(F.col("region").isNotNull())
    regions = domain(study.present("purchasers"), "model", "region")
    kinds_arr = F.array(*[F.when(F.col("name").contains(tok), F.lit(kind)) for tok, kind in FLEXIBLE_LOAD_KINDS])
    rows = p.where(F.col("property").isin("Load", "x")).select(
        "model", "region", "timestamp", F.explode(F.array_compact(kinds_arr)).alias("kind"),
        F.when(F.col("property") == "Load", F.col("value")).alias("shifted_mw"),
        F.when(F.col("property") == "x", F.col("value")).alias("unshifted_mw"),
    )
    all_kinds = F.array(*[F.lit(kind) for _, kind in FLEXIBLE_LOAD_KINDS])
    dense = dense_keys(study.grid, regions.withColumn("kind", F.explode(all_kinds)))
    keys = ["model", "kind", "region", "timestamp"]
    s = dense_sum(rows, keys, ["shifted_mw", "unshifted_mw"], dense)
    return with_total(s, keys, "region", ["shifted_mw", "unshifted_mw"]).select(*keys, "shifted_mw", "unshifted_mw")


@report
def daily_unserved_energy(study: Study) -> DataFrame:
    """Daily unserved energy (GWh) and its largest hourly value per area."""
    s = area_series(study, {"use": F.col("use")}, F.col("has_regions"))
    return s.groupBy("model", "region", F.to_date("timestamp").alias("day")).agg(
        (F.sum("use") / 1000.0).alias("use_gwh"), F.max("use").alias("max_use_mw")
    )


@report
def peak_load(study: Study) -> DataFrame:
    """Coincident peak customer load and peak net load (GW) per area."""
    s = area_series(
        study, {"cl": F.col("customer_load"), "net": net_load_expr()}, F.col("has_regions") | F.col("has_vre")
    )
    return s.groupBy("model", "region").agg(
        (F.max("cl") / 1000.0).alias("peak_load_gw"), (F.max("net") / 1000.0).alias("peak_net_load_gw")
    )


@report
def load_duration_curves(study: Study) -> DataFrame:
    """Duration curves of customer load and unshifted load per scenario and area."""
    s = area_series(
        study,
        {"customer": F.col("customer_load"), "unshifted": F.col("native_load") + F.col("flex_x")},
        F.col("has_regions"),
    )
    long = s.unpivot(["model", "region", "timestamp"], ["customer", "unshifted"], "variant", "value_mw")
    return duration_curve(long, ["model", "variant", "region"], "value_mw", ranges=study.ranges).select(
        "model", "variant", "region", "rank", "value_mw"
    )


__all__ = [
    "annual_load", "annual_unserved_energy", "load_series", "customer_load_series", "storage_load_series",
    "unshifted_load_series", "flexible_load_profiles", "daily_unserved_energy", "peak_load",
    "load_duration_curves",
]
