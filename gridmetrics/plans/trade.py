"""Transmission, trade and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions import sumif
from gridmetrics.operators.series import duration_curve, with_total
from gridmetrics.plans.base import area_series, net_load_expr, system_series
from gridmetrics.settings import FLEET, OVERALL
from gridmetrics.study import Study, report


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def _lines(study: Study) -> DataFrame:
    return study.of("lines", annual=True).where(F.col("reg_from").isNotNull() & F.col("reg_to").isNotNull())


@report
def corridor_capacity(study: Study) -> DataFrame:
    """Annual import and export limits per corridor (direction kept)."""
    s = _lines(study).groupBy("model", "reg_from", "reg_to").agg(
        _z(sumif(F.col("property") == "Import Limit")).alias("import_limit_mw"),
        _z(sumif(F.col("property") == "Export Limit")).alias("export_limit_mw"),
    )
    return s.select("model", "reg_from", "reg_to", F.concat_ws("-", "reg_from", "reg_to").alias("corridor"),
                    "import_limit_mw", "export_limit_mw")


@report
def corridor_flows(study: Study) -> DataFrame:
    """Annual exports, imports and net exports per corridor."""
    s = _lines(study).groupBy("model", "reg_from", "reg_to").agg(
        _z(sumif(F.col("property") == "Flow")).alias("exports_gwh"), _z(sumif(F.col("property") == "Flow Back")).alias("imports_gwh")
    )
    return s.withColumn("net_gwh", F.col("exports_gwh") - F.col("imports_gwh"))


@report
def transmission_losses(study: Study) -> DataFrame:
    """Annual losses per line."""
    f = study.of("lines", properties=("Loss",), annual=True)
    return f.groupBy("model", "timestamp", "name").agg(_z(F.sum("value")).alias("loss_gwh"))


@report
def net_export_series(study: Study) -> DataFrame:
    """Hourly net DC exports per region and system; positive is export."""
    return area_series(study, {"net_export_mw": F.col("net_export")}, F.col("has_nodes"))


@report
def load_with_exports(study: Study) -> DataFrame:
    """Hourly load and net load plus positive net exports, per area."""
    e = F.greatest(F.col("net_export"), F.lit(0.0))
    return area_series(
        study, {"load_exp_mw": F.col("load") + e, "net_load_exp_mw": net_load_expr() + e}
    )


@report
def annual_trade_balance(study: Study) -> DataFrame:
    """Annual net exports (TWh) per region and an External balancing row."""
    n = study.of("nodes", annual=True).where(F.col("region").isNotNull())
    s = n.groupBy("model", "region").agg((_z(sumif(F.col("property") == "Net DC Export")) / 1000.0).alias("net_export_twh"))
    ext = s.groupBy("model").agg((-F.sum("net_export_twh")).alias("net_export_twh")).withColumn(
        "region", F.lit("External")
    )
    return s.unionByName(ext.select(*s.columns))


@report
def net_generation(study: Study) -> DataFrame:
    """Annual generation minus load per region (TWh)."""
    g = study.of(*FLEET, properties=("Generation",), annual=True).select("model", "region", F.col("value").alias("v"))
    ld = study.of("nodes", properties=("Load",), annual=True).select("model", "region", (-F.col("value")).alias("v"))
    u = g.unionByName(ld).where(F.col("region").isNotNull())
    return u.groupBy("model", "region").agg((_z(F.sum("v")) / 1000.0).alias("net_generation_twh"))


@report
def price_series(study: Study) -> DataFrame:
    """Hourly unweighted mean price per region and for the system (mean of rows)."""
    f = study.of("regions", properties=("Price",)).where(F.col("value").isNotNull() & F.col("region").isNotNull())
    reg = f.groupBy("model", "region", "timestamp").agg(F.sum("value").alias("s"), F.count("value").alias("n"))
    out = with_total(reg, ["model", "region", "timestamp"], "region", ["s", "n"])
    return out.select("model", "region", "timestamp", (F.col("s") / F.col("n")).alias("price"))


@report
def marginal_cost_series(study: Study) -> DataFrame:
    """Hourly SRMC per region, its load-weighted system mean, and the system
    duration curve (rows with rank and no timestamp)."""
    f = study.of("regions", properties=("SRMC", "Load")).where(F.col("region").isNotNull())
    reg = f.groupBy("model", "region", "timestamp").agg(
        F.max(F.when(F.col("property") == "SRMC", F.col("value"))).alias("srmc"),
        F.sum(F.when(F.col("property") == "Load", F.col("value"))).alias("load"),
    )
    both = F.col("srmc").isNotNull() & F.col("load").isNotNull()
    sysm = reg.groupBy("model", "timestamp").agg(
        F.sum(F.when(both, F.col("srmc") * F.col("load"))).alias("w"), F.sum(F.when(both, F.col("load"))).alias("l")
    ).select(
        "model", "timestamp",
        F.when((F.col("l") == 0) | F.col("l").isNull(), F.lit(None).cast("double"))
        .otherwise(F.col("w") / F.col("l")).alias("srmc"),
    )
    rows = reg.select(
        "model", "region", "timestamp", F.lit(None).cast("long").alias("rank"), "srmc"
    )
    overall = sysm.select("model", F.lit(OVERALL).alias("region"), "timestamp", F.lit(None).cast("long").alias("rank"), "srmc")
    curve = duration_curve(sysm, ["model"], "srmc", ranges=study.ranges).select(
        "model", F.lit(OVERALL).alias("region"), F.lit(None).cast("timestamp_ntz").alias("timestamp"), "rank", "srmc"
    )
    return rows.unionByName(overall).unionByName(curve)


def _hourly_trade(study: Study) -> DataFrame:
    """Per scenario and period: system net exports, neighbour price and value."""
    nb = study.unindexed.where((F.col("object") == "regions") & (F.col("property") == "Price"))
    price = nb.groupBy("model", "timestamp").agg(F.avg("value").alias("price"))
    exp = system_series(study, {"exports": F.col("net_export")})
    j = exp.join(price, ["model", "timestamp"], "left")
    return j.withColumn("value_usd", F.col("price") * F.col("exports") * 1.0)


@report
def trade_value(study: Study) -> DataFrame:
    """Hourly value of net exports at neighbouring prices, and annual import
    costs and export revenues (a row with no timestamp)."""
    h = _hourly_trade(study)
    rows = h.select("model", "timestamp", "value_usd",
                    F.lit(None).cast("double").alias("costs_musd"), F.lit(None).cast("double").alias("revenues_musd"))
    tot = h.groupBy("model").agg(
        (-_z(F.sum(F.when(F.col("value_usd") < 0, F.col("value_usd")))) / 1e6).alias("costs_musd"),
        (-_z(F.sum(F.when(F.col("value_usd") > 0, F.col("value_usd")))) / 1e6).alias("revenues_musd"),
    ).select("model", F.lit(None).cast("timestamp_ntz").alias("timestamp"), F.lit(None).cast("double").alias("value_usd"),
             "costs_musd", "revenues_musd")
    return rows.unionByName(tot)


@report
def monthly_trade(study: Study) -> DataFrame:
    """Monthly gross exports, gross imports, net exports and trade value."""
    h = _hourly_trade(study)
    x = F.col("exports")
    return h.groupBy("model", F.last_day("timestamp").alias("month")).agg(
        (F.sum(F.greatest(x, F.lit(0.0))) / 1000.0).alias("exports_gwh"),
        (F.sum(F.greatest(-x, F.lit(0.0))) / 1000.0).alias("imports_gwh"),
        (F.sum(x) / 1000.0).alias("net_gwh"),
        (F.sum("value_usd") / 1e6).alias("value_musd"),
    )
