"""Renewables and curtailment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions import sumif
from gridmetrics.operators.series import dense_keys, dense_sum, duration_curve, with_total
from gridmetrics.plans.base import area_domain, system_series
from gridmetrics.plans.generation import fleet_annual
from gridmetrics.settings import COFIRING_BIO_RATIO, CONSTRAINED_RE, FLEET, RE, VRE
from gridmetrics.study import Study, report



def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def _ratio_or_null(a: Column, b: Column) -> Column:
    return F.when((b == 0) | b.isNull(), F.lit(None).cast("double")).otherwise(a / b)


@report
def re_curtailment_series(study: Study) -> DataFrame:
    """Hourly VRE curtailment and constrained-RE spill per technology and region."""
    f = study.of("generators", properties=("Available Capacity", "Generation", "Min Energy Violation"))
    f = f.where(F.col("category").isin(*VRE, *CONSTRAINED_RE) & F.col("region").isNotNull())
    vre = F.col("category").isin(*VRE)
    signed = (
        F.when(vre & (F.col("property") == "Available Capacity"), F.col("value"))
        .when(vre & (F.col("property") == "Generation"), -F.col("value"))
        .when(~vre & (F.col("property") == "Min Energy Violation"), F.col("value"))
    )
    return f.groupBy("model", "category", "region", "timestamp").agg(_z(F.sum(signed)).alias("curtailed_mw"))


@report
def renewable_shares(study: Study) -> DataFrame:
    """RE and VRE shares of annual generation per region and overall."""
    f = fleet_annual(study).where(F.col("region").isNotNull() & (F.col("property") == "Generation"))
    s = f.groupBy("model", "region").agg(
        _z(F.sum("value")).alias("g"),
        _z(sumif(F.col("category").isin(*RE))).alias("re"),
        _z(sumif(F.col("category").isin(*VRE))).alias("vre"),
    )
    s = with_total(s, ["model", "region"], "region", ["g", "re", "vre"])
    return s.select("model", "region", _ratio_or_null(F.col("re"), F.col("g")).alias("re_share"),
                    _ratio_or_null(F.col("vre"), F.col("g")).alias("vre_share"))


@report
def available_vre_share(study: Study) -> DataFrame:
    """Share of VRE before curtailment: A / (A + other generation)."""
    a = study.of("generators", properties=("Available Capacity",)).where(F.col("category").isin(*VRE) & F.col("region").isNotNull())
    a = a.groupBy("model", "region").agg((F.sum("value") / 1000.0).alias("a"))
    n = fleet_annual(study).where((F.col("property") == "Generation") & F.col("region").isNotNull())
    n = n.where(~F.coalesce(F.col("category").isin(*VRE), F.lit(False)))
    n = n.groupBy("model", "region").agg(F.sum("value").alias("n"))
    s = a.join(n, ["model", "region"], "full").select("model", "region", _z(F.col("a")).alias("a"), _z(F.col("n")).alias("n"))
    s = with_total(s, ["model", "region"], "region", ["a", "n"])
    return s.select("model", "region", F.col("a").alias("available_vre_gwh"),
                    _ratio_or_null(F.col("a"), F.col("a") + F.col("n")).alias("share"))


@report
def vre_curtailment_series(study: Study) -> DataFrame:
    """Hourly available and dispatched VRE output and curtailment per region and technology."""
    regions = area_domain(study).where(F.col("has_regions")).select("model", "region")
    f = study.summed("generators", properties=("Available Capacity", "Generation")).where(F.col("category").isin(*VRE))
    f = f.join(regions, ["model", "region"], "left_semi")
    rows = f.select(
        "model", "region", "category", "timestamp",
        F.when(F.col("property") == "Available Capacity", F.col("value")).alias("available_mw"),
        F.when(F.col("property") == "Generation", F.col("value")).alias("generation_mw"),
    )
    cats = regions.withColumn("category", F.explode(F.array(*[F.lit(c) for c in VRE])))
    keys = ["model", "region", "category", "timestamp"]
    s = dense_sum(rows, keys, ["available_mw", "generation_mw"], dense_keys(study.grid, cats))
    s = with_total(s, keys, "region", ["available_mw", "generation_mw"])
    return s.select(*keys, "available_mw", "generation_mw",
                    (F.col("available_mw") - F.col("generation_mw")).alias("curtailed_mw"))


@report
def vre_daily_energy(study: Study) -> DataFrame:
    """Daily available, generated and curtailed VRE energy (GWh)."""
    f = study.summed("generators", properties=("Available Capacity", "Generation")).where(F.col("category").isin(*VRE))
    f = f.where(F.col("region").isNotNull())
    s = f.groupBy("model", "category", "region", F.to_date("timestamp").alias("day")).agg(
        (_z(sumif(F.col("property") == "Available Capacity")) / 1000.0).alias("available_gwh"),
        (_z(sumif(F.col("property") == "Generation")) / 1000.0).alias("generation_gwh"),
    )
    return s.withColumn("curtailed_gwh", F.col("available_gwh") - F.col("generation_gwh"))


def vre_capacity(study: Study) -> DataFrame:
    """Installed VRE capacity (MW) per scenario, technology and region."""
    f = study.of("generators", annual=True).where(F.col("category").isin(*VRE) & (F.col("property") == "Installed Capacity"))
    return f.groupBy("model", "category", "region").agg(_z(F.sum("value")).alias("capacity_mw"))


@report
def vre_normalised_availability(study: Study) -> DataFrame:
    """Daily VRE availability relative to installed capacity."""
    d = vre_daily_energy(study)
    cap = vre_capacity(study)
    j = d.join(cap, ["model", "category", "region"], "left")
    c = _z(F.col("capacity_mw"))
    norm = F.when(c == 0, F.lit(0.0)).otherwise(F.col("available_gwh") * 1000.0 / (c * 24.0))
    return j.select("model", "category", "region", "day", c.alias("capacity_mw"), norm.alias("normalised"))


@report
def constrained_re_daily(study: Study) -> DataFrame:
    """Daily generation, spill and availability of hydro, bioenergy and geothermal."""
    f = study.of("generators", properties=("Generation", "Min Energy Violation")).where(F.col("category").isin(*CONSTRAINED_RE))
    f = f.where(F.col("region").isNotNull())
    s = f.groupBy("model", "category", "region", F.to_date("timestamp").alias("day")).agg(
        (_z(sumif(F.col("property") == "Generation")) / 1000.0).alias("generation_gwh"),
        (_z(sumif(F.col("property") == "Min Energy Violation")) / 1000.0).alias("spill_gwh"),
    )
    return s.withColumn("available_gwh", F.col("generation_gwh") + F.col("spill_gwh"))


@report
def re_curtailment_rate(study: Study) -> DataFrame:
    """Percent of available renewable energy curtailed or spilled, per technology and overall."""
    v = vre_daily_energy(study).select("model", "category", F.col("curtailed_gwh").alias("c"), F.col("available_gwh").alias("a"))
    o = constrained_re_daily(study).select("model", "category", F.col("spill_gwh").alias("c"), F.col("available_gwh").alias("a"))
    s = v.unionByName(o).groupBy("model", "category").agg(F.sum("c").alias("c"), F.sum("a").alias("a"))
    s = with_total(s, ["model", "category"], "category", ["c", "a"], label="All")
    rate = F.when(F.col("a") == 0, F.lit(0.0)).otherwise(100.0 * F.col("c") / F.col("a"))
    return s.select("model", "category", rate.alias("rate_pct"))


@report
def vre_curtailment_rate(study: Study) -> DataFrame:
    """Annual utilisation of available VRE energy and the curtailment percentage."""
    f = fleet_annual(study).where(F.col("category").isin(*VRE) & F.col("region").isNotNull())
    s = f.groupBy("model", "region").agg(
        _z(sumif(F.col("property") == "Generation")).alias("g"), _z(sumif(F.col("property") == "Available Energy")).alias("a")
    )
    s = with_total(s, ["model", "region"], "region", ["g", "a"])
    u = _ratio_or_null(F.col("g"), F.col("a"))
    return s.select("model", "region", u.alias("utilisation"), (100.0 * (1.0 - u)).alias("curtailment_pct"))


@report
def vre_monthly_capacity_factor(study: Study) -> DataFrame:
    """Monthly VRE energy per MW installed and as true capacity factors."""
    f = study.summed("generators", properties=("Available Capacity", "Generation")).where(F.col("category").isin(*VRE))
    month = F.last_day("timestamp").alias("month")
    m = f.groupBy("model", "category", month).agg(
        (_z(sumif(F.col("property") == "Generation")) / 1000.0).alias("generation_gwh"),
        (_z(sumif(F.col("property") == "Available Capacity")) / 1000.0).alias("available_gwh"),
    )
    hours = study.grid.groupBy("model", month).agg(F.count(F.lit(1)).cast("double").alias("hours"))
    cap = vre_capacity(study).groupBy("model", "category").agg(F.sum("capacity_mw").alias("capacity_mw"))
    j = m.join(cap, ["model", "category"], "left").join(hours, ["model", "month"], "left")
    c = F.col("capacity_mw")
    ok = c.isNotNull() & (c != 0)
    return j.select(
        "model", "category", "month", "generation_gwh", "available_gwh",
        F.when(ok, F.col("generation_gwh") / c).alias("gwh_per_mw"),
        F.when(ok, F.col("generation_gwh") * 1000.0 / (c * F.col("hours"))).alias("cf"),
        F.when(ok, F.col("available_gwh") * 1000.0 / (c * F.col("hours"))).alias("av_cf"),
    )


@report
def curtailment_duration_curve(study: Study) -> DataFrame:
    """Duration curve of system-wide hourly VRE curtailment."""
    s = system_series(study, {"curtailed_mw": F.col("vre_available") - F.col("vre_generation")})
    return duration_curve(s, ["model"], "curtailed_mw", ranges=study.ranges)


@report
def split_cofiring_generation(study: Study, bio_ratio: float = COFIRING_BIO_RATIO) -> DataFrame:
    """Annual generation per region and technology with co-firing plants split
    between bioenergy (`bio_ratio`) and coal (the rest)."""
    f = study.of(*FLEET, annual=True).where((F.col("property") == "Generation") & F.col("region").isNotNull())
    cof = (F.col("object") == "generators") & F.coalesce(F.col("cofiring") == "Y", F.lit(False))
    parts = F.when(
        cof,
        F.array(
            F.struct(F.lit("Bioenergy").alias("c"), (F.col("value") * bio_ratio).alias("v")),
            F.struct(F.lit("Coal").alias("c"), (F.col("value") * (1.0 - bio_ratio)).alias("v")),
        ),
    ).otherwise(F.array(F.struct(F.col("category").alias("c"), F.col("value").alias("v"))))
    x = f.select("model", "region", F.inline(parts))
    x = x.where(F.col("c").isNotNull())
    return x.groupBy("model", "region", F.col("c").alias("category")).agg(_z(F.sum("v")).alias("generation_gwh"))


