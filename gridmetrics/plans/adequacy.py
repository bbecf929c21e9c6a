"""Adequacy, reserves and inertia."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.operators.series import day_window, duration_curve, extremes
from gridmetrics.plans.base import area_measures, area_series, system_series
from gridmetrics.settings import FLEET, OVERALL, RESERVE_TYPES
from gridmetrics.study import Study, report


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def _available_rows() -> Column:
    return ((F.col("object") == "generators") & (F.col("property") == "Available Capacity")) | (
        (F.col("object") == "batteries") & (F.col("property") == "Generation Capacity")
    )


@report
def available_capacity_series(study: Study) -> DataFrame:
    """Hourly available capacity per technology, batteries at their power rating."""
    f = study.summed(*FLEET).where(F.col("category").isNotNull())
    return f.groupBy("model", "category", "timestamp").agg(
        _z(F.sum(F.when(_available_rows(), F.col("value")))).alias("available_mw")
    )


def _system_available(study: Study) -> DataFrame:
    return system_series(study, {"available": F.col("available"), "load": F.col("load"), "use": F.col("use")})


@report
def available_capacity_stats(study: Study) -> DataFrame:
    """Min, max and mean of system available capacity, and its daily minimum."""
    s = _system_available(study)
    whole = s.groupBy("model").agg(
        F.min("available").alias("min_mw"), F.max("available").alias("max_mw"), F.avg("available").alias("mean_mw")
    ).withColumn("day", F.lit(None).cast("date"))
    daily = s.groupBy("model", F.to_date("timestamp").alias("day")).agg(F.min("available").alias("min_mw")).select(
        "model", "day", "min_mw", F.lit(None).cast("double").alias("max_mw"), F.lit(None).cast("double").alias("mean_mw")
    )
    return whole.select("model", "day", "min_mw", "max_mw", "mean_mw").unionByName(daily)


@report
def reserve_margin(study: Study) -> DataFrame:
    """Hourly system reserve margin relative to the day's peak load, and its daily minimum."""
    s = _system_available(study)
    peak = F.max("load").over(day_window(["model"]))
    s = s.withColumn("_peak", peak)
    s = s.withColumn(
        "margin",
        F.when(F.col("_peak") == 0, F.lit(None).cast("double")).otherwise(
            (F.col("available") - F.col("load")) / F.col("_peak")
        ),
    )
    s = s.withColumn("daily_min_margin", F.min("margin").over(day_window(["model"])))
    return s.select("model", "timestamp", "margin", "daily_min_margin")


@report
def regional_reserve(study: Study) -> DataFrame:
    """Hourly spare generator capacity above load per region, in MW and
    relative to the same hour's load (batteries not added)."""
    s = area_series(study, {"gen_available": F.col("gen_available"), "load": F.col("load")}, overall=False)
    reserve = F.col("gen_available") - F.col("load")
    margin = F.when(F.col("load") == 0, F.lit(None).cast("double")).otherwise(reserve / F.col("load"))
    return s.select("model", "region", "timestamp", reserve.alias("reserve_mw"), margin.alias("margin"))


@report
def undispatched_capacity(study: Study) -> DataFrame:
    """Available but undispatched capacity, clamped at zero after summing."""
    f = study.summed(*FLEET, properties=("Available Capacity", "Generation")).where(
        F.col("region").isNotNull() & F.col("category").isNotNull()
    )
    s = f.groupBy("model", "region", "category", "timestamp").agg(
        _z(F.sum(F.when(F.col("property") == "Available Capacity", F.col("value")))).alias("a"),
        _z(F.sum(F.when(F.col("property") == "Generation", F.col("value")))).alias("g"),
    )
    return s.select("model", "region", "category", "timestamp",
                    F.greatest(F.col("a") - F.col("g"), F.lit(0.0)).alias("undispatched_mw"))


@report
def spare_capacity_on_shortage_days(study: Study) -> DataFrame:
    """Undispatched capacity and regional unserved energy for every hour of
    days on which the system sheds load."""
    sys_use = system_series(study, {"use": F.col("use")})
    days = sys_use.where(F.col("use") > 0).select("model", F.to_date("timestamp").alias("_day")).distinct()
    u = undispatched_capacity(study).withColumn("_day", F.to_date("timestamp"))
    u = u.join(days, ["model", "_day"], "left_semi").drop("_day")
    use = area_measures(study, ["use"]).where(F.col("region").isNotNull()).select(
        "model", "region", "timestamp", F.col("use").alias("use_mw")
    )
    reg = u.join(use, ["model", "region", "timestamp"], "left").withColumn("use_mw", _z(F.col("use_mw")))
    tot = u.groupBy("model", "category", "timestamp").agg(F.sum("undispatched_mw").alias("undispatched_mw"))
    tot = tot.join(sys_use.select("model", "timestamp", F.col("use").alias("use_mw")), ["model", "timestamp"], "left")
    tot = tot.withColumn("region", F.lit(OVERALL)).withColumn("use_mw", _z(F.col("use_mw")))
    cols = ["model", "region", "category", "timestamp", "undispatched_mw", "use_mw"]
    return reg.select(*cols).unionByName(tot.select(*cols))


@report
def operating_reserves(study: Study) -> DataFrame:
    """Hourly available and provided spinning and regulating reserve by type and technology."""
    r = study.interval_relations.where(F.col("parent_type").isin(*RESERVE_TYPES))
    r = r.where(F.col("capacity_category").isNotNull() & F.col("category").isNotNull())
    return r.groupBy(
        "model", F.col("parent_type").alias("reserve_type"), "capacity_category", "category", "timestamp"
    ).agg(
        _z(F.sum(F.when(F.col("property") == "Available Response", F.col("value")))).alias("available_mw"),
        _z(F.sum(F.when(F.col("property") == "Provision", F.col("value")))).alias("provision_mw"),
    )


def _reserve_facts(study: Study) -> DataFrame:
    f = study.of("reserves", properties=("Shortage",))
    return f.withColumn("reserve_type", F.coalesce(F.col("kind"), F.substring_index("name", "_", 1)))


@report
def reserve_shortage(study: Study) -> DataFrame:
    """Hourly reserve shortage per reserve type."""
    return _reserve_facts(study).groupBy("model", "reserve_type", "timestamp").agg(
        _z(F.sum("value")).alias("shortage_mw")
    )


def _shortage_series(study: Study) -> DataFrame:
    use = system_series(study, {"v": F.col("use")})
    res = _reserve_facts(study).select("model", "timestamp", F.col("value").alias("v"))
    return use.unionByName(res).groupBy("model", "timestamp").agg(_z(F.sum("v")).alias("shortage_mw"))


@report
def capacity_shortage(study: Study) -> DataFrame:
    """Hourly capacity shortage (reserve shortage + unserved energy) with
    monthly and whole-run maxima."""
    s = _shortage_series(study)
    hourly = s.select("model", F.lit("interval").alias("grain"), F.col("timestamp").alias("period"), "shortage_mw")
    month_end = F.to_timestamp_ntz(F.last_day("timestamp"))
    monthly = s.groupBy("model", month_end.alias("period")).agg(F.max("shortage_mw").alias("shortage_mw")).select(
        "model", F.lit("month").alias("grain"), "period", "shortage_mw"
    )
    whole = s.groupBy("model").agg(F.max("shortage_mw").alias("shortage_mw")).select(
        "model", F.lit("all").alias("grain"), F.lit(None).cast("timestamp_ntz").alias("period"), "shortage_mw"
    )
    return hourly.unionByName(monthly).unionByName(whole)


@report
def shortage_duration_curves(study: Study) -> DataFrame:
    """Duration curves of system unserved energy and of capacity shortage."""
    use = system_series(study, {"value_mw": F.col("use")}).withColumn("variant", F.lit("use"))
    sh = _shortage_series(study).select("model", "timestamp", F.col("shortage_mw").alias("value_mw")).withColumn(
        "variant", F.lit("shortage")
    )
    return duration_curve(use.unionByName(sh), ["model", "variant"], "value_mw", ranges=study.ranges).select(
        "model", "variant", "rank", "value_mw"
    )


def plant_inertia_detail(study: Study) -> DataFrame:
    """Per plant and hour: low and high inertia (MW·s) with the plant's region
    and technologies."""
    f = study.of("generators", properties=("Units", "Units Generating", "Installed Capacity"))

    def term(p: str) -> Column:
        present = F.max(F.when(F.col("property") == p, F.lit(1)))
        return F.when(present.isNull(), F.lit(0.0)).otherwise(F.sum(F.when(F.col("property") == p, F.col("value"))))

    s = f.groupBy("model", "name", "timestamp").agg(
        term("Units").alias("u"), term("Units Generating").alias("ug"), term("Installed Capacity").alias("ic"),
        F.max("inertia_low").alias("h_low"), F.max("inertia_hi").alias("h_high"),
        F.max("region").alias("region"), F.max("category").alias("category"),
        F.max("capacity_category").alias("capacity_category"),
    )
    base = F.when(F.col("u") == 0, F.lit(None).cast("double")).otherwise(F.col("ug") / F.col("u") * F.col("ic"))
    return s.select(
        "model", "name", "timestamp", "region", "category", "capacity_category",
        (base * F.col("h_low")).alias("inertia_low"), (base * F.col("h_high")).alias("inertia_high"),
    )


@report
def plant_inertia(study: Study) -> DataFrame:
    """Hourly inertia of each plant from units online, capacity and its constants."""
    return plant_inertia_detail(study).select("model", "name", "timestamp", "inertia_low", "inertia_high")


def inertia_sums(study: Study) -> DataFrame:
    """Hourly inertia added up over plants of one region, technology and sub-technology; kept with the study."""
    keys = ("model", "timestamp", "region", "category", "capacity_category")
    return study.hourly_sums("inertia_sums", lambda part: plant_inertia_detail(part).groupBy(*keys).agg(
        F.sum("inertia_low").alias("inertia_low"), F.sum("inertia_high").alias("inertia_high")))


@report
def system_inertia(study: Study) -> DataFrame:
    """Hourly inertia by technology, by region and in total, with daily minima.

    One grouping-sets aggregate over plant rows: partial sums are built per
    set on the map side, so the shuffle carries only the grouped rows.
    """
    p = inertia_sums(study)
    g = p.groupingSets(
        [["model", "timestamp", "category"], ["model", "timestamp", "region"], ["model", "timestamp"]],
        "model", "timestamp", "category", "region",
    ).agg(
        F.sum("inertia_low").alias("inertia_low"),
        F.sum("inertia_high").alias("inertia_high"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits (category, region): 1 -> region unused, 2 -> category unused, 3 -> total.
    by = F.when(F.col("_gid") == 1, F.lit("category")).when(F.col("_gid") == 2, F.lit("region")).otherwise(F.lit("total"))
    val = F.when(F.col("_gid") == 1, F.col("category")).when(F.col("_gid") == 2, F.col("region"))
    g = g.select("model", by.alias("group_by"), val.alias("group_value"), "timestamp", "inertia_low", "inertia_high")
    g = g.where((F.col("group_by") == "total") | F.col("group_value").isNotNull())
    day_min = F.min(F.when(F.col("group_by") == "total", F.col("inertia_low"))).over(
        Window.partitionBy("model", F.to_date("timestamp"))
    )
    return g.withColumn("daily_min_low", F.when(F.col("group_by") == "total", day_min))


@report
def monthly_stress(study: Study) -> DataFrame:
    """Each month's highest unserved energy and lowest available capacity with when they occur."""
    s = _system_available(study).withColumn("month", F.trunc("timestamp", "month"))
    found = extremes(s, ["model", "month"], {"max_use": ("use", True), "min_available": ("available", False)})
    return found.select("model", "month", "metric", "value", "at")


