"""Generation and capacity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions import sumif
from gridmetrics.operators.series import (
    dense_keys,
    dense_sum,
    domain,
    duration_curve,
    for_every_scenario,
    lag_difference,
    with_total,
    with_totals,
)
from gridmetrics.settings import FLEET, OVERALL, TOTAL
from gridmetrics.study import Study, report



def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def is_battery_tech() -> Column:
    return F.coalesce(F.col("weo_tech") == "Battery", F.lit(False))


def capacity_rows(prop_default: str = "Installed Capacity", prop_battery: str = "Generation Capacity") -> Column:
    """Which fact rows make up an entity's capacity: `prop_default`, except that
    battery technologies (weo_tech 'Battery') use `prop_battery`."""
    return F.when(is_battery_tech(), F.col("property") == prop_battery).otherwise(F.col("property") == prop_default)


def fleet_annual(study: Study) -> DataFrame:
    return study.of(*FLEET, annual=True)


@report
def annual_generation(study: Study) -> DataFrame:
    """Annual generation (GWh) per scenario, region and technology, zero-filled
    over every region and technology seen, with Overall and Total rows."""
    f = fleet_annual(study).where(F.col("region").isNotNull() & F.col("category").isNotNull())
    rows = f.select("model", "region", "category", F.when(F.col("property") == "Generation", F.col("value")).alias("generation_gwh"))
    # Every scenario x region x category seen.  Technology categories are a
    # short vocabulary of the index, taken once as a scalar subquery.
    cats = f.agg(F.array_sort(F.collect_set("category"))).scalar()
    pairs = f.select("region").distinct().select("region", F.explode(cats).alias("category"))
    dense = for_every_scenario(pairs, f)
    keys = ["model", "region", "category"]
    s = dense_sum(rows, keys, ["generation_gwh"], dense)
    return with_totals(s, keys, {"region": OVERALL, "category": TOTAL}, ["generation_gwh"])


@report
def plant_summary(study: Study) -> DataFrame:
    """Annual generation and capacity of each plant in every scenario."""
    f = fleet_annual(study)
    rows = f.select(
        "model", "name",
        F.when(F.col("property") == "Generation", F.col("value")).alias("generation_gwh"),
        F.when(capacity_rows(), F.col("value")).alias("capacity_mw"),
    )
    dense = for_every_scenario(f.select("name"), f)
    return dense_sum(rows, ["model", "name"], ["generation_gwh", "capacity_mw"], dense)


@report
def generation_series(study: Study) -> DataFrame:
    """Hourly generation (MW) per scenario, region and technology, zero-filled
    over technologies present in the scenario, with a system total."""
    f = study.summed(*FLEET)
    regions = domain(study.present(*FLEET), "model", "region")
    cats = domain(study.present(*FLEET), "model", "category")
    rows = f.where(F.col("property") == "Generation").where(F.col("category").isNotNull() & F.col("region").isNotNull())
    rows = rows.select("model", "region", "category", "timestamp", F.col("value").alias("generation_mw"))
    keys = ["model", "region", "category", "timestamp"]
    s = dense_sum(rows, keys, ["generation_mw"], dense_keys(study.grid, regions, cats))
    return with_total(s, keys, "region", ["generation_mw"]).select(*keys, "generation_mw")


@report
def generation_ramps(study: Study) -> DataFrame:
    """One- and three-hour change of each technology's output per scenario and
    area.  Each window holds one (scenario, area, technology) series, so no
    difference ever reaches across scenarios or areas."""
    keys = ["model", "region", "category"]
    s = generation_series(study)
    s = lag_difference(s, keys, "generation_mw", 1, "ramp1_mw", ranges=study.ranges)
    s = lag_difference(s, keys, "generation_mw", 3, "ramp3_mw", ranges=study.ranges)
    return s.select(*keys, "timestamp", "ramp1_mw", "ramp3_mw")


@report
def installed_capacity(study: Study) -> DataFrame:
    """Installed capacity (MW) per scenario, region and technology, batteries
    by power rating, with Overall and Total rows."""
    f = fleet_annual(study).where(F.col("region").isNotNull() & F.col("category").isNotNull())
    s = f.groupBy("model", "region", "category").agg(_z(sumif(capacity_rows())).alias("capacity_mw"))
    return with_totals(s, ["model", "region", "category"], {"region": OVERALL, "category": TOTAL}, ["capacity_mw"])


@report
def capacity_factor(study: Study) -> DataFrame:
    """Annual capacity factor = GWh / (MW / 1000 × 24 × days in the year)."""
    f = fleet_annual(study).where(F.col("region").isNotNull() & F.col("category").isNotNull())
    s = f.groupBy("model", "region", "category").agg(
        _z(sumif(F.col("property") == "Generation")).alias("g"),
        _z(sumif(capacity_rows())).alias("c"),
        F.max(F.dayofyear(F.make_date(F.year("timestamp"), F.lit(12), F.lit(31)))).alias("days"),
    )
    tot = s.groupBy("model", "category").agg(F.sum("g").alias("g"), F.sum("c").alias("c"), F.max("days").alias("days"))
    s = s.unionByName(tot.withColumn("region", F.lit(OVERALL)).select(*s.columns))
    cf = F.when(F.col("c") == 0, F.lit(0.0)).otherwise(F.col("g") / (F.col("c") / 1000.0 * 24.0 * F.col("days")))
    return s.select("model", "category", "region", cf.alias("capacity_factor"))


@report
def unit_starts(study: Study) -> DataFrame:
    """Annual unit starts per scenario and technology that has generators."""
    f = fleet_annual(study).where(F.col("category").isNotNull())
    s = f.groupBy("model", "category").agg(
        _z(sumif(F.col("property") == "Units Started")).alias("starts"), F.max(F.col("object") == "generators").alias("_has"))
    return s.where("_has").drop("_has")


@report
def max_plant_output(study: Study) -> DataFrame:
    """Largest hourly output of any single plant per scenario, region and technology."""
    f = study.of(*FLEET, properties=("Generation",)).where(
        F.col("region").isNotNull() & F.col("category").isNotNull()
    )
    return f.groupBy("model", "region", "category").agg(F.max("value").alias("max_mw"))


@report
def capacity_built(study: Study) -> DataFrame:
    """Capacity built by the expansion model per scenario, technology and region."""
    built = capacity_rows("Capacity Built", "Generation Capacity Built")
    f = fleet_annual(study).where(F.col("region").isNotNull() & F.col("category").isNotNull()).where(built)
    s = f.groupBy("model", "category", "region").agg(_z(F.sum("value")).alias("built_mw"))
    return with_total(s, ["model", "category", "region"], "region", ["built_mw"])


@report
def outage_series(study: Study) -> DataFrame:
    """Hourly forced and planned outage (MW) per scenario and technology."""
    f = study.summed("generators", properties=("Forced Outage", "Maintenance")).where(F.col("category").isNotNull())
    s = f.groupBy("model", "category", "timestamp").agg(
        _z(sumif(F.col("property") == "Forced Outage")).alias("forced_mw"),
        _z(sumif(F.col("property") == "Maintenance")).alias("maintenance_mw"),
    )
    return s.withColumn("outage_mw", F.col("forced_mw") + F.col("maintenance_mw"))


@report
def generation_duration_curves(study: Study) -> DataFrame:
    """Duration curve of each technology's hourly output, absolute and
    relative to its installed capacity."""
    f = study.summed(*FLEET)
    cats = domain(study.present(*FLEET), "model", "category")
    rows = f.where(F.col("property") == "Generation").where(F.col("category").isNotNull()).select(
        "model", "category", "timestamp", F.col("value").alias("generation_mw")
    )
    keys = ["model", "category", "timestamp"]
    s = dense_sum(rows, keys, ["generation_mw"], dense_keys(study.grid, cats))
    c = duration_curve(s, ["model", "category"], "generation_mw", ranges=study.ranges)
    cap = installed_capacity(study).where(F.col("region") == OVERALL).select("model", "category", "capacity_mw")
    c = c.join(cap, ["model", "category"], "left")
    norm = F.when(F.col("capacity_mw") == 0, F.lit(None).cast("double")).otherwise(
        F.col("generation_mw") / F.col("capacity_mw")
    )
    return c.select("model", "category", "rank", "generation_mw", norm.alias("normalised"))

