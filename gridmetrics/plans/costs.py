"""Costs, fuel and emissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions import pollutant, sumif
from gridmetrics.operators.series import with_totals
from gridmetrics.settings import FLEET, OVERALL, TOTAL
from gridmetrics.study import Study, report

COST_KEYS = ["model", "region", "category", "component"]


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


@report
def ramp_costs(study: Study) -> DataFrame:
    """Cost of ramping each plant up and down (million USD), summed per
    scenario, region and technology.  The lag runs per plant and scenario."""
    g = study.of("generators", properties=("Generation",))
    w = Window.partitionBy("model", "name").orderBy("timestamp")
    change = F.coalesce(F.col("value") - F.lag("value", 1).over(w), F.lit(0.0))
    g = g.withColumn("_cost", F.abs(change) * _z(F.col("ramp_cost")) / 1e6)
    g = g.where(F.col("region").isNotNull() & F.col("category").isNotNull())
    return g.groupBy("model", "region", "category").agg(_z(F.sum("_cost")).alias("ramp_cost_musd"))


_OPERATING = {"Emissions Cost": "Emissions", "Fuel Cost": "Fuel", "Start & Shutdown Cost": "Start & Shutdown"}


def _annual_components(study: Study, with_capex: bool) -> DataFrame:
    f = study.of(*FLEET, annual=True).where(F.col("region").isNotNull() & F.col("category").isNotNull())
    comp = F.when(F.col("property") == "Generation", F.lit("VO&M"))
    val = F.when(F.col("property") == "Generation", F.col("value") * _z(F.col("vom")) / 1e3)
    for prop, name in _OPERATING.items():
        comp = comp.when(F.col("property") == prop, F.lit(name))
        val = val.when(F.col("property") == prop, F.col("value") / 1e3)
    if with_capex:
        comp = comp.when(F.col("property") == "Installed Capacity", F.lit("Capex"))
        val = val.when(F.col("property") == "Installed Capacity", F.col("value") * _z(F.col("capex")) / 1e3)
    rows = f.select("model", "region", "category", comp.alias("component"), val.alias("cost_musd"))
    rows = rows.where(F.col("component").isNotNull())
    ramp = ramp_costs(study).select(
        "model", "region", "category", F.lit("Ramp").alias("component"), F.col("ramp_cost_musd").alias("cost_musd")
    )
    return rows.unionByName(ramp).groupBy(*COST_KEYS).agg(_z(F.sum("cost_musd")).alias("cost_musd"))


@report
def operating_costs(study: Study) -> DataFrame:
    """Annual operating costs (million USD) per region, technology and component."""
    return _annual_components(study, with_capex=False)


@report
def total_costs(study: Study) -> DataFrame:
    """Operating costs plus annualised investment (capacity × CAPEX)."""
    return _annual_components(study, with_capex=True)


@report
def violation_costs(study: Study) -> DataFrame:
    """Fuel-contract take-or-pay and coal minimum-energy violation costs."""
    top = study.of("fuelcontracts", properties=("Take-or-Pay Violation Cost",), annual=True)
    top = top.groupBy("model").agg((_z(F.sum("value")) / 1e3).alias("cost_musd")).select(
        "model", F.lit("Gas").alias("category"), F.lit("Take-or-Pay").alias("component"), "cost_musd"
    )
    coal = study.of("generators", properties=("Min Energy Violation", "Average Cost"), annual=True).where(
        F.col("category") == "Coal"
    )
    per_plant = coal.groupBy("model", "name").agg(
        F.max(F.when(F.col("property") == "Min Energy Violation", F.lit(1))).alias("has_mev"),
        sumif(F.col("property") == "Min Energy Violation").alias("mev"),
        sumif(F.col("property") == "Average Cost").alias("ac"),
    ).where(F.col("has_mev") == 1)
    mev = per_plant.groupBy("model").agg((_z(F.sum(F.col("mev") * F.col("ac"))) / 1e3).alias("cost_musd")).select(
        "model", F.lit("Coal").alias("category"), F.lit("Min Energy Violation").alias("component"), "cost_musd"
    )
    return top.unionByName(mev)


@report
def levelised_cost(study: Study) -> DataFrame:
    """Undiscounted cost per MWh generated (USD/MWh) per technology."""
    c = total_costs(study).groupBy("model", "category").agg(F.sum("cost_musd").alias("c"))
    g = study.of(*FLEET, properties=("Generation",), annual=True).where(F.col("category").isNotNull())
    g = g.groupBy("model", "category").agg(_z(F.sum("value")).alias("g"))
    j = c.join(g, ["model", "category"], "full")
    cc, gg = _z(F.col("c")), _z(F.col("g"))
    return j.select("model", "category", F.when(gg == 0, F.lit(None).cast("double")).otherwise(1000.0 * cc / gg)
                    .alias("lcoe_usd_per_mwh"))


@report
def build_costs(study: Study) -> DataFrame:
    """Annualised build cost (million USD) per technology, without all-zero
    technologies or scenarios."""
    f = study.of(*FLEET, annual=True).where(F.col("category").isNotNull())
    s = f.groupBy("model", "category").agg((_z(sumif(F.col("property") == "Annualized Build Cost")) / 1e3).alias("build_cost_musd"))
    nz = F.max(F.abs("build_cost_musd"))
    s = s.withColumn("_c", nz.over(Window.partitionBy("category"))).withColumn("_m", nz.over(Window.partitionBy("model")))
    return s.where((F.col("_c") > 0) & (F.col("_m") > 0)).select("model", "category", "build_cost_musd")


@report
def fuel_offtake(study: Study) -> DataFrame:
    """Annual fuel offtake (TJ) per fuel category and type."""
    f = study.of("fuels", properties=("Offtake",), annual=True).where(F.col("category").isNotNull())
    return f.groupBy("model", "category", "kind").agg(_z(F.sum("value")).alias("offtake_tj"))


def _co2(study: Study, obj: str) -> DataFrame:
    r = study.annual_relations.where((F.col("object") == obj) & (F.col("property") == "Production"))
    return r.where(F.col("parent").contains("CO2"))


@report
def co2_emissions(study: Study) -> DataFrame:
    """Annual CO2 from generators (tonnes) per region and technology, with totals."""
    r = _co2(study, "emissions_generators").where(F.col("region").isNotNull() & F.col("category").isNotNull())
    s = r.groupBy("model", "region", "category").agg(_z(F.sum("value")).alias("co2_t"))
    s = with_totals(s, ["model", "region", "category"], {"region": OVERALL, "category": TOTAL}, ["co2_t"])
    return s.withColumn("co2_mt", F.col("co2_t") / 1e6)


@report
def co2_by_fuel(study: Study) -> DataFrame:
    """Annual CO2 (tonnes) per fuel category."""
    r = _co2(study, "emissions_fuels").where(F.col("category").isNotNull())
    return r.groupBy("model", "category").agg(_z(F.sum("value")).alias("co2_t"))


@report
def co2_intensity(study: Study) -> DataFrame:
    """CO2 intensity of generation (t/GWh = kg/MWh) per region and overall."""
    e = co2_emissions(study).where(F.col("category") == TOTAL).select("model", "region", F.col("co2_t").alias("e"))
    g = study.of(*FLEET, properties=("Generation",), annual=True).where(F.col("region").isNotNull())
    g = g.groupBy("model", "region").agg(_z(F.sum("value")).alias("g"))
    g = g.unionByName(g.groupBy("model").agg(F.sum("g").alias("g")).withColumn("region", F.lit(OVERALL)).select(*g.columns))
    j = e.join(g, ["model", "region"], "full")
    gg = _z(F.col("g"))
    return j.select("model", "region", F.when(gg == 0, F.lit(None).cast("double")).otherwise(_z(F.col("e")) / gg)
                    .alias("intensity_t_per_gwh"))


@report
def emissions_by_pollutant(study: Study) -> DataFrame:
    """Annual emissions from generators (Mt) per pollutant family."""
    r = study.annual_relations.where((F.col("object") == "emissions_generators") & (F.col("property") == "Production"))
    return r.groupBy("model", pollutant("parent").alias("pollutant")).agg((_z(F.sum("value")) / 1e6).alias("emissions_mt"))


@report
def co2_against_target(study: Study) -> DataFrame:
    """Total CO2 of each scenario beside the target of the year in its name.

    The year is found by an equi-join of every four-character piece of the
    raw name with the target years (the largest match wins; none gives 0)."""
    scen = study.scenarios("annual_relations").select(
        F.col("raw_model").alias("raw_name"), "model"
    )
    targets = study.table("co2_targets").select(F.col("year").cast("string").alias("_piece"), "year", "target_mt")
    pieces = scen.select(
        "model", "raw_name",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("raw_name") - 3, F.lit(1)))).alias("_i"),
    ).select("model", "raw_name", F.substring("raw_name", F.col("_i"), 4).alias("_piece"))
    hit = pieces.join(targets, "_piece").groupBy("model").agg(
        F.max_by("target_mt", "year").alias("target_mt")
    )
    co2 = co2_emissions(study).where((F.col("region") == OVERALL) & (F.col("category") == TOTAL)).select(
        "model", "co2_mt"
    )
    out = scen.join(co2, "model", "left").join(hit, "model", "left")
    return out.select("model", "raw_name", _z(F.col("co2_mt")).alias("co2_mt"), _z(F.col("target_mt")).alias("target_mt"))
