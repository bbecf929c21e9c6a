"""Comparison of scenarios with a reference, and full costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.operators.series import for_every_scenario, ordered_pairs
from gridmetrics.plans import adequacy, composites, costs, demand, generation, netload
from gridmetrics.settings import OVERALL, TOTAL
from gridmetrics.sources.store import shared_folder
from gridmetrics.study import Study, report

PENALTIES = ("Max Energy Violation Cost", "Min Energy Violation Cost", "Ramp Up Cost", "Ramp Down Cost")

# Technologies in the order in which readers expect them; others follow by name.
TECHNOLOGY_ORDER = (
    "Imports", "Nuclear", "Geothermal", "Bioenergy", "Coal", "Cofiring", "Abated coal", "Gas", "Abated gas", "Hydro", "Oil",
    "Exports", "Other RE", "Other", "Fuel Cell", "Storage", "Battery", "DSM", "Wind", "Solar",
)


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def _reference(study: Study, rule: str) -> DataFrame:
    """One row, the reference scenario by a rule of reference_scenario."""
    return composites.reference_scenario(study).where(F.col("rule") == rule).select(F.col("model").alias("ref"))


def _summary_tables(study: Study) -> DataFrame:
    """(metric, model, region, category, value) of every annual summary, without total rows."""
    tables = (
        ("generation", generation.annual_generation(study), "generation_gwh"),
        ("capacity", generation.installed_capacity(study), "capacity_mw"),
        ("cost", costs.total_costs(study), "cost_musd"),
        ("co2", costs.co2_emissions(study), "co2_t"),
        ("load", demand.annual_load(study), "load_gwh"),
        ("unserved", demand.annual_unserved_energy(study), "use_gwh"),
    )
    out = None
    for metric, table, value in tables:
        by_category = "category" in table.columns
        rows = table.where(F.col("region").isNotNull() & (F.col("region") != OVERALL))
        if by_category:
            rows = rows.where(F.col("category").isNotNull() & (F.col("category") != TOTAL))
        part = rows.select(F.lit(metric).alias("metric"), "model", "region",
                           F.col("category") if by_category else F.lit(None).cast("string").alias("category"), F.col(value).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


@report
def compare_scenarios(study: Study, rule: str = "most_use") -> DataFrame:
    """Every annual summary of all scenarios beside the reference scenario's, by technology and by region."""
    dimensions = F.array(F.struct(F.lit("region").alias("d"), F.col("region").alias("k")), F.struct(F.lit("category").alias("d"), F.col("category").alias("k")))
    rows = _summary_tables(study).select("metric", "model", "value", F.explode(dimensions).alias("x")).where("x.k is not null")
    keyed = rows.select("metric", "model", F.col("x.d").alias("dimension"),
                        F.explode(F.array("x.k", F.lit(OVERALL))).alias("key_value"), "value")
    sums = keyed.groupBy("metric", "dimension", "key_value", "model").agg(_z(F.sum("value")).alias("value"))
    every = sums.select("metric", "dimension", "key_value").distinct().join(sums.select("metric", "model").distinct(), "metric")
    keys = ["metric", "dimension", "key_value"]
    reference = sums.join(_reference(study, rule), F.col("model") == F.col("ref")).select(*keys, F.col("value").alias("base"))
    s = every.join(sums, [*keys, "model"], "left").join(reference, keys, "left").select(
        *keys, "model", _z(F.col("value")).alias("value"), _z(F.col("base")).alias("base"))
    delta = F.col("value") - F.col("base")
    return s.select(*keys, "model", "value", delta.alias("delta"), F.when(F.col("base") == 0, 0.0).otherwise(delta / F.col("base")).alias("delta_rel"))


@report
def hourly_scenario_comparison(study: Study) -> DataFrame:
    """System demand and net load (MW) of all scenarios on one calendar year, hour by hour beside the first scenario's.

    The year is that of the first period of the scenario whose raw name sorts last."""
    names = study.scenarios("interval_results").select("raw_model", "model")
    year = study.grid.groupBy("model").agg(F.min("timestamp").alias("start")).join(names, "model").agg(
        F.year(F.max_by("start", "raw_model"))).scalar()
    load = demand.customer_load_series(study).select("model", "region", "timestamp", F.col("customer_load_mw").alias("load_mw"))
    both = load.unionByName(netload.net_load(study), allowMissingColumns=True).where(F.col("region") == OVERALL)
    at = F.col("timestamp")
    moved = F.make_timestamp_ntz(year, F.month(at), F.dayofmonth(at), F.hour(at), F.minute(at), F.second(at))
    s = both.where(~((F.month(at) == 2) & (F.dayofmonth(at) == 29))).groupBy("model", moved.alias("timestamp")).agg(
        F.sum("load_mw").alias("load_mw"), F.sum("net_load_mw").alias("net_load_mw"))
    base = s.join(_reference(study, "first"), F.col("model") == F.col("ref")).select(
        "timestamp", F.col("load_mw").alias("base_load"), F.col("net_load_mw").alias("base_net"))
    return s.join(base, "timestamp", "left").select(
        "model", "timestamp", "load_mw", "net_load_mw", (F.col("load_mw") - F.col("base_load")).alias("load_delta_mw"),
        (F.col("net_load_mw") - F.col("base_net")).alias("net_load_delta_mw"))


@report
def cost_savings_by_component(study: Study) -> DataFrame:
    """Savings (million USD) of every scenario against every other by cost component, for operating and total costs."""
    out = None
    for name, table in (("operating", costs.operating_costs(study)), ("total", costs.total_costs(study))):
        pairs = ordered_pairs(table.groupBy("model", "component").agg(F.sum("cost_musd").alias("c")), ["component"], "c")
        saving, all_costs = F.col("ref_value") - F.col("value"), F.sum("ref_value").over(Window.partitionBy("ref", "model"))
        part = pairs.select(F.lit(name).alias("cost_set"), "ref", "model", "component", saving.alias("saving_musd"),
                            (saving / F.nullif(all_costs, F.lit(0.0))).alias("saving_rel"))
        out = part if out is None else out.unionByName(part)
    return out


@report
def full_system_costs(study: Study) -> DataFrame:
    """Total system costs (million USD) with fixed operation and maintenance, and the model's penalty costs marked as such."""
    f = generation.fleet_annual(study).where(F.col("region").isNotNull() & F.col("category").isNotNull())
    fixed = F.col("property") == "Installed Capacity"
    extra = f.where(fixed | F.col("property").isin(*PENALTIES)).select(
        "model", "region", "category", F.when(fixed, "FO&M").otherwise(F.col("property")).alias("component"),
        (F.when(fixed, F.col("value") * _z(F.col("fom"))).otherwise(F.col("value")) / 1e3).alias("cost_musd"))
    keys = ["model", "region", "category", "component"]
    extra = extra.groupBy(*keys).agg(_z(F.sum("cost_musd")).alias("cost_musd"))
    return costs.total_costs(study).unionByName(extra).select(*keys, F.col("component").isin(*PENALTIES).alias("is_penalty"), "cost_musd")


@report
def levelised_cost_by_region(study: Study) -> DataFrame:
    """Undiscounted cost per MWh generated (USD) by region and technology, without and with fixed operation and maintenance."""
    keys = ["model", "region", "category"]
    cost = full_system_costs(study).where("not is_penalty").select(
        *keys, F.when(F.col("component") != "FO&M", F.col("cost_musd")).alias("c"), F.col("cost_musd").alias("with_fom"), F.lit(None).cast("double").alias("g"))
    made = generation.fleet_annual(study).where(F.col("property") == "Generation").select(
        *keys, F.lit(None).cast("double").alias("c"), F.lit(None).cast("double").alias("with_fom"), F.col("value").alias("g"))
    s = cost.unionByName(made).dropna(subset=keys).groupBy(*keys).agg(*[_z(F.sum(c)).alias(c) for c in ("c", "with_fom", "g")])
    per_mwh = 1000 / F.nullif(F.col("g"), F.lit(0.0))
    return s.select(*keys, (F.col("c") * per_mwh).alias("lcoe_usd_per_mwh"), (F.col("with_fom") * per_mwh).alias("lcoe_with_fom_usd_per_mwh"))


@report
def stack_around_reference_event(study: Study, month: int = 1, day: int = 2, days: int = 3) -> DataFrame:
    """All scenarios' system dispatch (GW) in the same weeks: around the worst unserved-energy hours of the scenario
    that sheds most load, and around a given date."""
    events = adequacy.monthly_stress(study).where(F.col("metric") == "max_use").join(
        _reference(study, "most_use"), F.col("model") == F.col("ref")).select(F.to_date("at").alias("anchor_date")).dropna().distinct()
    anchors = for_every_scenario(events, study.grid).select("model", F.lit("reference").alias("anchor"), "anchor_date")
    given = study.grid.groupBy("model").agg(F.make_date(F.year(F.min("timestamp")), F.lit(month), F.lit(day)).alias("anchor_date"))
    anchors = anchors.unionByName(given.withColumn("anchor", F.lit("date"))).withColumn(
        "_day", F.explode(F.sequence(F.date_sub("anchor_date", days), F.date_add("anchor_date", days))))
    stack = composites.system_dispatch_stack(study).withColumn("_day", F.to_date("timestamp"))
    return stack.join(anchors, ["model", "_day"]).select("anchor", "anchor_date", "model", "timestamp", "series", "value_gw")


@report
def ordered_report_tables(study: Study, dest: str | None = None) -> DataFrame:
    """Write annual generation and capacity as wide CSV tables, a row per scenario and a column per technology in
    TECHNOLOGY_ORDER, with a units column; returns their cells with row and column numbers."""
    dest = (dest or shared_folder(study.spark, "ordered_reports")).rstrip("/")
    out = None
    for name, table, value, units in (("generation", generation.annual_generation(study), "generation_gwh", "GWh"),
                                      ("capacity", generation.installed_capacity(study), "capacity_mw", "MW")):
        cells = table.where((F.col("region") == OVERALL) & (F.col("category") != TOTAL)).select("model", "category", F.col(value).alias("value"))
        found = {r.category for r in cells.select("category").distinct().collect()}  # a short vocabulary
        columns = [c for c in TECHNOLOGY_ORDER if c in found] + sorted(found - set(TECHNOLOGY_ORDER))
        wide = cells.groupBy("model").pivot("category", columns).agg(F.sum("value")).na.fill(0.0, columns)
        wide.withColumn("units", F.lit(units)).coalesce(1).sortWithinPartitions("model").write.option("header", True).csv(f"{dest}/{name}")
        schema = ", ".join(["model string", *(f"`{c}` double" for c in columns), "units string"])
        written = study.spark.read.schema(schema).option("header", True).csv(f"{dest}/{name}")
        numbered = written.withColumn("row_no", F.row_number().over(Window.orderBy("model")).cast("long"))
        cell = F.array(*(F.struct(F.lit(c).alias("category"), F.lit(i).cast("long").alias("column_no"), F.col(f"`{c}`").alias("value"))
                         for i, c in enumerate(columns, 1)))
        part = numbered.select(F.lit(name).alias("report"), "model", "row_no", "units", F.inline(cell)) if columns else None
        if part is not None:
            part = part.select("report", "model", "category", "row_no", "column_no", "value", "units")
            out = part if out is None else out.unionByName(part)
    return out
