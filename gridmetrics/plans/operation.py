"""How the system is operated and what it earns: shortages and their events, batteries, prices that
technologies capture, congested lines, and the carbon intensity of what regions use."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions import ratio
from gridmetrics.operators.series import in_order
from gridmetrics.plans.base import area_domain, area_series, system_series
from gridmetrics.plans.subtechnology import line_flow_series, subtechnology_dispatch
from gridmetrics.plans.trade import price_series
from gridmetrics.settings import FLEET, OVERALL, VRE
from gridmetrics.sources import facts as _facts
from gridmetrics.sources.store import stored
from gridmetrics.study import Study, report

LIMIT_TOLERANCE_MW = 0.001


def _z(c: Column | str) -> Column:
    return F.coalesce(c, F.lit(0.0))


# --- shortages ---------------------------------------------------------------

def _demand(study: Study) -> DataFrame:
    """Hourly unserved energy and demand (MW) of regions with region facts, and of the system."""
    return area_series(study, {"use": F.col("use"), "demand": F.col("customer_load")}, F.col("has_regions"))


def shortage_events(study: Study) -> DataFrame:
    """Every unbroken run of periods with load shedding per scenario and area: start, end, hours, energy and peak."""
    place = in_order(study.grid, ["model"], "place", study.ranges)
    short = _demand(study).where(F.col("use") > 0).join(place, ["model", "timestamp"])
    # Within a run, place and the number of the shortage hour grow together.
    run = F.col("place") - F.row_number().over(Window.partitionBy("model", "region").orderBy("place"))
    return short.withColumn("run", run).groupBy("model", "region", "run").agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count(F.lit(1)).alias("hours"),
        (F.sum("use") / 1000).alias("energy_gwh"), F.max("use").alias("peak_mw")).drop("run")


@report
def reliability_indices(study: Study) -> DataFrame:
    """Hours and days with load shedding, unserved energy, and the number, length and size of shortage
    events, per scenario and region.  The events themselves are written beside it."""
    short = F.col("use") > 0
    s = _demand(study).groupBy("model", "region").agg(
        F.count_if(short).alias("shortage_hours"), F.count_distinct(F.when(short, F.to_date("timestamp"))).alias("shortage_days"),
        (F.sum("use") / 1000).alias("use_gwh"), ratio(F.sum("use"), F.sum("demand")).alias("use_share"), F.max("use").alias("max_use_mw"))
    events = stored(shortage_events(study), "shortage-events")
    worst = F.max(F.struct("energy_gwh", (-F.unix_micros(F.col("start").cast("timestamp"))).alias("earliest"), "start"))
    e = events.groupBy("model", "region").agg(F.count(F.lit(1)).alias("events"), F.max("hours").alias("longest_event_hours"), worst.alias("worst"))
    none = F.lit(0).cast("long")
    return s.join(e, ["model", "region"], "left").select(
        *s.columns, F.coalesce("events", none).alias("events"), F.coalesce("longest_event_hours", none).alias("longest_event_hours"),
        _z("worst.energy_gwh").alias("worst_event_gwh"), F.col("worst.start").alias("worst_event_start"))


@report
def shortage_day_dispatch(study: Study) -> DataFrame:
    """What each sub-technology generated, held back or had out of service (MW) in every hour of the days
    on which the system sheds load."""
    use = _demand(study).select("model", "region", "timestamp", F.col("use").alias("use_mw"))
    day = F.to_date("timestamp")
    days = use.where((F.col("region") == OVERALL) & (F.col("use_mw") > 0)).select("model", day.alias("day")).distinct()
    keys = ["model", "region", "sub_technology", "timestamp"]
    out = study.summed(*FLEET, properties=("Forced Outage", "Maintenance")).where(
        F.col("region").isNotNull() & F.col("capacity_category").isNotNull()).withColumnRenamed("capacity_category", "sub_technology")
    out = out.select("model", F.explode(F.array("region", F.lit(OVERALL))).alias("region"), "sub_technology", "timestamp", "value").groupBy(
        *keys).agg(F.sum("value").alias("outage_mw"))
    s = subtechnology_dispatch(study).withColumn("day", day).join(days, ["model", "day"], "left_semi")
    s = s.join(out, keys, "left").join(use, ["model", "region", "timestamp"], "left")
    return s.select(*keys, "generation_mw", "available_mw", "undispatched_mw", _z("outage_mw").alias("outage_mw"), _z("use_mw").alias("use_mw"))


# --- batteries and prices ------------------------------------------------------

@report
def battery_operation(study: Study) -> DataFrame:
    """How each battery is used: energy in and out, full cycles, state of charge, and earnings at its region's prices."""
    def of(name: str) -> Column:
        return F.sum(F.when(F.col("property") == name, F.col("value")))

    b = study.of("batteries")
    hourly = b.groupBy("model", "name", "region", "timestamp").agg(
        of("Generation").alias("out"), of("Load").alias("in"), of("SoC").alias("soc"))
    prices = price_series(study).where(F.col("region") != OVERALL)
    hourly = hourly.join(prices, ["model", "region", "timestamp"], "left")
    s = hourly.groupBy("model", "name", "region").agg(
        _z(F.sum("out") / 1000).alias("discharged_gwh"), _z(F.sum("in") / 1000).alias("charged_gwh"),
        F.avg("soc").alias("mean_soc_mwh"), F.max("soc").alias("max_soc_mwh"),
        (F.sum((_z("out") - _z("in")) * F.col("price")) / 1e6).alias("earnings_musd"))
    raw = study.table("interval_results").where((F.col("object") == "batteries") & (F.col("property") == "Installed Capacity"))
    size = _facts.enriched_interval(raw, study.entities, study.scenarios("interval_results"), as_exported=True).groupBy("model", "name").agg(
        F.max("value").alias("capacity_mwh"))
    return s.join(size, ["model", "name"], "left").select(
        "model", "name", "region", "discharged_gwh", "charged_gwh", ratio("discharged_gwh", "charged_gwh").alias("efficiency"),
        "capacity_mwh", ratio(F.col("discharged_gwh") * 1000, "capacity_mwh").alias("full_cycles"), "mean_soc_mwh", "max_soc_mwh", "earnings_musd")


@report
def capture_prices(study: Study) -> DataFrame:
    """What each technology earns per MWh at its region's hourly prices, beside the region's average price."""
    prices = price_series(study).where(F.col("price").isNotNull())
    sold = study.summed(*FLEET, properties=("Generation",)).where(F.col("value").isNotNull() & F.col("category").isNotNull())
    sold = sold.join(prices.where(F.col("region") != OVERALL), ["model", "region", "timestamp"])
    s = sold.select("model", F.explode(F.array("region", F.lit(OVERALL))).alias("region"), "category", "value", "price").groupBy(
        "model", "region", "category").agg(
        (F.sum("value") / 1000).alias("generation_gwh"), (F.sum(F.col("value") * F.col("price")) / 1e6).alias("revenue_musd"))
    mean = prices.groupBy("model", "region").agg(F.avg("price").alias("mean_price"))
    capture = ratio(F.col("revenue_musd") * 1000, "generation_gwh")
    return s.join(mean, ["model", "region"]).withColumn("capture_price", capture).select(
        *s.columns, "capture_price", "mean_price", ratio("capture_price", "mean_price").alias("value_factor"))


@report
def line_congestion(study: Study) -> DataFrame:
    """Which lines are congested, in which direction and how often, and what the price difference across them is worth."""
    flow, full = F.col("flow_mw"), LIMIT_TOLERANCE_MW
    f = line_flow_series(study).where((F.col("level") == "line") & flow.isNotNull())
    prices = price_series(study).where(F.col("region") != OVERALL)
    for end in ("from", "to"):
        f = f.join(prices.select("model", "timestamp", F.col("region").alias(f"reg_{end}"), F.col("price").alias(f"price_{end}")),
                   ["model", "timestamp", f"reg_{end}"], "left")
    forward = (flow > 0) & (F.col("export_limit_mw") != 0) & (flow >= F.col("export_limit_mw") - full)
    backward = (flow < 0) & (F.col("import_limit_mw") != 0) & (-flow >= F.col("import_limit_mw") - full)
    s = f.groupBy("model", "name", "reg_from", "reg_to").agg(
        (F.sum(F.greatest(flow, F.lit(0.0))) / 1000).alias("forward_gwh"), (F.sum(F.greatest(-flow, F.lit(0.0))) / 1000).alias("backward_gwh"),
        F.count_if(forward).alias("congested_forward_hours"), F.count_if(backward).alias("congested_backward_hours"),
        (F.count_if(forward | backward) / F.count(F.lit(1))).alias("congested_share"),
        (F.sum(flow * (F.col("price_to") - F.col("price_from"))) / 1e6).alias("rent_musd"))
    return s.select("model", "name", *[c for c in s.columns if c not in ("model", "name")])


# --- energy over periods of any length --------------------------------------------

def step_hours(region_facts: DataFrame) -> DataFrame:
    """(model, interval_days, step_hours): how long a period of each scenario is."""
    days, periods = F.count_distinct(F.to_date("timestamp")), F.count_distinct("timestamp")
    return region_facts.groupBy("model").agg(days.alias("interval_days"), (24.0 * days / periods).alias("step_hours"))


@report
def mixed_resolution_energy(study: Study) -> DataFrame:
    """Daily energy (GWh) per scenario and region, whatever the length of the scenario's periods."""
    sums = {"load": F.col("load"), "use": F.col("use"), "vre_available": F.col("vre_available")}
    has_facts = F.col("has_regions") | F.col("has_generation")
    s = area_series(study, sums, has_facts)
    made = study.summed(*FLEET, properties=("Generation",)).where(F.col("region").isNotNull()).select(
        "model", F.explode(F.array("region", F.lit(OVERALL))).alias("region"), "timestamp", F.col("value").alias("generation"))
    names = ("load", "use", "generation", "vre_available")
    s = s.unionByName(made, allowMissingColumns=True).groupBy("model", "region", F.to_date("timestamp").alias("day")).agg(
        *[_z(F.sum(n)).alias(n) for n in names])
    return s.join(step_hours(study.of("regions")), "model").select(
        "model", "region", "day", "step_hours", *[(F.col(n) * F.col("step_hours") / 1000).alias(f"{n}_gwh") for n in names])


@report
def reconcile_interval_with_annual(study: Study) -> DataFrame:
    """Whether hourly results add up to the annual results of each plant, node and region.

    Scenarios keep their raw names, and 29 February counts."""
    keys = ["model", "object", "name", "property"]
    annual = study.annual.where(F.col("unit") == "GWh").drop("model").withColumnRenamed("scenario", "model")
    hourly = _facts.enriched_interval(
        study.table("interval_results"), study.entities, study.scenarios("interval_results"), leap_day=True).drop("model").withColumnRenamed("scenario", "model")
    pairs = annual.select("object", "property").distinct()
    steps = step_hours(hourly.where(F.col("object") == "regions"))
    sums = stored(hourly.join(pairs, ["object", "property"], "left_semi").groupBy(*keys).agg(F.sum("value").alias("mw")), "hourly-totals")
    a = annual.join(sums.select("object", "property").distinct(), ["object", "property"], "left_semi").groupBy(*keys).agg(F.sum("value").alias("annual_gwh"))
    both = study.scenarios("annual_results").select(F.col("raw_model").alias("model")).join(steps, "model")
    s = a.join(sums, keys, "full").join(both, "model").withColumn("interval_gwh", F.col("mw") * F.col("step_hours") / 1000)
    difference = F.col("interval_gwh") - F.col("annual_gwh")
    return s.select(*keys, "annual_gwh", "interval_gwh", "interval_days", difference.alias("difference_gwh"), ratio(difference, "annual_gwh").alias("difference_rel"))


# --- carbon intensity of consumption -------------------------------------------------

def _mix(generated: np.ndarray, emitted: np.ndarray, flows: np.ndarray) -> np.ndarray:
    """Emissions per unit of what each region uses, when imports carry the mix of where they come from.

    flows[s, r] goes from region s to region r.  NaN where no generation arrives, even through others."""
    reached = generated > 0
    while True:
        more = reached | (flows[reached] > 0).any(axis=0)
        if (more == reached).all():
            break
        reached = more
    out = np.full(len(generated), np.nan)
    at = np.flatnonzero(reached)
    arriving = flows[np.ix_(at, at)]
    if len(at):
        out[at] = np.linalg.solve(np.diag(generated[at] + arriving.sum(axis=0)) - arriving.T, emitted[at])
    return out


def _day_mix(rows: pd.DataFrame) -> pd.DataFrame:
    """Intensities of one scenario's day, from its generation rows (region) and flow rows (region, to)."""
    found = []
    for at, hour in rows.groupby("timestamp"):
        own = hour[hour["to"].isna()].groupby("region")[["generated", "emitted"]].sum()
        place = {r: i for i, r in enumerate(own.index)}
        flows = np.zeros((len(own), len(own)))
        links = hour[hour["to"].isin(place) & hour["region"].isin(place)]
        np.add.at(flows, (links["region"].map(place).astype(int), links["to"].map(place).astype(int)), links["flow"])
        g, e = own["generated"].to_numpy(), own["emitted"].to_numpy()
        with np.errstate(divide="ignore", invalid="ignore"):
            alone = np.where(g > 0, e / g, np.nan)
        found.append(pd.DataFrame({"model": hour["model"].iloc[0], "region": own.index, "timestamp": at, "own_t_per_gwh": alone,
                                   "used_t_per_gwh": _mix(g, e, np.maximum(flows - flows.T, 0))}))
    return pd.concat(found)


@report
def consumption_co2_intensity(study: Study) -> DataFrame:
    """Hourly CO2 per GWh of the electricity each region makes and uses, imports carrying the mix of the regions
    they come from."""
    produced = study.annual_relations.where(F.col("object").eqNullSafe("emissions_generators") & F.col("parent").contains("CO2") & (F.col("property") == "Production"))
    co2 = produced.groupBy("model", F.col("child").alias("name")).agg(F.sum("value").alias("t"))
    made = study.of("generators", properties=("Generation",), annual=True).groupBy("model", "name").agg(F.sum("value").alias("gwh"))
    factor = co2.join(made, ["model", "name"]).select("model", "name", F.lit("generators").alias("object"), ratio("t", "gwh").alias("factor"))

    output = study.of(*FLEET, properties=("Generation",)).where(F.col("region").isNotNull())
    positive = F.greatest(_z("value"), F.lit(0.0))
    g = output.join(factor, ["model", "object", "name"], "left").groupBy("model", "region", "timestamp").agg(
        F.sum(positive).alias("generated"), F.sum(positive * _z("factor")).alias("emitted"))
    hours = output.select("model", "timestamp").distinct()
    areas = area_domain(study).where(F.col("has_regions") | F.col("has_generation")).select("model", "region")
    every = hours.join(areas, "model").join(g, ["model", "region", "timestamp"], "left").select(
        "model", "timestamp", "region", F.lit(None).cast("string").alias("to"), _z("generated").alias("generated"), _z("emitted").alias("emitted"), F.lit(0.0).alias("flow"))
    lines = study.lines.where((F.col("property") == "Flow") & F.col("value").isNotNull() & (F.col("reg_from") != F.col("reg_to")))
    links = lines.join(hours, ["model", "timestamp"], "left_semi").groupBy("model", "timestamp", F.col("reg_from").alias("region"), F.col("reg_to").alias("to")).agg(
        F.sum("value").alias("flow"))
    rows = every.unionByName(links, allowMissingColumns=True)
    solved = rows.groupBy("model", F.to_date("timestamp")).applyInPandas(
        _day_mix, "model string, region string, timestamp timestamp_ntz, own_t_per_gwh double, used_t_per_gwh double")
    return solved.select("model", "region", "timestamp", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("own_t_per_gwh", "used_t_per_gwh")])


# --- representative days ----------------------------------------------------------------

def _medoids(profiles: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """k chosen rows such that swapping one for any other row brings the rows no closer to the chosen ones in
    total, and each row's distances to them."""
    squares = (profiles**2).sum(axis=1)
    distance = np.sqrt(np.maximum(squares[:, None] + squares[None, :] - 2 * profiles @ profiles.T, 0))
    np.fill_diagonal(distance, 0)
    chosen = [int(distance.sum(axis=0).argmin())]
    while len(chosen) < min(k, len(profiles)):
        nearest = distance[:, chosen].min(axis=1)
        gain = np.minimum(distance, nearest[:, None]).sum(axis=0)
        gain[chosen] = np.inf
        chosen.append(int(gain.argmin()))
    total = distance[:, chosen].min(axis=1).sum()
    while True:
        best = (total - 1e-9, None, None)
        for i in range(len(chosen)):
            others = distance[:, chosen[:i] + chosen[i + 1:]].min(axis=1, initial=np.inf)
            swapped = np.minimum(distance, others[:, None]).sum(axis=0)
            if swapped.min() < best[0]:
                best = (swapped.min(), i, int(swapped.argmin()))
        if best[1] is None:
            return np.array(chosen), distance[:, chosen]
        total, chosen[best[1]] = best[0], best[2]


@report
def representative_days(study: Study, k: int = 8) -> DataFrame:
    """The k real days of each scenario that best stand for all its days, with the number of days each stands for.

    Days are compared by their hourly demand and available solar and wind, each relative to its highest value."""
    load = system_series(study, {"load": F.col("customer_load")}).select("model", "timestamp", F.lit("load").alias("series"), F.col("load").alias("value"))
    vre = study.summed("generators", properties=("Available Capacity",)).where(F.col("category").isin(*VRE)).select(
        "model", "timestamp", F.col("category").alias("series"), "value")
    s = load.unionByName(vre).groupBy("model", "timestamp", "series").agg(_z(F.sum("value")).alias("value"))
    top = F.max("value").over(Window.partitionBy("model", "series"))
    s = s.withColumn("value", F.when(top > 0, F.col("value") / top).otherwise(0.0))
    names = ("load", *VRE)
    numbers = [_z(F.max(F.when((F.hour("timestamp") == h) & (F.col("series") == n), F.col("value")))) for n in names for h in range(24)]
    days = s.groupBy("model", F.to_date("timestamp").alias("day")).agg(F.array(*numbers).alias("profile"))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:  # one scenario: a row per day
        rows = rows.sort_values("day", ignore_index=True)
        chosen, distance = _medoids(np.stack(rows["profile"]), k)
        nearest = distance.argmin(axis=1)
        nearest[chosen] = np.arange(len(chosen))
        return pd.DataFrame({"model": rows["model"], "day": rows["day"], "represented_by": rows["day"].to_numpy()[chosen[nearest]],
                             "distance": distance[np.arange(len(rows)), nearest], "weight": np.bincount(nearest, minlength=len(chosen))[nearest]})

    return days.groupBy("model").applyInPandas(choose, "model string, day date, represented_by date, distance double, weight long")
