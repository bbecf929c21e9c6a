"""Composite analyses and scenario comparison: dispatch stacks, events,
reference scenarios, savings, contributions to system services and the
days-of-interest summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.operators.series import (
    dense_keys,
    dense_sum,
    domain,
    duration_curve,
    extremes,
    lag_difference,
    ordered_pairs,
    quantiles_at,
    top_periods,
)
from gridmetrics.plans import adequacy, costs, generation, netload
from gridmetrics.plans.base import MEASURE_NAMES, area_domain, area_measures, area_series, net_load_expr
from gridmetrics.settings import FLEET, OVERALL, RAMP_TOP_FRACTION, RESERVE_TYPES, TOP_K, TOTAL, VRE
from gridmetrics.sources.store import stored
from gridmetrics.study import Study, report

FIXED_SERIES = (
    "Exports", "Imports", "Total Load", "Storage Load", "Underlying Load", "Net Load",
    "Net Load w/ Exports", "Curtailment", "Unserved Energy",
)


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def _fixed_columns(export: Column) -> dict[str, Column]:
    load, sl = F.col("load"), F.col("storage_load")
    net = net_load_expr() + sl
    exports = F.greatest(export, F.lit(0.0))
    return {
        "Exports": exports,
        "Imports": F.greatest(-export, F.lit(0.0)),
        "Total Load": load,
        "Storage Load": sl,
        "Underlying Load": load - sl,
        "Net Load": net,
        "Net Load w/ Exports": net + exports,
        "Curtailment": F.col("vre_available") - F.col("vre_generation"),
        "Unserved Energy": F.col("use"),
    }


def _generation_by_category(study: Study, regions: DataFrame) -> DataFrame:
    f = study.summed(*FLEET)
    cats = domain(study.present(*FLEET), "model", "category")
    rows = f.where((F.col("property") == "Generation") & F.col("category").isNotNull() & F.col("region").isNotNull())
    rows = rows.select("model", "region", "timestamp", F.col("category").alias("series"), F.col("value").alias("value_mw"))
    keys = ["model", "region", "timestamp", "series"]
    dense = dense_keys(study.grid, regions, cats.withColumnRenamed("category", "series"))
    return dense_sum(rows, keys, ["value_mw"], dense)


@report
def dispatch_stack(study: Study) -> DataFrame:
    """Hourly regional dispatch stack (MW): generation by technology plus
    trade, load components, net load, curtailment and unserved energy."""
    m = area_measures(study).where(F.col("region").isNotNull())
    fixed = m.select("model", "region", "timestamp", *[e.alias(n) for n, e in _fixed_columns(F.col("net_export")).items()])
    fixed = fixed.unpivot(["model", "region", "timestamp"], list(FIXED_SERIES), "series", "value_mw")
    regions = area_domain(study).select("model", "region")
    gen = _generation_by_category(study, regions)
    return gen.unionByName(fixed)


@report
def system_dispatch_stack(study: Study) -> DataFrame:
    """Hourly system dispatch stack (GW), trade netted across regions first."""
    m = area_measures(study).where(F.col("region").isNotNull())
    s = m.groupBy("model", "timestamp").agg(*[F.sum(c).alias(c) for c in MEASURE_NAMES])
    fixed = s.select("model", "timestamp", *[e.alias(n) for n, e in _fixed_columns(F.col("net_export")).items()])
    fixed = fixed.unpivot(["model", "timestamp"], list(FIXED_SERIES), "series", "value_mw")
    regions = area_domain(study).select("model", "region")
    gen = _generation_by_category(study, regions).groupBy("model", "timestamp", "series").agg(
        F.sum("value_mw").alias("value_mw")
    )
    out = gen.unionByName(fixed)
    return out.select("model", "timestamp", "series", (F.col("value_mw") / 1000.0).alias("value_gw"))


@report
def stack_around_events(study: Study, days: int = 3) -> DataFrame:
    """System dispatch stack for the days around each month's worst
    unserved-energy hour: an equi-join on calendar date."""
    ev = adequacy.monthly_stress(study).where(F.col("metric") == "max_use").select(
        "model", F.col("month").alias("event_month"), F.to_date("at").alias("_anchor")
    ).where(F.col("_anchor").isNotNull())
    ev = ev.select(
        "model", "event_month",
        F.explode(F.sequence(F.date_sub("_anchor", days), F.date_add("_anchor", days))).alias("_day"),
    )
    stack = system_dispatch_stack(study).withColumn("_day", F.to_date("timestamp"))
    return stack.join(ev, ["model", "_day"]).select(
        "model", "event_month", "timestamp", "series", "value_gw"
    )


@report
def reference_scenario(study: Study) -> DataFrame:
    """The reference scenario by two rules: first by name, most unserved energy."""
    m = area_measures(study, ["use"])
    tot = m.groupBy("model").agg(F.sum("use").alias("use"))
    first = tot.agg(F.min("model").alias("model")).select(F.lit("first").alias("rule"), "model")
    most = tot.agg(F.min(F.struct((-F.col("use")).alias("k"), F.col("model").alias("m"))).alias("_b")).select(
        F.lit("most_use").alias("rule"), F.col("_b.m").alias("model")
    )
    return first.unionByName(most)


@report
def scenario_delta(study: Study) -> DataFrame:
    """Change of annual generation by technology against the first scenario."""
    g = generation.annual_generation(study).where(F.col("region") == OVERALL).select("model", "category", "generation_gwh")
    ref_name = g.agg(F.min("model").alias("ref"))
    ref = g.join(ref_name, g.model == ref_name.ref).select("category", F.col("generation_gwh").alias("r"))
    j = g.join(ref, "category", "left")
    r = _z(F.col("r"))
    delta = F.col("generation_gwh") - r
    return j.select("model", "category", delta.alias("delta_gwh"),
                    F.when(r == 0, F.lit(0.0)).otherwise(delta / r).alias("delta_rel"))


@report
def cost_savings(study: Study) -> DataFrame:
    """Cost savings of every scenario against every other, by technology."""
    c = costs.total_costs(study).groupBy("model", "category").agg(F.sum("cost_musd").alias("c"))
    p = ordered_pairs(c, ["category"], "c")
    tot = F.sum("ref_value").over(Window.partitionBy("ref", "model"))
    saving = F.col("ref_value") - F.col("value")
    return p.select("ref", "model", "category", saving.alias("saving_musd"),
                    F.when(tot == 0, F.lit(None).cast("double")).otherwise(saving / tot).alias("saving_rel"))


@report
def emission_savings(study: Study) -> DataFrame:
    """CO2 savings by technology and region, and pollutant savings, for every
    ordered pair of scenarios."""
    co2 = costs.co2_emissions(study)
    total = co2.where((F.col("region") == OVERALL) & (F.col("category") == TOTAL)).select("model", F.col("co2_t").alias("t"))
    by_cat = co2.where((F.col("region") == OVERALL) & (F.col("category") != TOTAL)).select(
        "model", F.lit("category").alias("dimension"), F.col("category").alias("key_value"), F.col("co2_t").alias("v")
    )
    by_reg = co2.where((F.col("category") == TOTAL) & (F.col("region") != OVERALL)).select(
        "model", F.lit("region").alias("dimension"), F.col("region").alias("key_value"), F.col("co2_t").alias("v")
    )
    pol = costs.emissions_by_pollutant(study).select(
        "model", F.lit("pollutant").alias("dimension"), F.col("pollutant").alias("key_value"), F.col("emissions_mt").alias("v")
    )
    p = ordered_pairs(by_cat.unionByName(by_reg).unionByName(pol), ["dimension", "key_value"], "v")
    p = p.join(total.withColumnRenamed("model", "ref"), "ref", "left")
    saving = F.col("ref_value") - F.col("value")
    denom = F.when(F.col("dimension") == "pollutant", F.col("ref_value")).otherwise(_z(F.col("t")))
    return p.select("ref", "model", "dimension", "key_value", saving.alias("saving"),
                    F.when(denom == 0, F.lit(None).cast("double")).otherwise(saving / denom).alias("saving_rel"))


def _system_orig(study: Study) -> DataFrame:
    """System series of unshifted net load ('orig'), unshifted load and net
    load, one row per scenario and period, stored once: the peak reports rank
    and filter it several times."""
    v = netload._variant_columns()
    cols = {"orig": v["orig"], "unshifted": F.col("native_load") + F.col("flex_x"), "net": net_load_expr()}
    s = area_series(study, cols, netload.net_domain()).where(F.col("region") == OVERALL)
    return s.select("model", "timestamp", "orig", "unshifted", "net").checkpoint(eager=True)


def _subtech_generation(study: Study) -> DataFrame:
    f = study.summed(*FLEET, properties=("Generation",)).where(F.col("capacity_category").isNotNull())
    val = F.when(F.col("category").isin(*VRE), F.lit(0.0)).otherwise(F.col("value"))
    return f.select("model", F.col("capacity_category").alias("sub_technology"), "timestamp", val.alias("v"))


def _subtech_domain(study: Study) -> DataFrame:
    """(model, sub_technology) of plants with generation facts."""
    p = study.present(*FLEET, properties=("Generation",)).where(F.col("capacity_category").isNotNull())
    return domain(p.withColumnRenamed("capacity_category", "sub_technology"), "model", "sub_technology")


def _mean_at(rows: DataFrame, tops: DataFrame, subs: DataFrame) -> DataFrame:
    """Mean over each scenario's top periods of a sub-technology value (0 where absent)."""
    k = tops.groupBy("model").agg(F.count(F.lit(1)).alias("_k"))
    hit = rows.join(tops.select("model", "timestamp"), ["model", "timestamp"], "left_semi")
    s = hit.groupBy("model", "sub_technology").agg(F.sum("v").alias("v"))
    s = subs.join(s, ["model", "sub_technology"], "left").join(k, "model")
    return s.select("model", "sub_technology", (_z(F.col("v")) / F.col("_k")).alias("contribution_mw"))


@report
def peak_contribution(study: Study, k: int = TOP_K) -> DataFrame:
    """Mean output of each sub-technology during the k highest unshifted
    net-load hours, with 'VRE' and 'DSMshift' rows."""
    o = _system_orig(study)
    tops = top_periods(o, ["model"], "orig", k)
    gen = _subtech_generation(study)
    subs = _subtech_domain(study)
    main = _mean_at(gen, tops, subs)
    ul = top_periods(o, ["model"], "unshifted", k).groupBy("model").agg(F.avg("unshifted").alias("u"))
    ol = tops.groupBy("model").agg(F.avg("orig").alias("o"))
    vre = ul.join(ol, "model").select("model", F.lit("VRE").alias("sub_technology"),
                                      (F.col("u") - F.col("o")).alias("contribution_mw"))
    dsm = netload.dsm_peak_reduction(study, k, series=o).select(
        "model", F.lit("DSMshift").alias("sub_technology"), F.col("reduction_mw").alias("contribution_mw")
    )
    return main.unionByName(vre).unionByName(dsm)


@report
def ramp_contribution(study: Study, fraction: float = RAMP_TOP_FRACTION) -> DataFrame:
    """Mean upward ramp of each sub-technology in the top tenth of net-load
    ramps, with a 'DSMshift' row (unshifted minus actual ramp curve)."""
    ramps = netload._ramps(study).where(F.col("region") == OVERALL).select("model", "timestamp", "ramp1_mw")
    periods = study.grid.groupBy("model").agg(F.floor(F.count(F.lit(1)) * F.lit(fraction)).alias("_k"))
    ramps = ramps.join(periods, "model")
    tops = top_periods(ramps, ["model"], "ramp1_mw", F.col("_k"))
    gen = _subtech_generation(study)
    subs = _subtech_domain(study)
    keys = ["model", "sub_technology", "timestamp"]
    series = dense_sum(gen, keys, ["v"], dense_keys(study.grid, subs))
    series = lag_difference(series, ["model", "sub_technology"], "v", 1, "_r", ranges=study.ranges)
    series = series.select("model", "sub_technology", "timestamp", F.greatest(F.col("_r"), F.lit(0.0)).alias("v"))
    main = _mean_at(series, tops, subs)
    o = netload.area_series(study, {"orig": netload._variant_columns()["orig"], "net": net_load_expr()},
                            netload.net_domain()).where(F.col("region") == OVERALL)
    o = lag_difference(o, ["model"], "orig", 1, "ro", ranges=study.ranges)
    o = lag_difference(o, ["model"], "net", 1, "rn", ranges=study.ranges)
    co = duration_curve(o, ["model"], "ro", ranges=study.ranges).withColumnRenamed("ro", "a")
    cn = duration_curve(o, ["model"], "rn", ranges=study.ranges).withColumnRenamed("rn", "b")
    c = co.join(cn, ["model", "rank"]).join(periods, "model").where(F.col("rank") < F.col("_k"))
    dsm = c.groupBy("model").agg(F.avg(F.col("a") - F.col("b")).alias("contribution_mw")).select(
        "model", F.lit("DSMshift").alias("sub_technology"), "contribution_mw"
    )
    return main.unionByName(dsm)


@report
def inertia_contribution(study: Study, k: int = TOP_K) -> DataFrame:
    """Inertia of each sub-technology during the k hours of lowest system inertia."""
    p = adequacy.inertia_sums(study)
    sysi = p.groupBy("model", "timestamp").agg(F.sum("inertia_low").alias("s"))
    low = top_periods(sysi, ["model"], "s", k, largest=False).select("model", "timestamp")
    plants = p.where(F.col("capacity_category").isNotNull())
    subs = domain(plants, "model", "capacity_category")
    hit = plants.join(low, ["model", "timestamp"], "left_semi")
    s = hit.groupBy("model", "capacity_category").agg(F.sum("inertia_low").alias("v"))
    s = subs.join(s, ["model", "capacity_category"], "left")
    return s.select("model", F.col("capacity_category").alias("sub_technology"), _z(F.col("v")).alias("inertia_mws"))


@report
def reserve_contribution(study: Study, k: int = TOP_K) -> DataFrame:
    """Annual reserve provision and availability in the k highest unshifted
    net-load hours, per reserve type and sub-technology."""
    r = study.interval_relations.where(F.col("parent_type").isin(*RESERVE_TYPES))
    r = r.where(F.col("capacity_category").isNotNull())
    tops = top_periods(_system_orig(study), ["model"], "orig", k).select("model", "timestamp", F.lit(True).alias("_top"))
    r = r.join(tops, ["model", "timestamp"], "left")
    s = r.groupBy("model", F.col("parent_type").alias("reserve_type"), F.col("capacity_category").alias("sub_technology")).agg(
        F.sum(F.when(F.col("property") == "Provision", F.col("value"))).alias("p"),
        F.sum(F.when((F.col("property") == "Available Response") & F.col("_top").isNotNull(), F.greatest(F.col("value"), F.lit(0.0)))).alias("a"),
    )
    subs = domain(r, "model", "capacity_category").withColumnRenamed("capacity_category", "sub_technology")
    subs = subs.withColumn("reserve_type", F.explode(F.array(*[F.lit(t) for t in RESERVE_TYPES])))
    s = subs.join(s, ["model", "reserve_type", "sub_technology"], "left")
    return s.select("model", "reserve_type", "sub_technology",
                    F.greatest(_z(F.col("p")) * 1.0, F.lit(0.0)).alias("provision_mwh"),
                    _z(F.col("a")).alias("peak_available_mw"))


@report
def system_services(study: Study) -> DataFrame:
    """Shares of eight system services supplied by each technology group."""
    energy = study.of(*FLEET, properties=("Generation",), annual=True).where(F.col("capacity_category").isNotNull())
    energy = energy.groupBy("model", F.col("capacity_category").alias("sub_technology")).agg(_z(F.sum("value")).alias("value"))
    parts = [energy.withColumn("service", F.lit("energy"))]
    parts.append(peak_contribution(study).select("model", "sub_technology", F.col("contribution_mw").alias("value"))
                 .withColumn("service", F.lit("peak")))
    parts.append(ramp_contribution(study).select("model", "sub_technology", F.col("contribution_mw").alias("value"))
                 .withColumn("service", F.lit("ramp")))
    parts.append(inertia_contribution(study).select("model", "sub_technology", F.col("inertia_mws").alias("value"))
                 .withColumn("service", F.lit("inertia")))
    rc = reserve_contribution(study)
    for t in RESERVE_TYPES:
        x = rc.where(F.col("reserve_type") == t)
        parts.append(x.select("model", "sub_technology", F.col("provision_mwh").alias("value"))
                     .withColumn("service", F.lit(f"{t.lower()}_provision")))
        parts.append(x.select("model", "sub_technology", F.col("peak_available_mw").alias("value"))
                     .withColumn("service", F.lit(f"{t.lower()}_peak_available")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    groups = study.table("service_groups").select("sub_technology", "service_group")
    u = u.join(groups, "sub_technology", "left").withColumn(
        "group", F.coalesce(F.col("service_group"), F.col("sub_technology"))
    )
    g = u.groupBy("model", "service", "group").agg(F.sum("value").alias("value"))
    tot = F.sum("value").over(Window.partitionBy("model", "service"))
    return g.withColumn("share", F.when(tot == 0, F.lit(None).cast("double")).otherwise(F.col("value") / tot))


@report
def monthly_seasonality(study: Study) -> DataFrame:
    """Monthly energy (TWh) of every system dispatch-stack series."""
    s = system_dispatch_stack(study)
    return s.groupBy("model", F.last_day("timestamp").alias("month"), "series").agg(
        (F.sum("value_gw") / 1000.0).alias("value_twh")
    )


@report
def hydro_seasons(study: Study) -> DataFrame:
    """Wet and dry months: highest and lowest monthly hydro generation in the
    first scenario by name, applied to all scenarios.  Months of that
    scenario without hydro output count as zero."""
    first = study.grid.agg(F.min("model").alias("_first"))
    months = (
        study.grid.join(first, F.col("model") == F.col("_first"))
        .select(F.col("model").alias("scenario"), F.month("timestamp").alias("m"))
        .distinct()
    )
    h = study.of("generators", properties=("Generation",)).where(F.col("category") == "Hydro")
    h = h.join(first, F.col("model") == F.col("_first"))
    e = h.groupBy(F.col("model").alias("scenario"), F.month("timestamp").alias("m")).agg(F.sum("value").alias("e"))
    m = months.join(e, ["scenario", "m"], "left").withColumn("e", _z(F.col("e")))
    wet = F.min(F.struct((-F.col("e")).alias("k"), F.col("m").alias("m")))
    dry = F.min(F.struct(F.col("e").alias("k"), F.col("m").alias("m")))
    return m.groupBy("scenario").agg(wet.alias("w"), dry.alias("d")).select(
        "scenario", F.col("w.m").cast("int").alias("wet_month"), F.col("d.m").cast("int").alias("dry_month")
    )


@report
def days_of_interest(study: Study) -> DataFrame:
    """Twenty-one stress metrics per scenario, each with when it occurs.

    Net load max/min/quartiles; daily mean net load max/min/median day; net
    load max and min in the wet and the dry month (only with hydro); total
    load max/min; minima of available capacity, storage-adjusted net load and
    inertia; maxima of curtailment, ramp, unserved energy and daily unserved
    energy.
    """
    v = netload._variant_columns()
    s = area_series(
        study,
        {
            "net": net_load_expr(), "sto": v["sto"], "load": F.col("load"), "available": F.col("available"),
            "curtailment": F.col("vre_available") - F.col("vre_generation"), "use": F.col("use"),
        },
        netload.net_domain(),
    ).where(F.col("region") == OVERALL)
    # Four aggregations and the quantiles read this series (one row per scenario and period): store it once.
    s = stored(lag_difference(s, ["model"], "net", 1, "ramp", ranges=study.ranges), "system-series")
    hourly = extremes(s, ["model"], {
        "net_load_max": ("net", True), "net_load_min": ("net", False),
        "total_load_max": ("load", True), "total_load_min": ("load", False),
        "available_capacity_min": ("available", False), "net_load_sto_min": ("sto", False),
        "curtailment_max": ("curtailment", True), "ramp_max": ("ramp", True), "use_max": ("use", True)})
    quantiles = quantiles_at(s, ["model"], "net", {"net_load_q25": 0.25, "net_load_q50": 0.5, "net_load_q75": 0.75})

    daily = s.groupBy("model", F.to_date("timestamp").alias("day")).agg(
        F.avg("net").alias("net_avg"), F.sum("use").alias("use_day")
    ).withColumn("timestamp", F.to_timestamp_ntz(F.col("day")))
    by_day = extremes(daily, ["model"], {
        "daily_net_load_max": ("net_avg", True), "daily_net_load_min": ("net_avg", False), "daily_use_max": ("use_day", True)})
    med = daily.groupBy("model").agg(F.median("net_avg").alias("value"))
    dmed = daily.join(med, "model").withColumn("_d", F.abs(F.col("net_avg") - F.col("value")))
    dmed = dmed.groupBy("model").agg(F.min(F.struct("_d", "timestamp")).alias("_b"), F.first("value").alias("value"))
    median_day = dmed.select("model", F.lit("daily_net_load_median").alias("metric"), "value", F.col("_b.timestamp").alias("at"))

    hydro = study.present("generators").where(F.col("category") == "Hydro").select(F.col("model").alias("scenario"))
    seasons = hydro_seasons(study).join(hydro, "scenario", "left_semi")  # without hydro there are no seasons
    months = seasons.select(F.explode(F.array(
        F.struct(F.col("wet_month").alias("_month"), F.lit("wet").alias("_season")),
        F.struct(F.col("dry_month").alias("_month"), F.lit("dry").alias("_season")))).alias("_m")).select("_m.*")
    seasonal = extremes(s.withColumn("_month", F.month("timestamp")).join(months, "_month"), ["model", "_season"], {
        "net_load_max": ("net", True), "net_load_min": ("net", False)})
    seasonal = seasonal.withColumn("metric", F.concat_ws("_", "metric", "_season")).drop("_season")

    inertia = adequacy.inertia_sums(study).groupBy("model", "timestamp").agg(F.sum("inertia_low").alias("i"))
    out = hourly
    for part in (quantiles, by_day, median_day, seasonal, extremes(inertia, ["model"], {"inertia_min": ("i", False)})):
        out = out.unionByName(part)
    return out.select("model", "metric", "value", "at")


@report
def scenario_scorecard(study: Study) -> DataFrame:
    """A chosen list of summary tables gathered into one long table with the
    metric name and units; empty tables simply contribute no rows."""
    def long(df, metric, units, keys, value):
        key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
        return df.select(F.lit(metric).alias("metric"), "model", key.alias("key"), F.col(value).cast("double").alias("value"),
                         F.lit(units).alias("units"))

    from gridmetrics.plans import demand, renewables

    tables = [
        long(demand.annual_load(study), "load", "GWh", ["region"], "load_gwh"),
        long(demand.annual_load(study), "customer_load", "GWh", ["region"], "customer_load_gwh"),
        long(demand.annual_unserved_energy(study), "unserved_energy", "GWh", ["region"], "use_gwh"),
        long(generation.annual_generation(study), "generation", "GWh", ["region", "category"], "generation_gwh"),
        long(generation.installed_capacity(study), "installed_capacity", "MW", ["region", "category"], "capacity_mw"),
        long(generation.capacity_factor(study), "capacity_factor", "-", ["region", "category"], "capacity_factor"),
        long(renewables.renewable_shares(study), "re_share", "-", ["region"], "re_share"),
        long(renewables.renewable_shares(study), "vre_share", "-", ["region"], "vre_share"),
        long(renewables.vre_curtailment_rate(study), "vre_curtailment", "%", ["region"], "curtailment_pct"),
        long(costs.co2_emissions(study), "co2", "Mt", ["region", "category"], "co2_mt"),
        long(costs.total_costs(study), "total_costs", "MUSD", ["region", "category", "component"], "cost_musd"),
    ]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out

