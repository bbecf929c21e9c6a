"""All jobs of the library by name.

Every report takes (spark, folder), where the folder holds a study's tables
(`<folder>/<table>.parquet`), and returns a lazy DataFrame.  The jobs written
here store tables: ingestion, merges, streams and report sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.plans import demand, reports, validation
from gridmetrics.plans.adequacy import (
    available_capacity_series,
    available_capacity_stats,
    capacity_shortage,
    monthly_stress,
    operating_reserves,
    plant_inertia,
    regional_reserve,
    reserve_margin,
    reserve_shortage,
    shortage_duration_curves,
    spare_capacity_on_shortage_days,
    system_inertia,
    undispatched_capacity,
)
from gridmetrics.plans.comparison import (
    compare_scenarios,
    cost_savings_by_component,
    full_system_costs,
    hourly_scenario_comparison,
    levelised_cost_by_region,
    ordered_report_tables,
    stack_around_reference_event,
)
from gridmetrics.plans.composites import (
    cost_savings,
    days_of_interest,
    dispatch_stack,
    emission_savings,
    hydro_seasons,
    inertia_contribution,
    monthly_seasonality,
    peak_contribution,
    ramp_contribution,
    reference_scenario,
    reserve_contribution,
    scenario_delta,
    scenario_scorecard,
    stack_around_events,
    system_dispatch_stack,
    system_services,
)
from gridmetrics.plans.costs import (
    build_costs,
    co2_against_target,
    co2_by_fuel,
    co2_emissions,
    co2_intensity,
    emissions_by_pollutant,
    fuel_offtake,
    levelised_cost,
    operating_costs,
    ramp_costs,
    total_costs,
    violation_costs,
)
from gridmetrics.plans.demand import (
    annual_load,
    annual_unserved_energy,
    customer_load_series,
    daily_unserved_energy,
    flexible_load_profiles,
    load_duration_curves,
    load_series,
    peak_load,
    storage_load_series,
    unshifted_load_series,
)
from gridmetrics.plans.generation import (
    annual_generation,
    capacity_built,
    capacity_factor,
    generation_duration_curves,
    generation_ramps,
    generation_series,
    installed_capacity,
    max_plant_output,
    outage_series,
    plant_summary,
    unit_starts,
)
from gridmetrics.plans.netload import (
    approx_net_load_quantiles,
    daily_cycling,
    daily_net_load,
    dsm_peak_reduction,
    net_load,
    net_load_curve_head,
    net_load_duration_curves,
    net_load_median_period,
    net_load_quantiles,
    net_load_ramps,
    net_load_variants,
    peak_ramps,
    ramp_duration_curves,
)
from gridmetrics.plans.operation import (
    battery_operation,
    capture_prices,
    consumption_co2_intensity,
    line_congestion,
    mixed_resolution_energy,
    reconcile_interval_with_annual,
    reliability_indices,
    representative_days,
    shortage_day_dispatch,
)
from gridmetrics.plans.preparation import prepare_study
from gridmetrics.plans.renewables import (
    available_vre_share,
    constrained_re_daily,
    curtailment_duration_curve,
    re_curtailment_rate,
    re_curtailment_series,
    renewable_shares,
    split_cofiring_generation,
    vre_curtailment_rate,
    vre_curtailment_series,
    vre_daily_energy,
    vre_monthly_capacity_factor,
    vre_normalised_availability,
)
from gridmetrics.plans.subtechnology import (
    curtailment_by_region_daily,
    generation_duration_by_region,
    line_flow_series,
    series_completeness,
    subtechnology_dispatch,
    subtechnology_fleet,
    unshifted_net_load_ramps,
)
from gridmetrics.plans.trade import (
    annual_trade_balance,
    corridor_capacity,
    corridor_flows,
    load_with_exports,
    marginal_cost_series,
    monthly_trade,
    net_export_series,
    net_generation,
    price_series,
    trade_value,
    transmission_losses,
)
from gridmetrics.plans.validation import (
    active_regions,
    entity_coverage,
    time_resolution,
    validate_against_actuals,
    validate_input_demand,
)
from gridmetrics.sources import archive
from gridmetrics.sources import facts as _facts
from gridmetrics.sources import store
from gridmetrics.sources.tables import read_table, table_path
from gridmetrics.streaming import ingest as streaming
from gridmetrics.study import Study


def _exported(study: Study, name: str) -> DataFrame:
    """Every scenario of an export's fact table, with clean facts or without."""
    return study.scenarios(name).select(F.col("raw_model").alias(store.PARTITION))


def _require_match(facts: DataFrame, what: str) -> None:
    """Stop before anything is written when no row of an export belongs to an indexed entity."""
    if facts.isEmpty():
        raise ValueError(f"no {what} row matched the entity index")


def store_interval_results(study: Study, dest: str, review: str) -> None:
    """Write the clean hourly fact table partitioned by scenario, the entities
    missing from the index and the scenarios whose alias labels collide."""
    _require_match(study.presence, "hourly")
    scenarios = study.scenarios("interval_results")
    scenarios.where("label_shared").select("raw_model", "alias_label").write.mode("overwrite").parquet(f"{review}/alias_collisions")
    study.unmatched("interval_results").write.mode("overwrite").parquet(f"{review}/unmatched")
    store.store_facts(study.interval, dest, _facts.INTERVAL_COLUMNS, _exported(study, "interval_results"))


def store_annual_results(study: Study, dest: str, review: str) -> None:
    """Write the clean annual fact table partitioned by scenario and the
    entities missing from the index."""
    _require_match(study.annual, "annual")
    study.unmatched("annual_results").write.mode("overwrite").parquet(f"{review}/unmatched")
    store.store_facts(study.annual, dest, _facts.ANNUAL_COLUMNS, _exported(study, "annual_results"))


def store_relation_results(study: Study, dest: str, review: str) -> None:
    """Write both relation tables (hourly and annual) partitioned by scenario
    and the children missing from the index."""
    names = ("interval_relations", "annual_relations")
    for name in names:
        study.unmatched(name).write.mode("overwrite").parquet(f"{review}/{name}_unmatched")
    relations = study.interval_relations.unionByName(study.annual_relations)
    store.store_facts(relations, dest, _facts.RELATION_COLUMNS, _exported(study, names[0]).union(_exported(study, names[1])))


def ingest_interval_results(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Clean and store the hourly fact table; returns the stored table."""
    study = Study.open(spark, folder)
    dest = dest or store.shared_folder(spark, "interval_facts")
    store_interval_results(study, dest, dest + "_review")
    return store.read_stored(spark, dest, _facts.INTERVAL_COLUMNS)


def ingest_annual_results(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Clean and store the annual fact table; returns the stored table."""
    study = Study.open(spark, folder)
    dest = dest or store.shared_folder(spark, "annual_facts")
    store_annual_results(study, dest, dest + "_review")
    return store.read_stored(spark, dest, _facts.ANNUAL_COLUMNS)


def ingest_relation_results(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Clean and store reserve-provider and emission relations; returns the stored table."""
    study = Study.open(spark, folder)
    dest = dest or store.shared_folder(spark, "relation_facts")
    store_relation_results(study, dest, dest + "_review")
    return store.read_stored(spark, dest, _facts.RELATION_COLUMNS)


def refresh_scenario_results(
    spark: SparkSession, folder: str, interval_store: str | None = None, annual_store: str | None = None
) -> DataFrame:
    """Merge the current export into stored fact tables: every scenario in the
    export replaces all its stored rows, others stay as they are, and no two
    scenarios end up with one label.  Without stores, it builds them from the
    export first (an earlier run) and merges the export again, which must change
    nothing.  Returns the hourly table."""
    loaded = None
    for path in filter(None, (interval_store, annual_store)):
        names = store.read_facts(spark, path).select(F.col(store.PARTITION).alias("raw_model")).distinct()
        loaded = names if loaded is None else loaded.union(names)
    study = Study.open(spark, folder, also_loaded=loaded)
    _require_match(study.presence, "hourly")
    first_run = [interval_store is None, annual_store is None]
    interval_store = interval_store or store.shared_folder(spark, "interval_facts")
    annual_store = annual_store or store.shared_folder(spark, "annual_facts")
    for again in (True, False):
        if first_run[0] or not again:
            store.store_facts(study.interval, interval_store, _facts.INTERVAL_COLUMNS, _exported(study, "interval_results"))
        if first_run[1] or not again:
            store.store_facts(study.annual, annual_store, _facts.ANNUAL_COLUMNS, _exported(study, "annual_results"))
    return store.read_stored(spark, interval_store, _facts.INTERVAL_COLUMNS)


def _run_stream(spark: SparkSession, folder: str, state: str | None, with_load: bool) -> tuple[Study, dict[str, str]]:
    study = Study.open(spark, folder)
    base = (state or store.shared_folder(spark, "stream")).rstrip("/")
    paths = {k: f"{base}/{k}" for k in ("landing", "facts", "checkpoint", "load")}
    query = streaming.stream_interval_results(
        spark, table_path(folder, "interval_results"), study.table("entities"), study.aliases,
        paths["landing"], paths["facts"], paths["checkpoint"], paths["load"] if with_load else None,
        also_loaded=study.scenarios_elsewhere("interval_results"),
    )
    query.awaitTermination()
    return study, paths


def stream_interval_results(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Ingest hourly results as a stream until all available files are read;
    returns the fact table the stream keeps.

    `state` is the folder of the stream's progress and tables: a run with the
    same one goes on where the last run stopped.  Without it a new one is made."""
    study, paths = _run_stream(spark, folder, state, with_load=False)
    return store.read_stored(spark, paths["facts"], _facts.INTERVAL_COLUMNS)


def stream_system_load(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Keep hourly system customer demand current while results stream in;
    returns the demand table after all available files are read.  `state` is as
    for stream_interval_results."""
    study, paths = _run_stream(spark, folder, state, with_load=True)
    return store.read_stored(spark, paths["load"], streaming.LOAD_COLUMNS)


def extract_build_units(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Scale expansion build decisions by the planning margin and write one
    folder per scenario; returns the written table."""
    units = archive.scale_build_units(read_table(spark, folder, "build_units"))
    return archive.write_build_units(units, dest or store.shared_folder(spark, "build_units"))


def load_build_archives(spark: SparkSession, archives: str, dest: str | None = None) -> DataFrame:
    """The same from the scenarios' result archives in a folder, read as they were exported."""
    units = archive.scale_build_units(archive.read_archive_members(spark, archives))
    return archive.write_build_units(units, dest or store.shared_folder(spark, "build_units"))


def annual_summary_reports(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Write the annual report set; returns all reports as one long table."""
    dest = dest or store.shared_folder(spark, "annual_reports")
    return reports.write_report_set(Study.open(spark, folder), reports.ANNUAL_REPORTS, dest)


def interval_summary_reports(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Write the hourly report set; returns all reports as one long table."""
    dest = dest or store.shared_folder(spark, "interval_reports")
    return reports.write_report_set(Study.open(spark, folder), reports.INTERVAL_REPORTS, dest)


def reconcile_with_baseline(spark: SparkSession, folder: str, baseline: str | None = None) -> DataFrame:
    """Compare this run's annual generation report with an earlier run's, stored
    as Parquet at `baseline`.  Without one, the last scenario (by name) is held
    against the first, as if it were a later run of it."""
    current = annual_generation(spark, folder)
    if baseline is not None:
        return validation.reconcile_tables(current, spark.read.parquet(baseline))
    current = store.stored(current, "report")
    names = current.agg(F.min("model").alias("first"), F.max("model").alias("last"))
    first, last = (current.join(names, F.col("model") == F.col(n), "left_semi").withColumn("model", F.lit("scenario")) for n in ("first", "last"))
    return validation.reconcile_tables(last, first)


def profile_drift(spark: SparkSession, folder: str, other_folder: str | None = None) -> DataFrame:
    """Compare types, null ratios, distinct values and distributions of this study's clean annual and
    hourly facts with another study's.  Without another one, the first scenario
    (by name) is what the rest of the study is compared with."""
    study, out = Study.open(spark, folder), None
    other = Study.open(spark, other_folder) if other_folder else study
    for name, columns in (("annual_results", _facts.ANNUAL_COLUMNS), ("interval_results", _facts.INTERVAL_COLUMNS)):
        columns = [c for c in columns if c != "model"]
        actual, against = (s.profile(name, columns, validation.column_profile) for s in (study, other))
        if not other_folder:
            first = actual.agg(F.min("scenario").alias("first"))
            is_first = F.col("scenario") == F.col("first")
            actual, against = actual.join(first, is_first, "left_anti"), actual.join(first, is_first, "left_semi")
        part = validation.compare_profiles(actual, against).withColumn("facts", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out
