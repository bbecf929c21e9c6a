"""Cleaning of raw simulation exports into fact tables.

Raw exports hold every scenario's rows side by side, with exact repeats,
values split over offer bands, NaN for missing values, rows from both the
dispatch (ST) and the expansion (LT) phase, properties outside the allow-list
and entities missing from the index.  The functions here apply one rule set:

* a scenario keeps its ST rows, or its LT rows when it has no ST rows;
* exact repeats count once and NaN becomes NULL;
* hourly values of one entity, property and period are summed over bands;
* hourly generator properties outside the allow-list and 29 February go;
* facts join the entity index on object and name; unmatched rows leave;
* battery Installed Capacity (MWh) becomes MW by the storage duration;
* the scenario gets its display label unless that label is missing or
  collides with another loaded scenario's label.

Scale notes: the scenario table and the entity index are read from small files,
so the planner knows their size and broadcasts them while they stay small.  The hourly de-duplication and band
sum run after one hash repartition by scenario and period: both aggregations are
then partition-local and the fact table is shuffled once.  A very large plant
spreads over all tasks, and a period holds at most one row per entity, property and band.
Rows travel with a number in place of their entity, and callers name as many `tasks`
as the rows need, so the memory of a task doesn't grow with the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions import feb29, nan_to_null
from gridmetrics.settings import FALLBACK_PHASE, GENERATOR_INTERVAL_PROPERTIES, PREFERRED_PHASE
from gridmetrics.sources.entities import ATTRIBUTES
from gridmetrics.sources.store import stored

INTERVAL_COLUMNS = (
    "model", "object", "name", "property", "timestamp", "value",
    "category", "capacity_category", "island", "region", "subregion",
)
ANNUAL_COLUMNS = (
    "model", "object", "name", "property", "timestamp", "value", "unit",
    "category", "capacity_category", "island", "region", "subregion",
)
RELATION_COLUMNS = (
    "model", "timescale", "object", "parent", "child", "property", "timestamp", "value",
    "parent_type", "category", "capacity_category", "region", "subregion",
)

# Relation object -> object of its child entity.
RELATION_CHILD_OBJECT = {
    "reserves_generators": "generators",
    "reserves_batteries": "batteries",
    "emissions_generators": "generators",
    "emissions_fuels": "fuels",
}


def child_object() -> Column:
    """The object of a relation's child entity."""
    return F.create_map(*[F.lit(x) for kv in RELATION_CHILD_OBJECT.items() for x in kv])[F.col("object")]


def scenario_table(
    facts: dict[str, DataFrame], aliases: DataFrame | None, also_loaded: DataFrame | None = None
) -> DataFrame:
    """One row per fact table and scenario in it: raw name, phase kept and display label.

    Columns: source (the fact table), raw_model, phase, model (label),
    alias_label, label_shared.  The phase is chosen per fact table, the label
    once per scenario over all of them, so a scenario bears one name in every
    report and no two scenarios share one.  `also_loaded` (raw_model) lists
    scenarios stored earlier, whose labels are taken too.
    """
    s = None
    for name, raw in facts.items():
        part = raw.groupBy(F.col("model").alias("raw_model")).agg(
            F.max((F.col("phase") == PREFERRED_PHASE).cast("int")).alias("has_preferred")
        ).withColumn("source", F.lit(name))
        s = part if s is None else s.unionByName(part)
    phase = F.when(F.col("has_preferred") == 1, F.lit(PREFERRED_PHASE)).otherwise(F.lit(FALLBACK_PHASE))
    s = s.select("source", "raw_model", phase.alias("phase"))
    names = s.select("raw_model")
    if also_loaded is not None:
        names = names.union(also_loaded.select("raw_model"))
    names = names.distinct()
    if aliases is None:
        names = names.withColumn("alias_label", F.lit(None).cast("string"))
    else:
        a = aliases.select(F.col("raw_name").alias("raw_model"), F.trim("label").alias("alias_label"))
        names = names.join(a, "raw_model", "left")
    counts = names.where(F.col("alias_label").isNotNull()).groupBy("alias_label").count()
    names = names.join(counts, "alias_label", "left").select(
        "raw_model", "alias_label", (F.coalesce("count", F.lit(0)) > 1).alias("label_shared"))
    label = F.when(F.col("alias_label").isNull() | F.col("label_shared"), F.col("raw_model")).otherwise(
        F.col("alias_label")
    )
    return s.join(names, "raw_model").select("source", "raw_model", "phase", label.alias("model"), "alias_label", "label_shared")


def _keep_phase(raw: DataFrame, scenarios: DataFrame) -> DataFrame:
    keep = scenarios.select(F.col("raw_model").alias("model"), "phase")
    return raw.join(F.broadcast(keep), ["model", "phase"], "left_semi")


def _relabel(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Replace the raw scenario name by its label; keep the raw name as `scenario`."""
    lab = scenarios.select(F.col("raw_model").alias("model"), F.col("model").alias("_label"))
    return df.join(F.broadcast(lab), "model").withColumnRenamed("model", "scenario").withColumnRenamed("_label", "model")


def by_period(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deal rows out by scenario and period, over the session's number of shuffle partitions or `tasks`."""
    return df.repartition(*([tasks] if tasks else []), "model", "timestamp")


def _numbered_entities(entities: DataFrame) -> DataFrame:
    """The rows of the index that results refer to, with a number of each object and name.  They are
    stored, so that every reader sees the same numbers."""
    known = entities.where(F.col("object").isNotNull())
    numbers = known.select("object", "name").distinct().withColumn("entity", F.monotonically_increasing_id())
    return stored(known.join(numbers, ["object", "name"]), "numbered-entities")


def _entity_keys(entities: DataFrame) -> DataFrame:
    return entities.where(F.col("object").isNotNull()).select("object", "name").distinct()


def attach(df: DataFrame, entities: DataFrame, on: str = "name") -> DataFrame:
    """Facts with every attribute of their entity; unmatched ones leave."""
    attrs = entities.where(F.col("object").isNotNull()).select(
        "object", F.col("name").alias(on) if on != "name" else F.col("name"), *ATTRIBUTES
    )
    return df.join(attrs, ["object", on], "inner")


def _battery_power(df: DataFrame) -> DataFrame:
    """Battery Installed Capacity arrives in MWh; divide by storage hours."""
    is_batt_cap = (F.col("object") == "batteries") & (F.col("property") == "Installed Capacity")
    sd = F.col("storage_duration")
    mw = F.when(sd.isNull() | (sd == 0), F.lit(None).cast("double")).otherwise(F.col("value") / sd)
    return df.withColumn("value", F.when(is_batt_cap, mw).otherwise(F.col("value")))


def with_attributes(stored: DataFrame, entities: DataFrame) -> DataFrame:
    """Facts read back from a stored table, with every entity attribute: the
    table itself keeps only the few that its readers filter by."""
    return attach(stored.select("scenario", "model", "object", "name", "property", "timestamp", "value",
                                 *[c for c in ("unit",) if c in stored.columns]), entities)


def _row_rules(raw: DataFrame, scenarios: DataFrame, leap_day: bool) -> DataFrame:
    not_listed = (F.col("object") == "generators") & ~F.col("property").isin(*GENERATOR_INTERVAL_PROPERTIES)
    f = raw.where(~not_listed)
    return _keep_phase(f if leap_day else f.where(~feb29("timestamp")), scenarios)


def filtered_interval(
    raw: DataFrame, entities: DataFrame, scenarios: DataFrame, indexed: bool = True, leap_day: bool = False
) -> DataFrame:
    """Raw hourly rows that pass every row rule (allow-list, 29 February,
    phase, entity index), before de-duplication.  Only filters and joins with
    small tables.  A (scenario, entity, property, period) has a clean
    fact exactly when it has a row here."""
    f = _row_rules(raw, scenarios, leap_day)
    return f.join(_entity_keys(entities), ["object", "name"], "left_semi" if indexed else "left_anti")


def enriched_interval(
    raw: DataFrame, entities: DataFrame, scenarios: DataFrame, indexed: bool = True, leap_day: bool = False, as_exported: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Clean hourly facts with every entity attribute attached.

    `leap_day` keeps 29 February, `as_exported` the unit of battery capacities (MWh).

    With `indexed=False` it returns instead the cleaned facts of entities
    missing from the index (such as foreign regions), without attributes.
    """
    f, of = _row_rules(raw, scenarios, leap_day), ["object", "name"]
    if indexed:
        entities, of = _numbered_entities(entities), ["entity"]
        f = f.join(F.broadcast(entities.select("object", "name", *of).distinct()), ["object", "name"])
    else:
        f = f.join(_entity_keys(entities), of, "left_anti")
    key = ["scenario", "model", *of, "property", "timestamp"]
    f = _relabel(f, scenarios).select(*key, "band", nan_to_null("value").alias("value"))
    # One shuffle by period; both aggregations below stay partition-local, and so do later sums per period.
    f = by_period(f, tasks).dropDuplicates([*key, "band"]).groupBy(*key).agg(F.sum("value").alias("value"))
    if not indexed:
        return f
    f = f.join(F.broadcast(entities), "entity").select(
        "object", "name", "scenario", "model", "property", "timestamp", "value", *ATTRIBUTES)
    return f if as_exported else _battery_power(f)


def interval_grid(raw: DataFrame, entities: DataFrame, scenarios: DataFrame) -> DataFrame:
    """(model, timestamp): every period that has a clean hourly fact.

    Built from the filtered rows with a map-side partial aggregation, so only
    one small row per scenario and period leaves each task; the facts
    themselves are never shuffled for it."""
    f = filtered_interval(raw, entities, scenarios).select("model", "timestamp").distinct()
    return _relabel(f, scenarios).select("model", "timestamp")


def interval_presence(raw: DataFrame, entities: DataFrame, scenarios: DataFrame) -> DataFrame:
    """(model, object, name, property) of every clean hourly fact series, with
    the entity's attributes.  Its size is bounded by scenarios × entities ×
    properties, never by the number of periods."""
    f = filtered_interval(raw, entities, scenarios)
    f = f.select("model", "object", "name", "property").distinct()
    return attach(_relabel(f, scenarios), entities)


def enriched_annual(raw: DataFrame, entities: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Clean annual facts with every entity attribute attached."""
    f = _keep_phase(raw, scenarios)
    f = f.join(_entity_keys(entities), ["object", "name"], "left_semi")
    key = ["model", "object", "name", "property", "timestamp"]
    f = f.select(*key, nan_to_null("value").alias("value"), "unit")
    # Repeats are exact copies, so any one of them stands for the group.
    f = f.groupBy(*key).agg(F.max("value").alias("value"), F.max("unit").alias("unit"))
    f = _relabel(f, scenarios)
    f = attach(f, entities)
    return _battery_power(f)


def enriched_relations(
    raw: DataFrame, entities: DataFrame, scenarios: DataFrame, timescale: str, tasks: int | None = None
) -> DataFrame:
    """Clean parent-child facts with the child's attributes and the parent's type."""
    f = _keep_phase(raw, scenarios)
    if timescale == "interval":
        f = f.where(~feb29("timestamp"))
    f = _relabel(f.withColumn("child_object", child_object()), scenarios)
    key = ["scenario", "model", "object", "child_object", "parent", "child", "property", "timestamp"]
    f = f.select(*key, nan_to_null("value").alias("value"))
    f = by_period(f, tasks).groupBy(*key).agg(F.max("value").alias("value"))
    attrs = entities.where(F.col("object").isNotNull()).select(
        F.col("object").alias("child_object"), F.col("name").alias("child"), *ATTRIBUTES
    )
    f = f.join(F.broadcast(attrs), ["child_object", "child"], "inner")
    reserve_kind = entities.where(F.col("object") == "reserves").select(
        F.col("name").alias("parent"), F.col("kind").alias("_reserve_kind")
    )
    f = f.join(F.broadcast(reserve_kind), "parent", "left")
    prefix = F.substring_index("parent", "_", 1)
    is_reserve = F.col("object").startswith("reserves")
    f = f.withColumn(
        "parent_type", F.when(is_reserve, F.coalesce("_reserve_kind", prefix)).otherwise(prefix)
    ).drop("_reserve_kind")
    return f.withColumn("timescale", F.lit(timescale))


def unmatched_entities(raw: DataFrame, entities: DataFrame, scenarios: DataFrame) -> DataFrame:
    """(model, object, name) of facts whose entity is not in the index."""
    f = _keep_phase(raw, scenarios).select("model", "object", "name").distinct()
    f = f.join(_entity_keys(entities), ["object", "name"], "left_anti")
    return _relabel(f, scenarios)


def unmatched_children(raw: DataFrame, entities: DataFrame, scenarios: DataFrame) -> DataFrame:
    f = _keep_phase(raw, scenarios).select("model", "object", "child").distinct()
    f = f.withColumn("child_object", child_object())
    keys = entities.where(F.col("object").isNotNull()).select(
        F.col("object").alias("child_object"), F.col("name").alias("child")
    ).distinct()
    # Both sides are distinct key lists; the planner picks the join by their measured size.
    f = f.join(keys, ["child_object", "child"], "left_anti").drop("child_object")
    return _relabel(f, scenarios)
