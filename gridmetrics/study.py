"""A study: the raw tables of one set of scenario runs and the cleaned fact
tables derived from them.

`Study.open(spark, folder)` reads `<folder>/<table>.parquet`.  What reports
start from (clean facts, hourly sums per region, entity index, scenarios,
periods, series present) is made by the first report that needs it and kept in
the session's shared folder; every later report on the same export reads that.
`Study.from_frames(spark, ...)` wraps DataFrames built elsewhere (tests,
streams); its facts are cleaned anew each time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce, wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.settings import FLEET
from gridmetrics.sources import facts as _facts
from gridmetrics.sources.entities import check_entity_index, prepare_entities
from gridmetrics.sources.prepared import PreparedTables, scenario_versions
from gridmetrics.sources.store import read_facts, stored
from gridmetrics.sources.tables import FACT_TABLES, read_table

STUDY_TABLES = (*FACT_TABLES, "entities", "scenario_aliases")

# Hourly facts are kept in buckets by these keys, so that sums per period need no shuffle.
HOURLY_KEYS = ("model", "timestamp")
# The most rows of a fact table that a single task cleans.
ROWS_PER_TASK = 500_000
# The most periods of one series that a single task sorts: 57 years by the hour.
PERIODS_PER_TASK = 500_000


class Study:
    def __init__(
        self, spark: SparkSession, loader, validate: bool = True, also_loaded: DataFrame | None = None,
        prepared: PreparedTables | None = None,
    ):
        self.spark = spark
        self._loader = loader
        self._validate = validate
        self._also_loaded = also_loaded
        self._prepared = prepared

    @classmethod
    def open(cls, spark: SparkSession, folder: str, validate: bool = True, also_loaded: DataFrame | None = None) -> "Study":
        """`also_loaded` (raw_model) lists scenarios stored earlier, whose display labels are taken."""
        prepared = PreparedTables(spark, folder, STUDY_TABLES) if validate and also_loaded is None else None
        return cls(spark, lambda name: read_table(spark, folder, name), validate, also_loaded, prepared)

    @classmethod
    def from_frames(
        cls, spark: SparkSession, validate: bool = True, also_loaded: DataFrame | None = None, **frames: DataFrame
    ) -> "Study":
        def load(name: str) -> DataFrame:
            if name not in frames:
                raise KeyError(f"table {name!r} was not given")
            return frames[name]

        return cls(spark, load, validate, also_loaded)

    def table(self, name: str) -> DataFrame:
        return self._loader(name)

    def optional_table(self, name: str) -> DataFrame | None:
        """A table, or None when the study has none of that name; any other failure to read is an error."""
        try:
            return self.table(name)
        except KeyError:
            return None
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _kept(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A small table that many reports share, computed once."""
        return self._prepared.table(name, make) if self._prepared else stored(make(), name)

    def _kept_facts(
        self, name: str, source: str, make: Callable[[list[str] | None], DataFrame], keys: Sequence[str],
        buckets: Callable[[], int | None] = lambda: None,
    ) -> DataFrame:
        """Facts with a column `scenario`, derived from the table `source`.

        make(scenarios) gives those of some scenarios (raw names), make(None) all.
        They are kept if the study was opened from a folder, and lazy otherwise."""
        if self._prepared is None:
            return make(None)
        return self._prepared.facts(name, keys, lambda: self._versions(source), make, buckets)

    def _versions(self, source: str) -> dict[str, str]:
        """A version of each scenario of a fact table; its rows are read once for an export."""
        if source not in self._known_versions:
            kept = self._prepared.versions(source) if self._prepared else None
            self._known_versions[source] = kept or scenario_versions(self.table(source), self.scenarios(source), self.table("entities"))
        return self._known_versions[source]

    @cached_property
    def _known_versions(self) -> dict[str, dict[str, str]]:
        return {}

    def tasks(self, source: str) -> int | None:
        """How many tasks should share a fact table's rows; None if there are few rows for the session's cores.

        Without a number Spark merges partitions by their compressed size, which says little about hourly rows."""
        if source not in self._known_tasks:
            tasks = -(-self.table(source).count() // ROWS_PER_TASK)
            self._known_tasks[source] = tasks if tasks > self.spark.sparkContext.defaultParallelism else None
        return self._known_tasks[source]

    @cached_property
    def _known_tasks(self) -> dict[str, int | None]:
        return {}

    # --- dimensions -----------------------------------------------------
    @cached_property
    def entities(self) -> DataFrame:
        def checked() -> DataFrame:
            e = stored(prepare_entities(self.table("entities")), "entities")
            if self._validate:
                check_entity_index(e)
            return e

        return self._prepared.table("entities", checked) if self._prepared else checked()

    @cached_property
    def aliases(self) -> DataFrame | None:
        return self.optional_table("scenario_aliases")

    @cached_property
    def _all_scenarios(self) -> DataFrame:
        def label() -> DataFrame:
            tables = {name: t for name in FACT_TABLES if (t := self.optional_table(name)) is not None}
            phases = reduce(DataFrame.unionByName, [
                t.select("model", "phase").distinct().withColumn("source", F.lit(name)) for name, t in tables.items()])
            phases = stored(phases, "phases")  # labels need them twice, the facts are read once
            return _facts.scenario_table({name: phases.where(F.col("source") == name) for name in tables}, self.aliases, self._also_loaded)

        return self._kept("scenarios", label)

    def scenarios(self, fact_table: str) -> DataFrame:
        """One row per scenario of a fact table: raw name, phase kept, display label."""
        return self._all_scenarios.where(F.col("source") == fact_table).drop("source")

    def with_scenarios(self, scenarios: DataFrame) -> "Study":
        """The same study with labels and phases already decided, for facts that are part of a larger table."""
        out = Study(self.spark, self._loader, self._validate, self._also_loaded)
        out.__dict__["_all_scenarios"] = scenarios
        return out

    def scenarios_elsewhere(self, fact_table: str) -> DataFrame:
        """(raw_model) of every other fact table: their display labels are taken."""
        return self._all_scenarios.where(F.col("source") != fact_table).select("raw_model").distinct()

    # --- clean facts ------------------------------------------------------
    def clean_hourly(self, fact_table: str, indexed: bool = True) -> DataFrame:
        """Clean hourly facts of one table, with all entity attributes, straight from the export; or,
        with indexed=False, those of entities missing from the index (e.g. foreign regions)."""
        return _facts.enriched_interval(
            self.table(fact_table), self.entities, self.scenarios(fact_table), indexed, tasks=self.tasks(fact_table))

    def _facts_of(self, source: str, clean: Callable[..., DataFrame], *args, keys: Sequence[str] = (), name: str | None = None) -> DataFrame:
        def tasks() -> int | None:
            return self.tasks(source) if keys else None

        def make(chosen: list[str] | None) -> DataFrame:
            scenarios = self.scenarios(source)
            if chosen is not None:
                scenarios = scenarios.where(F.col("raw_model").isin(chosen))
            return clean(self.table(source), self.entities, scenarios, *args, **({"tasks": tasks()} if keys else {}))

        return self._kept_facts(name or source, source, make, keys, tasks)

    @cached_property
    def interval(self) -> DataFrame:
        """Clean hourly facts with all entity attributes."""
        return self._facts_of("interval_results", _facts.enriched_interval, keys=HOURLY_KEYS)

    @cached_property
    def unindexed(self) -> DataFrame:
        """Clean hourly facts of entities missing from the index (e.g. foreign regions), without attributes."""
        return self._facts_of("interval_results", _facts.enriched_interval, False, keys=HOURLY_KEYS, name="unindexed_results")

    @cached_property
    def lines(self) -> DataFrame:
        """Clean hourly facts of transmission lines with all entity attributes."""
        return self._facts_of("interval_line_results", _facts.enriched_interval, keys=HOURLY_KEYS)

    @cached_property
    def annual(self) -> DataFrame:
        """Clean annual facts with all entity attributes: one row per scenario, entity and property."""
        return self._facts_of("annual_results", _facts.enriched_annual)

    @cached_property
    def interval_relations(self) -> DataFrame:
        return self._facts_of("interval_relations", _facts.enriched_relations, "interval", keys=HOURLY_KEYS)

    @cached_property
    def annual_relations(self) -> DataFrame:
        """Clean annual parent-child facts (emissions)."""
        return self._facts_of("annual_relations", _facts.enriched_relations, "year")

    def fact_tables(self) -> dict[str, DataFrame]:
        """The clean facts of every fact table that the study has."""
        facts = dict(zip(FACT_TABLES, ("interval", "interval_relations", "lines", "annual", "annual_relations")))
        return {name: getattr(self, a) for name, a in facts.items() if self.optional_table(name) is not None}

    def unmatched(self, source: str) -> DataFrame:
        """(model, object, name or child) of a fact table's entities that the index lacks, for review."""
        find = _facts.unmatched_children if source.endswith("relations") else _facts.unmatched_entities
        return self._kept(f"{source}-unmatched", lambda: find(self.table(source), self.entities, self.scenarios(source)))

    def profile(self, source: str, columns: Sequence[str], summarise: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        """A summary of some columns of a table's clean facts, by scenario, kept so that studies are
        compared without reading their facts again."""
        facts = self.fact_tables()[source].select("scenario", *columns)
        return self._kept(f"{source}-profile", lambda: summarise(facts, "scenario"))

    def hourly_sums(self, name: str, make: Callable[["Study"], DataFrame]) -> DataFrame:
        """A table of sums per scenario and period (columns model and timestamp), kept like the facts:
        a newer export recomputes only the scenarios that it changed."""
        if name not in self._sums:
            labels = self.presence.select("scenario", "model").distinct()  # as the facts have them, wherever they come from

            def tasks() -> int | None:
                return self.tasks("interval_results") if self._prepared else None

            def of(chosen: list[str] | None) -> DataFrame:
                part = self
                if chosen is not None:
                    part = self._restricted([r.model for r in labels.where(F.col("scenario").isin(chosen)).collect()])
                # One row per scenario: shuffled by it, a scenario's hours would all meet in one task.
                return _facts.by_period(make(part).join(F.broadcast(labels), "model"), tasks())

            self._sums[name] = self._kept_facts(name, "interval_results", of, HOURLY_KEYS, tasks)
        return self._sums[name]

    @cached_property
    def _sums(self) -> dict[str, DataFrame]:
        return {}

    def _restricted(self, models: list[str]) -> "Study":
        """The same study with the hourly facts of some scenarios only."""
        out = Study(self.spark, self._loader, self._validate, self._also_loaded)
        for name in ("interval", "grid", "presence"):
            out.__dict__[name] = getattr(self, name).where(F.col("model").isin(models))
        return out

    # --- shared derived domains --------------------------------------------
    @cached_property
    def grid(self) -> DataFrame:
        """(model, timestamp): every period of each scenario's clean hourly facts."""
        if self._prepared:
            return self._kept("periods", lambda: self.interval.select("model", "timestamp").distinct())
        return stored(_facts.interval_grid(
            self.table("interval_results"), self.entities, self.scenarios("interval_results")), "periods")

    @cached_property
    def ranges(self) -> int:
        """How many tasks should share the sorting of one hourly series."""
        longest = self.grid.groupBy("model").count().agg(F.max("count")).first()[0] or 0
        return 1 + longest // PERIODS_PER_TASK

    @cached_property
    def presence(self) -> DataFrame:
        """(model, object, name, property) of every clean hourly series, with
        entity attributes: the source of key domains (regions, technologies
        present in a scenario) without touching the hourly values."""
        if self._prepared:
            return self._kept("series", lambda: _series(self.interval, self.entities))
        return stored(_facts.interval_presence(
            self.table("interval_results"), self.entities, self.scenarios("interval_results")), "series")

    def using_fact_table(self, path: str) -> "Study":
        """The same study reading its clean hourly facts from a table written
        by the hourly ingest job (Parquet partitioned by scenario), so reports
        skip the cleaning shuffle entirely.  Entity attributes are joined on
        reading; the period grid and key domains come from the stored facts."""
        return self.using_facts(read_facts(self.spark, path))

    def using_facts(self, table: DataFrame) -> "Study":
        """The same as using_fact_table, for a table already read."""
        out = Study(self.spark, self._loader, self._validate, self._also_loaded)
        out.__dict__["entities"] = self.entities
        facts = _facts.with_attributes(table, self.entities)
        out.__dict__["interval"] = facts
        out.__dict__["grid"] = stored(facts.select("model", "timestamp").distinct(), "periods")
        out.__dict__["presence"] = stored(_series(facts, self.entities), "series")
        return out

    def present(self, *objects: str, properties: tuple[str, ...] | None = None) -> DataFrame:
        """Rows of `presence` for some objects (and properties)."""
        return _chosen(self.presence, objects, properties)

    def of(self, *objects: str, properties: tuple[str, ...] | None = None, annual: bool = False) -> DataFrame:
        """Clean facts of some objects (and properties), as a filter Catalyst
        pushes into the Parquet scan."""
        return _chosen(self.annual if annual else self.interval, objects, properties)

    def summed(self, *objects: str, properties: tuple[str, ...] | None = None) -> DataFrame:
        """The same hourly facts of generators and batteries, added up over plants of one region,
        technology and sub-technology: far fewer rows for reports that only add plants up."""
        return _chosen(self.hourly_sums("plant_sums", _sum_plants), objects, properties)


def _chosen(df: DataFrame, objects: Sequence[str], properties: Sequence[str] | None) -> DataFrame:
    df = df.where(F.col("object").isin(*objects))
    return df if properties is None else df.where(F.col("property").isin(*properties))


def _series(facts: DataFrame, entities: DataFrame) -> DataFrame:
    """Every series of hourly facts with its entity's attributes, which are joined to the few series, not compared per fact."""
    found = _facts.attach(facts.select("scenario", "model", "object", "name", "property").distinct(), entities)
    return found.select(*[c for c in facts.columns if c not in ("timestamp", "value")]).distinct()


def _sum_plants(study: Study) -> DataFrame:
    keys = ("model", "object", "property", "region", "category", "capacity_category", "timestamp")
    return study.of(*FLEET).groupBy(*keys).agg(F.sum("value").alias("value"))


def report(metric: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a report of a study also run as a job: report(study) or report(spark, folder)."""
    @wraps(metric)
    def run(source: Study | SparkSession, *args, **options) -> DataFrame:
        if not isinstance(source, Study):
            source, args = Study.open(source, args[0]), args[1:]
        return metric(source, *args, **options)

    return run
