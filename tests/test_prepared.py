"""Studies are prepared once: later reports read what was kept, and a changed export renews
only what it changed.  Exports are small parts of a study, changed for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridmetrics import jobs
from gridmetrics.plans.base import area_measures
from gridmetrics.sources.facts import by_period
from gridmetrics.sources.prepared import PreparedTables, row_digest
from gridmetrics.study import Study
from tests.test_exports import export, write


def test_a_second_report_reads_no_raw_table(spark, small_study):
    folder = export(spark, small_study, 2)
    jobs.net_load(spark, folder)
    for later in (jobs.load_series, jobs.generation_series, jobs.net_load_ramps):
        assert not [f for f in later(spark, folder).inputFiles() if folder in f]


def test_hourly_sums_are_read_without_a_shuffle(spark, small_study):
    study = Study.open(spark, small_study)
    facts = study.interval.where("object = 'regions'").groupBy("model", "region", "timestamp").agg(F.sum("value"))
    totals = area_measures(study, ["load"]).groupBy("model", "timestamp").agg(F.sum("load"))
    for sums in (facts, totals):
        assert "Exchange" not in sums._jdf.queryExecution().toString()


def test_large_tables_are_shared_by_more_tasks(spark, small_study, monkeypatch):
    rows = lambda study: sorted(map(str, study.interval.select("model", "object", "name", "property", "timestamp", "value", "region").collect()))
    wanted = rows(Study.open(spark, export(spark, small_study, 1)))
    monkeypatch.setattr("gridmetrics.study.ROWS_PER_TASK", 1_000)
    study = Study.open(spark, export(spark, small_study, 1))
    tasks = -(-study.table("interval_results").count() // 1_000)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f"{tasks} out of {tasks}" in study.interval.groupBy("model", "timestamp").count()._jdf.queryExecution().toString()
    assert rows(study) == wanted


def test_sums_made_later_do_not_read_the_export_again(spark, small_study, monkeypatch):
    folder = export(spark, small_study, 2)
    wanted = Study.open(spark, folder).interval.where("object = 'regions' and property = 'Load'").agg(F.sum("value")).first()[0]
    monkeypatch.delattr("gridmetrics.study.scenario_versions")
    assert area_measures(Study.open(spark, folder), ["load"]).agg(F.sum("load")).first()[0] == pytest.approx(wanted)


def test_many_rows_are_not_merged_into_few_tasks(spark, small_study, monkeypatch):
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    raw = Study.open(spark, small_study).table("interval_results")
    monkeypatch.setattr("gridmetrics.study.ROWS_PER_TASK", raw.count() // (4 * cores))
    spark.conf.set("spark.sql.shuffle.partitions", "1000")  # more than the rows need
    try:
        dealt = by_period(raw, Study.open(spark, small_study).tasks("interval_results"))
        assert dealt.select(F.spark_partition_id().alias("task")).groupBy("task").count().count() > 2 * cores
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_kept_facts_have_one_file_a_bucket_for_all_scenarios(spark, small_study):
    study = Study.open(spark, export(spark, small_study, 2))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert study.interval.select("scenario").distinct().count() == 2
    for table in (study.interval, area_measures(study)):
        assert len(table.inputFiles()) <= buckets


def test_series_are_found_by_their_names_alone(spark, small_study):
    from gridmetrics.study import _series

    study = Study.open(spark, export(spark, small_study, 2))
    found = _series(study.interval, study.entities)
    scans = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in line and "scenario" in line]
    assert scans and not any("capacity_category" in line for line in scans)
    wanted = study.interval.drop("timestamp", "value").distinct()
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.collect()))


def test_exports_are_cleaned_in_small_portions(spark, small_study, monkeypatch):
    from gridmetrics.sources import prepared

    setting, seen, write_buckets = "spark.sql.files.maxPartitionBytes", [], prepared.write_buckets
    monkeypatch.setattr(prepared, "write_buckets", lambda *args, **options: seen.append(spark.conf.get(setting)) or write_buckets(*args, **options))
    before = spark.conf.get(setting)
    Study.open(spark, export(spark, small_study, 1)).interval
    assert seen == ["8m"]
    assert spark.conf.get(setting) == before


def test_some_scenarios_are_chosen_without_a_shuffle_by_scenario(spark, small_study):
    study = Study.open(spark, small_study)
    model = study.grid.first().model
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        part = study._restricted([model]).interval
        assert "Exchange" not in part._jdf.queryExecution().toString()
        assert [r.model for r in part.select("model").distinct().collect()] == [model]
    finally:
        spark.conf.set(setting, before)


def test_a_scenarios_rows_are_read_once_for_its_version(spark, small_study, monkeypatch):
    from gridmetrics import study as module

    asked, versions = [], module.scenario_versions
    monkeypatch.setattr(module, "scenario_versions", lambda *tables: asked.append(1) or versions(*tables))
    study = Study.open(spark, export(spark, small_study, 1))
    area_measures(study, ["load"])
    study.summed("generators")
    assert len(asked) == 1


def test_only_changed_scenarios_are_made_again(spark, small_study):
    folder = export(spark, small_study, 3)
    names = sorted(r.model for r in spark.read.parquet(f"{folder}/interval_results.parquet").select("model").distinct().collect())
    made = []

    def facts(versions: dict[str, str]) -> list[tuple]:
        def make(scenarios: list[str]):
            made.append(scenarios)
            return spark.createDataFrame([(s, s, versions[s]) for s in scenarios], "scenario string, model string, version string")

        table = PreparedTables(spark, folder, ("interval_results",)).facts("test-facts", ("model",), lambda: versions, make)
        return sorted((r.scenario, r.version) for r in table.collect())

    first = dict.fromkeys(names, "1")
    assert facts(first) == sorted(first.items()) == facts(first)
    write(spark, small_study, folder, 3)
    second = first | {names[1]: "2"}
    assert facts(second) == sorted(second.items())
    write(spark, small_study, folder, 3)
    del second[names[0]]
    assert facts(second) == sorted(second.items())
    assert made == [names, [names[1]]]


def test_a_changed_scenario_changes_its_sums_alone(spark, small_study):
    folder = export(spark, small_study, 2)
    load = lambda: {(r.model, r.region, r.timestamp): r.load_mw for r in jobs.load_series(spark, folder).collect()}
    before = load()
    first = Study.open(spark, folder).scenarios("interval_results").orderBy("raw_model").first()
    write(spark, small_study, folder, 2, interval_results=lambda df: df.withColumn(
        "value", F.when(F.col("model") == first.raw_model, 2 * F.col("value")).otherwise(F.col("value"))))
    after = load()
    assert after == {k: pytest.approx(2 * v if k[0] == first.model else v) for k, v in before.items()}


def test_every_row_that_came_in_is_accounted_for(spark):
    """A made-up export in which each row has one known fate."""
    import datetime
    import tempfile

    folder = tempfile.mkdtemp(prefix="export-")
    at, leap = datetime.datetime(2040, 1, 1), datetime.datetime(2040, 2, 29)
    row = ("Plan A", "ST", "generators", "P1", "Generation", 1, at, 5.0)
    rows = [
        row, row, (*row[:5], 2, at, 1.0),                        # a repeat, and a second band of the same fact
        (*row[:6], at + datetime.timedelta(hours=1), float("nan")),
        ("Plan A", "LT", *row[2:]),                               # the other phase
        (*row[:6], leap, 5.0), (*row[:4], "Heat Rate", 1, at, 5.0),  # left out
        (*row[:3], "nowhere", *row[4:]),                          # not in the index
        ("Plan B", "LT", *row[2:]),
    ]
    schema = "model string, phase string, object string, name string, property string, band int, timestamp timestamp_ntz, value double"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/interval_results.parquet")
    spark.createDataFrame([("Generator ", "P1")], "object_type string, name string").write.parquet(f"{folder}/entities.parquet")
    spark.createDataFrame([("Plan A", "A ")], "raw_name string, label string").write.parquet(f"{folder}/scenario_aliases.parquet")
    wanted = [("interval_results", "Plan A", "A", 8, 1, 1, 2, 1, 3, 2, 1), ("interval_results", "Plan B", "Plan B", 1, 0, 0, 0, 0, 1, 1, 0)]
    for _ in range(2):
        assert sorted(map(tuple, jobs.prepare_study(spark, folder).collect())) == wanted
    assert [tuple(r) for r in Study.open(spark, folder).unmatched("interval_results").select("object", "name").collect()] == [("generators", "nowhere")]


def test_preparing_an_export_that_matches_nothing_fails(spark, small_study):
    folder = export(spark, small_study, 1, annual_results=lambda df: df.withColumn("name", F.lit("nowhere")))
    with pytest.raises(ValueError, match="annual_results"):
        jobs.prepare_study(spark, folder)


def test_a_digest_of_rows_adds_up_whole_numbers_and_sees_changed_copies(spark):
    of = lambda *rows: row_digest(spark.createDataFrame(rows, "model string, value double"), "model")
    assert {kind for name, kind in of(("a", 1.0)).dtypes if name != "model"} == {"bigint"}
    twice = of(("a", 1.0), ("a", 1.0), ("a", None)).collect()
    assert of(("a", None), ("a", 1.0), ("a", 1.0)).collect() == twice
    assert of(("a", 2.0), ("a", 2.0), ("a", None)).collect() != twice
