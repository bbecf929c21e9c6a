"""Newer exports, shared labels, exports that match nothing and stopped streams.

Exports are small parts of a study, changed for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridmetrics import jobs
from gridmetrics.sources import facts as _facts
from gridmetrics.sources import store
from gridmetrics.study import Study

TABLES = ("interval_results", "annual_results", "entities", "scenario_aliases")


def export(spark, small_study: str, scenarios: int | None = None, **changes) -> str:
    """A folder with the first scenarios of a study; changes maps a table to a function of its rows."""
    folder = tempfile.mkdtemp(prefix="export-")
    write(spark, small_study, folder, scenarios, **changes)
    return folder


def write(spark, small_study: str, folder: str, scenarios: int | None = None, **changes) -> None:
    for name in TABLES:
        df = spark.read.parquet(f"{small_study}/{name}.parquet")
        if scenarios is not None and "model" in df.columns:
            names = sorted(r.model for r in df.select("model").distinct().collect())[:scenarios]
            df = df.where(F.col("model").isin(names))
        changes.get(name, lambda x: x)(df).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.select(*_facts.INTERVAL_COLUMNS).collect()), key=repr)


def test_a_newer_export_is_seen_in_the_same_session(spark, small_study):
    folder = export(spark, small_study, 1)
    before = {r.region: r.load_gwh for r in jobs.annual_load(spark, folder).collect()}
    assert jobs.load_series(spark, folder).select("model").distinct().count() == 1
    doubled = lambda df: df.withColumn("value", 2 * F.col("value"))
    write(spark, small_study, folder, None, annual_results=doubled)
    assert jobs.load_series(spark, folder).select("model").distinct().count() > 1
    first = min(r.model for r in spark.read.parquet(f"{folder}/annual_results.parquet").select("model").distinct().collect())
    study = Study.open(spark, folder)
    label = study.scenarios("annual_results").where(F.col("raw_model") == first).first().model
    after = {r.region: r.load_gwh for r in jobs.annual_load(study).where(F.col("model") == label).collect()}
    assert after == {region: pytest.approx(2 * load) for region, load in before.items()}


def test_a_label_shared_with_an_annual_only_scenario_names_nobody(spark):
    facts = lambda *names: spark.createDataFrame([(n, "ST") for n in names], "model string, phase string")
    aliases = spark.createDataFrame([("a", "Plan "), ("b", "Plan"), ("c", "Other"), ("d", "Old")], "raw_name string, label string")
    table = _facts.scenario_table({"interval_results": facts("a", "c"), "annual_results": facts("a", "b", "c", "d")}, aliases)
    names = {(r.source, r.raw_model): r.model for r in table.collect()}
    assert names == {("interval_results", "a"): "a", ("interval_results", "c"): "Other", ("annual_results", "a"): "a",
                     ("annual_results", "b"): "b", ("annual_results", "c"): "Other", ("annual_results", "d"): "Old"}
    stored = spark.createDataFrame([("b",)], "raw_model string")
    alone = _facts.scenario_table({"interval_results": facts("a")}, aliases, also_loaded=stored)
    assert alone.first().model == "a"


def test_an_export_that_matches_nothing_fails_and_changes_nothing(spark, small_study):
    dest = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "facts")
    foreign = export(spark, small_study, 1, interval_results=lambda df: df.withColumn("name", F.lit("nowhere")))
    with pytest.raises(ValueError, match="no hourly row"):
        jobs.ingest_interval_results(spark, foreign, dest)
    kept = rows(jobs.ingest_interval_results(spark, export(spark, small_study, 1), dest))
    with pytest.raises(ValueError, match="no hourly row"):
        jobs.ingest_interval_results(spark, foreign, dest)
    assert kept and rows(store.read_facts(spark, dest)) == kept


def test_a_scenario_left_without_clean_rows_loses_its_old_ones(spark, small_study):
    dest = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "facts")
    folder = export(spark, small_study, 2)
    jobs.ingest_interval_results(spark, folder, dest)
    first, second = sorted(r.scenario for r in store.read_facts(spark, dest).select("scenario").distinct().collect())
    write(spark, small_study, folder, 2, interval_results=lambda df: df.withColumn(
        "name", F.when(F.col("model") == first, F.lit("nowhere")).otherwise(F.col("name"))))
    jobs.ingest_interval_results(spark, folder, dest)
    assert [r.scenario for r in store.read_facts(spark, dest).select("scenario").distinct().collect()] == [second]


def test_a_stopped_stream_goes_on_with_new_files(spark, small_study):
    folder, state = export(spark, small_study, 2), tempfile.mkdtemp(prefix="stream-")
    source = f"{folder}/interval_results.parquet"
    everything = spark.read.parquet(source)
    late = F.pmod(F.xxhash64("timestamp", "name"), F.lit(3)) == 0
    early, rest = store.stored(everything.where(~late), "early"), store.stored(everything.where(late), "late")
    early.write.mode("overwrite").parquet(source)
    first = jobs.stream_interval_results(spark, folder, state).count()
    rest.union(early.limit(50)).write.mode("append").parquet(source)  # late rows, and some repeated
    resumed = jobs.stream_interval_results(spark, folder, state)
    assert rows(resumed) == rows(Study.open(spark, folder).interval) and resumed.count() > first


def test_a_stream_names_scenarios_like_the_batch(spark, small_study):
    """An annual-only scenario, made up here, has the label of an hourly one: neither may bear it."""
    folder = export(spark, small_study, 1)
    first = spark.read.parquet(f"{folder}/interval_results.parquet").first().model
    write(spark, small_study, folder, 1,
          annual_results=lambda df: df.unionByName(df.withColumn("model", F.lit("annual only"))),
          scenario_aliases=lambda df: spark.createDataFrame([(first, "Plan"), ("annual only", "Plan")], df.schema))
    assert {r.model for r in jobs.stream_interval_results(spark, folder).select("model").distinct().collect()} == {first}
    assert {r.model for r in jobs.ingest_interval_results(spark, folder).select("model").distinct().collect()} == {first}


def test_a_later_month_leaves_earlier_ones_alone_unless_the_phase_changes(spark):
    """Made-up exports of one region: expansion results first, then dispatch results of a later month."""
    folder, state = tempfile.mkdtemp(prefix="export-"), tempfile.mkdtemp(prefix="stream-")
    schema = "model string, phase string, object string, name string, property string, band int, timestamp timestamp_ntz, value double"
    spark.createDataFrame([("Region", "R", "R")], "object_type string, name string, region string").write.parquet(f"{folder}/entities.parquet")

    def arrive(phase: str, month: int, value: float) -> list[tuple]:
        hours = [("S", phase, "regions", "R", "Load", 1, dt.datetime(2040, month, 1, h), value) for h in range(3)]
        spark.createDataFrame(hours, schema).coalesce(1).write.mode("append").parquet(f"{folder}/interval_results.parquet")
        found = jobs.stream_interval_results(spark, folder, state)
        batch = spark.read.parquet(f"{folder}/interval_results.parquet")
        assert rows(found) == rows(Study.from_frames(spark, interval_results=batch, entities=spark.read.parquet(f"{folder}/entities.parquet")).interval)
        return sorted({(r.timestamp.month, r.value) for r in found.collect()})

    files = lambda month: set(glob.glob(f"{state}/facts/scenario=S/month=2040-{month:02d}/*.parquet"))
    assert arrive("LT", 1, 1.0) == [(1, 1.0)]
    january = files(1)
    assert arrive("LT", 3, 2.0) == [(1, 1.0), (3, 2.0)] and files(1) == january
    assert arrive("ST", 5, 3.0) == [(5, 3.0)]  # dispatch results replace the expansion model's
