"""Stored fact tables: reruns replace scenarios, merges never mix exports,
and the streaming ingest ends with the batch table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from gridmetrics import jobs
from gridmetrics.sources import facts as _facts
from gridmetrics.sources import store
from gridmetrics.study import Study


def _rows(df):
    cols = list(_facts.INTERVAL_COLUMNS)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_rerun_replaces_instead_of_duplicating(spark, small_study):
    dest = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "facts")
    first = jobs.ingest_interval_results(spark, small_study, dest)
    n = first.count()
    again = jobs.ingest_interval_results(spark, small_study, dest)
    assert again.count() == n
    assert again.select("model", "object", "name", "property", "timestamp").distinct().count() == n


def test_refresh_replaces_scenarios_wholesale(spark, small_study):
    study = Study.open(spark, small_study)
    root = tempfile.mkdtemp(prefix="refresh-")
    interval_store, annual_store = os.path.join(root, "interval"), os.path.join(root, "annual")
    # An earlier store holding only one scenario, with a value changed.
    scenarios = sorted(r.model for r in study.interval.select("model").distinct().collect())
    kept = scenarios[0]
    old = study.interval.where(f"model = '{kept}'").withColumn("value", study.interval.value * 0 - 1)
    store.store_facts(old, interval_store, _facts.INTERVAL_COLUMNS)
    # A scenario the new export does not hold (made up for the test) must stay.
    gone = study.interval.where(f"model = '{kept}'").withColumn("model", F.lit("retired")).withColumn(
        "scenario", F.lit("retired"))
    store.store_facts(gone, interval_store, _facts.INTERVAL_COLUMNS)
    store.store_facts(study.annual, annual_store, _facts.ANNUAL_COLUMNS)
    expected = _rows(study.interval.unionByName(gone))
    merged = jobs.refresh_scenario_results(spark, small_study, interval_store, annual_store)
    assert _rows(merged) == expected
    # Merging the same export a second time changes nothing.
    again = jobs.refresh_scenario_results(spark, small_study, interval_store, annual_store)
    assert _rows(again) == expected


def test_stream_ends_with_the_batch_table(spark, small_study):
    streamed = jobs.stream_interval_results(spark, small_study)
    batch = Study.open(spark, small_study).interval
    assert _rows(streamed) == _rows(batch)


def test_reports_from_the_stored_fact_table(spark, small_study):
    from gridmetrics.plans import demand, netload

    dest = os.path.join(tempfile.mkdtemp(prefix="facts-"), "interval")
    jobs.ingest_interval_results(spark, small_study, dest)
    raw = Study.open(spark, small_study)
    stored = Study.open(spark, small_study).using_fact_table(dest)
    for report in (demand.load_series, netload.net_load_duration_curves):
        a = sorted(map(tuple, report(stored).collect()), key=repr)
        b = sorted(map(tuple, report(raw).collect()), key=repr)
        assert a == b


def test_scratch_tables_go_once_their_result_is_stored(spark):
    folders = lambda: {d for d in os.listdir(store.shared_root(spark).removeprefix("file:")) if d.startswith("scratch-")}
    before = store.stored(spark.range(3), "scratch-before")
    with store.scratch_tables(spark) as scratch:
        part = store.stored(spark.range(5), "scratch-part")
        result = store.stored(part.selectExpr("id * 2 id"), "scratch-result")
        assert len(folders()) == 3
        scratch.clear(keep=result)
        assert len(folders()) == 2
    assert result.count() == 5 and before.count() == 3
    try:
        with store.scratch_tables(spark):
            store.stored(spark.range(1), "scratch-failed")
            raise KeyError("made up for the test")
    except KeyError:
        pass
    assert len(folders()) == 2


def test_small_tasks_do_not_sort_rows_by_the_file_they_go_to(spark):
    folder = store.shared_folder(spark, "thirds")
    spark.sql(f"CREATE TABLE thirds (id BIGINT, third BIGINT) USING parquet PARTITIONED BY (third) LOCATION '{folder}'")
    try:
        insert = "INSERT INTO thirds SELECT id, id % 3 FROM range(9)"
        with store.small_tasks(spark):
            assert "Sort" not in spark.sql(f"EXPLAIN {insert}").first()[0]
            spark.sql(insert)
        assert spark.read.parquet(folder).where("third = id % 3").count() == 9
    finally:
        spark.sql("DROP TABLE thirds")
