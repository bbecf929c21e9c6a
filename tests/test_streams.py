"""A stream takes in what has arrived at once and prepares nothing that it doesn't return."""

from __future__ import annotations

import os

from gridmetrics import jobs
from gridmetrics.plans import demand
from gridmetrics.settings import OVERALL
from gridmetrics.sources.prepared import PreparedTables
from gridmetrics.study import STUDY_TABLES, Study
from tests.test_exports import export


def test_many_files_make_one_batch(spark, small_study, tmp_path):
    folder = export(spark, small_study, 101, interval_results=lambda df: df.where("object = 'regions'"))
    facts = jobs.stream_interval_results(spark, folder, str(tmp_path))
    assert len([f for f in os.listdir(tmp_path / "checkpoint/commits") if f.isdigit()]) == 1
    assert facts.count() == Study.open(spark, folder).interval.count()


def test_a_month_lies_in_one_file_however_many_files_arrived(spark, small_study, tmp_path):
    folder = export(spark, small_study, 2, interval_results=lambda df: df.repartition(24))
    jobs.stream_system_load(spark, folder, str(tmp_path))
    for table in ("landing", "facts", "load"):
        months = [str(file.parent) for file in (tmp_path / table).glob("scenario=*/month=*/*.parquet")]
        assert months and len(months) == len(set(months))


def test_a_stream_prepares_no_study(spark, small_study, tmp_path):
    folder = export(spark, small_study, 1)
    load = jobs.stream_system_load(spark, folder, str(tmp_path))
    assert PreparedTables(spark, folder, STUDY_TABLES).find("interval_results") is None
    wanted = demand.customer_load_series(Study.open(spark, folder)).where(f"region = '{OVERALL}'").select(*load.columns)
    rows = lambda df: {(r.model, r.timestamp): round(r.customer_load_mw, 6) for r in df.collect()}
    assert rows(load) == rows(wanted)
