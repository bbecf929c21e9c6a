"""Every report that has reference SQL must return the same rows as it.

The SQL (gridmetrics/sql) states each report independently, over the raw
tables, in DuckDB; the jobs run on Spark.  Both read the same study."""

from __future__ import annotations

import pytest

from gridmetrics import jobs
from gridmetrics import sql as reference
from tests.compare import differences, duck, key_columns


@pytest.mark.parametrize("name", reference.available())
def test_report_matches_reference_sql(spark, medium_study, name):
    expected = duck(medium_study).execute(reference.statement(name)).df()
    df = getattr(jobs, name)(spark, medium_study)
    assert not differences(df.toPandas(), expected, keys=key_columns(df))
