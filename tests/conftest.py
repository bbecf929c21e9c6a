"""Shared fixtures: one local Spark session and the study folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment
variable TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gridmetrics-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("gridmetrics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_study() -> str:
    """The smallest generated study (sf0.001)."""
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def medium_study() -> str:
    """The sf0.01 study, used where the small one lacks cases."""
    return os.path.join(_data_dir(), "sf0.01")
