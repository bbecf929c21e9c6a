"""Expansion build decisions from scenario archives.

Each scenario's result archive, named `Model <scenario> Solution.zip`, holds
`* Units.csv` members with the units that the expansion model builds.  The
archives are read through Spark's binary file source, so they can lie in any
store and are unpacked in parallel, one archive per task at a time.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.settings import BUILD_MARGIN

MEMBER_SCHEMA = "model string, member string, name string, year int, value double"
MEMBER_ROWS = 50_000  # rows handed to Spark at once


def archive_scenario(path: str) -> str:
    """The scenario an archive is named for: `Model <scenario> Solution.zip`, or the bare file name.

    Characters that file names can't hold are written as %XX there."""
    stem = re.sub(r"(?i)\.zip$", "", path.rsplit("/", 1)[-1])
    named = re.fullmatch(r"(?s).*?Model (.*?) Solution.*", stem)
    return unquote(named[1] if named else stem)


def _member_rows(content: bytes, suffix: str) -> Iterator[tuple[str, str, int, float]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.namelist():
            if member.endswith(suffix):
                with archive.open(member) as raw, io.TextIOWrapper(raw, "utf-8-sig", newline="") as text:
                    for row in csv.DictReader(text):
                        yield member, row["Name"], int(row["Year"]), float(row["Value"])


def read_archive_members(spark: SparkSession, folder: str, suffix: str = " Units.csv") -> DataFrame:
    """Rows of every archive member whose name ends in `suffix`, with the archive's scenario and the
    member's name.  Members hold columns Name, Year and Value; texts come through as they are."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                scenario, rows = archive_scenario(path), []
                for row in _member_rows(content, suffix):
                    rows.append((scenario, *row))
                    if len(rows) == MEMBER_ROWS:
                        yield pd.DataFrame(rows, columns=["model", "member", "name", "year", "value"])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["model", "member", "name", "year", "value"])

    return files.select("path", "content").mapInPandas(unpack, MEMBER_SCHEMA)


def scale_build_units(units: DataFrame, factor: float = BUILD_MARGIN) -> DataFrame:
    """value × factor rounded to a whole number, halves to even.

    The product is taken in decimal arithmetic so that an exact half (10 units
    × 1.05 = 10.5) rounds to even instead of drifting with binary error."""
    scaled = F.col("value").cast("decimal(28,8)") * F.lit(factor).cast("decimal(10,6)")
    return units.select(
        "model", "member", "name", F.col("year").cast("int").alias("year"),
        F.bround(scaled, 0).cast("double").alias("value"),
    )


def write_build_units(units: DataFrame, dest: str) -> DataFrame:
    """Write build decisions, one folder per scenario; returns the written table."""
    units.write.mode("errorifexists").partitionBy("model").parquet(dest)
    schema = "member string, name string, year int, value double, model string"
    written = units.sparkSession.read.schema(schema).parquet(dest)
    return written.select(F.coalesce("model", F.lit("")).alias("model"), "member", "name", "year", "value")
