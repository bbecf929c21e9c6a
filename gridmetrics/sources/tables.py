"""Table access by name.

A study folder holds one Parquet dataset per table (`<folder>/<name>.parquet`).
The reader is lazy: nothing is scanned until an action runs, and Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACT_TABLES = ("interval_results", "interval_relations", "interval_line_results", "annual_results", "annual_relations")
SIDE_TABLES = (
    "entities",
    "scenario_aliases",
    "build_units",
    "co2_targets",
    "plant_register",
    "historical_generation",
    "input_demand",
    "service_groups",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
