"""Stored fact tables.

Fact tables are written as Parquet partitioned by the raw scenario name
(`scenario`), with dynamic partition overwrite: writing a scenario replaces
all of its stored rows and leaves every other scenario's files untouched.
That makes ingestion restartable (a rerun rewrites the same partitions) and
merges of newer exports scenario-wise, never row by row.

Scratch and staging folders live under the cluster's shared checkpoint
folder (`spark.checkpoint.dir`), never on a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "scenario"

# Hourly results compress to a few bytes a row, so a file split or shuffle partition of Spark's
# usual size unfolds to many millions of rows in one task.  A task writes to a few files at most: with
# all of them open it needn't sort its rows by file.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "8m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Within it, jobs read files and shuffles in portions that a task can sort in memory, however large the tables are."""
    before = {setting: spark.conf.get(setting) for setting in SMALL_TASKS}
    for setting, size in SMALL_TASKS.items():
        spark.conf.set(setting, size)
    try:
        yield
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


def shared_root(spark: SparkSession) -> str:
    """The library's folder under the session's shared checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is needed for stored tables")
        base = tempfile.mkdtemp(prefix="gridmetrics-")  # one machine: its own folder is shared
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/gridmetrics"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's shared checkpoint folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


_scratch: list[list[str]] = []  # folders written by stored() within each open scratch_tables()


class Scratch:
    """Tables stored since scratch_tables() began."""

    def __init__(self, spark: SparkSession, paths: list[str]):
        self._spark, self._paths = spark, paths

    def clear(self, keep: DataFrame | None = None) -> None:
        """Delete them, but for those that `keep` reads."""
        needed = keep.inputFiles() if keep is not None else []
        for path in list(self._paths):
            name = path.rsplit("/", 1)[-1]  # unique
            if not any(f"/{name}/" in file for file in needed):
                target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)
                self._paths.remove(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Scratch]:
    """Within it, tables that jobs store on the way can be deleted as soon as a result is written.
    If the work fails, all of them are."""
    _scratch.append([])
    scratch = Scratch(spark, _scratch[-1])
    try:
        yield scratch
    except BaseException:
        scratch.clear()
        raise
    finally:
        _scratch.pop()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df under the shared folder and read it back: it is computed once,
    survives lost executors, and the planner knows its size."""
    path = shared_folder(df.sparkSession, name)
    if _scratch:
        _scratch[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, name: str, *keys: str, partition: str | None = None) -> DataFrame:
    """The same as stored, bucketed by the keys: joins and sums on them read the
    files as they lie, without a shuffle."""
    path = shared_folder(df.sparkSession, name)
    buckets = write_buckets(df, path, keys, partition)
    return read_buckets(df.sparkSession, path, df.schema, keys, buckets, partition)


def write_buckets(df: DataFrame, path: str, keys: Sequence[str], partition: str | None = None, buckets: int | None = None) -> int:
    """Write df under path in that many buckets, or as many as the session has shuffle partitions; returns their number."""
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with _table_name(df.sparkSession) as table:
        out = df.write.bucketBy(buckets, *keys).option("path", path).option("compression", "zstd")
        (out.partitionBy(partition) if partition else out).saveAsTable(table)
    return buckets


def read_buckets(
    spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], buckets: int, partition: str | None = None
) -> DataFrame:
    """Read a table that write_buckets wrote."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({fields}) USING parquet " + (f"PARTITIONED BY (`{partition}`) " if partition else "")
            + f"CLUSTERED BY ({', '.join(f'`{k}`' for k in keys)}) INTO {buckets} BUCKETS LOCATION '{location}'")
        return spark.table(table).select(*schema.names)


@contextmanager
def _table_name(spark: SparkSession) -> Iterator[str]:
    """A name in the catalog, through which alone Spark writes and reads buckets.  It goes at
    once, the files stay.  Partitions are found in the files, not in the catalog."""
    table, setting = f"gridmetrics_{uuid.uuid4().hex}", "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield table
        spark.sql(f"DROP TABLE {table}")
    finally:
        spark.conf.set(setting, before)


def write_partitioned(df: DataFrame, path: str, *partitions: str) -> None:
    """Write `df` under `path` by scenario, or other columns, replacing only the partitions present in `df`.

    Each partition's rows are brought together first: otherwise every task would write a file into each."""
    partitions = partitions or (PARTITION,)
    with small_tasks(df.sparkSession):
        (
            df.hint("rebalance", *partitions)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partitions)
            .parquet(path)
        )


def read_stored(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Some columns of a stored fact table."""
    return read_facts(spark, path).select(*columns)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """A stored fact table with its `scenario` column."""
    return _rows(spark, path, [f for f in spark.read.parquet(path).schema if f.name != PARTITION])


def _rows(spark: SparkSession, path: str, fields: list[T.StructField]) -> DataFrame:
    schema = T.StructType([*fields, T.StructField(PARTITION, T.StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("model").isNotNull())


def store_facts(df: DataFrame, path: str, columns: tuple[str, ...], exported: DataFrame | None = None) -> None:
    """Write facts by scenario; each scenario in df replaces all its stored rows.

    `exported` (scenario) lists every scenario of the export.  One that is left
    without clean rows gets a row without a name in place of its old rows;
    readers skip such rows."""
    out = df.select(*columns, PARTITION)
    if exported is not None:
        empty = exported.select(PARTITION).distinct().join(out.select(PARTITION).distinct(), PARTITION, "left_anti")
        out = out.unionByName(empty, allowMissingColumns=True)
    write_partitioned(out, path)
