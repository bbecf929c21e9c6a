"""Tables derived from an export, kept for every later report on it.

The first report on an export writes the clean facts and the small tables that many
reports share; later ones, also in other sessions, read them and never scan the export
again.  An index beside the tables says which export each was made from.  An export
counts as changed when the names, sizes or times of its files differ.  Then tables of
facts renew only the scenarios whose own rows changed and copy the others as they are.

Tables are never changed in place: a report that is still running on an older export
keeps its files.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmetrics.sources.store import PARTITION, read_buckets, shared_root, small_tasks, write_buckets

LAYOUT = 2  # raise it when cleaning rules or files change, so that tables made by older ones are left aside
_TEXT = T.StringType()
INDEX = T.StructType([
    T.StructField("name", _TEXT), T.StructField("export", _TEXT), T.StructField("path", _TEXT), T.StructField("schema", _TEXT),
    T.StructField("keys", T.ArrayType(_TEXT)), T.StructField("buckets", T.IntegerType()), T.StructField("files", T.IntegerType()),
    T.StructField("scenarios", T.MapType(_TEXT, _TEXT)), T.StructField("at", T.DoubleType()),
])


class PreparedTables:
    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[str]):
        """For the export in `folder`, of which `tables` are read."""
        self.spark, self._files = spark, f"{folder.rstrip('/')}/{{{','.join(tables)}}}.parquet"
        base = spark.conf.get("spark.checkpoint.dir", None)
        root = f"{base.rstrip('/')}/gridmetrics" if base else shared_root(spark)
        self.root = f"{root}/prepared-{LAYOUT}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:20]}"

    @cached_property
    def export(self) -> str:
        """A digest of the names, sizes and times of the export's files."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self._files)
        marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)")
        return "{0}-{1}".format(*files.agg(F.count(F.lit(1)), F.sum(marks)).first())

    @cached_property
    def _index(self) -> list[T.Row]:
        try:
            return self.spark.read.schema(INDEX).json(f"{self.root}/index").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _open(self, entry: T.Row) -> DataFrame | None:
        """The table of an index entry, or None if its files are no longer complete."""
        schema = T.StructType.fromJson(json.loads(entry.schema))
        try:
            plain = self.spark.read.schema(schema).parquet(entry.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if len(plain.inputFiles()) != entry.files:
            return None
        if not entry.buckets:
            return plain.select(*schema.names)
        return read_buckets(self.spark, entry.path, schema, entry.keys, entry.buckets)

    def find(self, name: str) -> DataFrame | None:
        """The table of that name made from the export as it is now."""
        found = [e for e in self._index if e.name == name and e.export == self.export]
        return next((t for e in found if (t := self._open(e)) is not None), None)

    def versions(self, name: str) -> dict[str, str] | None:
        """The versions of the scenarios in the kept facts of that name, if they were made from the export as it is now."""
        return next((dict(e.scenarios) for e in self._index if e.name == name and e.export == self.export), None)

    def _keep(self, name: str, df: DataFrame, keys: Sequence[str] = (), scenarios: dict[str, str] | None = None,
              buckets: int | None = None) -> DataFrame:
        path = f"{self.root}/{name}-{time.time_ns():x}"
        if keys:
            # Not by scenario too: every bucket holds all scenarios, so files would multiply.
            with small_tasks(self.spark):
                buckets = write_buckets(df, path, keys, buckets=buckets)
        else:
            buckets, out = None, df.write
            (out if scenarios is None else out.partitionBy(PARTITION)).parquet(path)
        files = len(self.spark.read.schema(df.schema).parquet(path).inputFiles())
        row = T.Row(*INDEX.names)(name, self.export, path, df.schema.json(), list(keys), buckets, files, scenarios or {}, time.time())
        self.spark.createDataFrame([row], INDEX).coalesce(1).write.mode("append").json(f"{self.root}/index")
        self._index.append(row)
        return self._open(row)

    def table(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table of that name, made and written first if the export has none yet."""
        found = self.find(name)
        return self._keep(name, make()) if found is None else found

    def facts(
        self, name: str, keys: Sequence[str], versions: Callable[[], dict[str, str]], make: Callable[[list[str]], DataFrame],
        buckets: Callable[[], int | None] = lambda: None,
    ) -> DataFrame:
        """The same for a table with a column `scenario`, bucketed by keys or, without any, partitioned by scenario.

        versions() gives each scenario's version; make(scenarios) the rows of some of
        them, dealt out over buckets() tasks if it names a number.  Scenarios whose version is that of the last
        table are copied from it."""
        found = self.find(name)
        if found is not None:
            return found
        now, old, same = versions(), None, []
        for entry in sorted((e for e in self._index if e.name == name), key=lambda e: -e.at)[:1]:
            old, same = self._open(entry), [s for s, v in now.items() if entry.scenarios.get(s) == v]
        if old is None or not same:
            return self._keep(name, make(sorted(now)), keys, now, buckets())
        out = old.where(F.col(PARTITION).isin(same))
        changed = sorted(set(now) - set(same))
        if changed:
            out = out.unionByName(make(changed))
        number = buckets()
        if keys and number:
            out = out.repartition(number, *keys)
        return self._keep(name, out, keys, now, number)


def row_digest(df: DataFrame, *by: str) -> DataFrame:
    """The number of rows, per value of `by`, and a digest that their order doesn't change.

    Each row's hash is added up in three parts: sums of whole numbers are much quicker than
    of decimals, and parts of 22 bits can't overflow."""
    mark = F.col("_mark")
    parts = (F.shiftright(mark, 42), F.shiftright(mark, 21).bitwiseAND(F.lit(0x1FFFFF)), mark.bitwiseAND(F.lit(0x1FFFFF)))
    return df.select(*by, F.xxhash64(*df.columns).alias("_mark")).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(part).alias(f"digest{i}") for i, part in enumerate(parts)])


def scenario_versions(raw: DataFrame, scenarios: DataFrame, entities: DataFrame) -> dict[str, str]:
    """A version per raw scenario name of a fact table: it changes with the scenario's rows, its
    label or phase, and with the entity index.  The order of rows doesn't matter."""
    index = row_digest(entities).first()
    rows = row_digest(raw, "model").withColumnRenamed("model", "raw_model").join(scenarios, "raw_model").collect()
    return {r.raw_model: hashlib.sha256(repr((r.n, r.digest0, r.digest1, r.digest2, r.model, r.phase, *index)).encode()).hexdigest()[:20]
            for r in rows}
