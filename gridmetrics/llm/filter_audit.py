"""How filters interact: what each one removes, whichever filters ran before it.

Every document is measured once.  Each filter's failing documents are stored as a table
of their ids.  What a filter removes after some others are the documents in its own
table (left-semi join) that are in none of the others' (left-anti joins), so all orders
of the filters are answered from the few sets of filters that can come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.llm.words import first_of_each, slices, split_words
from gridmetrics.sources.store import stored

# Filter -> when a document fails it.  is_copy: another document with a smaller id has the same text.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "n_symbols > 0",
    "E": "is_copy",
}

MEASURES = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")

_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", np.uint8))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        new, _ = first_of_each(words.text_of, words.hashes())

        def per_text(flags: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
            return sums[words.bounds[1:]] - sums[words.bounds[:-1]]

        values = (words.counts, np.bincount(words.text_of[new], minlength=batch.num_rows), per_text(_CAPITAL[words.data]),
                  per_text((words.data & 0xC0) != 0x80), per_text(_SYMBOL[words.data]))
        yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(v.astype(np.int64)) for v in values)], ["row", *MEASURES])


def measured_documents(docs: DataFrame, labels: DataFrame, part_column: str = "source") -> DataFrame:
    """One stored row per row of docs: entry (a number of its own), doc_id, part, digest of the
    text, labels (quality, toxic) and measurements."""
    text = F.coalesce("text", F.lit(""))
    row = F.struct("doc_id", F.coalesce(part_column, F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = docs.select(row.alias("row"), text.alias("text"))
    measured = rows.mapInArrow(_measure, f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES))
    once = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return stored(measured.select("row.*", *MEASURES).join(once, "doc_id", "left").withColumn("entry", F.monotonically_increasing_id()), "measured")


def failing_entries(measured: DataFrame, filters: dict[str, str] = FILTERS) -> dict[str, DataFrame]:
    """One stored table of entries per filter: the documents that fail it."""
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    is_first = (F.col("m.digest") == F.col("f.digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    copies = measured.alias("m").join(firsts.alias("f"), is_first, "left_anti")  # joined on ids, so many copies don't meet
    return {
        name: stored((copies if condition == "is_copy" else measured.where(condition)).select("entry"), f"failing-{name}")
        for name, condition in filters.items()
    }


def removals(measured: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Per part, filter and set of filters before it (their letters in order): documents removed,
    and how many of them are labelled good or toxic."""
    out = None
    for name, entries in failing.items():
        others = [o for o in sorted(failing) if o != name]
        sets = ["".join(o for k, o in enumerate(others) if chosen >> k & 1) for chosen in range(1 << len(others))]
        left = measured.select("entry", "part", "quality", "toxic").join(entries, "entry", "left_semi")
        left = left.withColumn("before", F.explode(F.array(*map(F.lit, sets))))
        for other in others:
            gone = failing[other].select(F.col("entry").alias("gone"))
            left = left.join(gone, (F.col("entry") == F.col("gone")) & F.col("before").contains(other), "left_anti")
        left = left.withColumn("filter", F.lit(name))
        out = left if out is None else out.unionByName(left)
    return out.groupBy("part", "filter", "before").agg(
        F.count(F.lit(1)).alias("removed"),
        F.count_if(F.col("quality") == 1).alias("good_lost"),
        F.count_if(F.col("toxic") == 1).alias("toxic_lost"))


def audit_filters(docs: DataFrame, labels: DataFrame, part_column: str = "source", filters: dict[str, str] = FILTERS) -> DataFrame:
    """For every part of the documents, order of the filters and step: what the step's filter does.

    kept and removed count documents after and in this step; redundant ones fail its filter
    but were removed earlier; unique_fails fail no other filter; good_lost and toxic_lost are
    removed documents with those labels; shapley is the filter's removals summed over all orders.

    Every row of docs counts, repeated ones too.  A null text is empty, a null part an
    empty string.  For copies, a null id counts as larger than all others, and rows with the
    smallest id of a text all stay.  Repeated labels count once, by their largest values.
    An empty table gives no rows; other columns of docs are ignored.
    """
    measured = measured_documents(docs, labels, part_column)
    counts = removals(measured, failing_entries(measured, filters))
    found = F.struct("removed", "good_lost", "toxic_lost")
    # At most one entry per filter and set of filters before it.
    by_case = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(">", "before", "filter"), found))).alias("cases"))
    orders = " ".join("".join(p) for p in permutations(sorted(filters)))
    steps = (
        measured.groupBy("part").agg(F.count(F.lit(1)).alias("n_docs")).join(by_case, "part", "left")
        .withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
        .withColumn("letters", F.split("filter_order", ""))
        .select("*", F.posexplode("letters").alias("at", "filter"))
        .withColumn("before", F.array_join(F.array_sort(F.slice("letters", 1, F.col("at"))), ""))
        .withColumn("others", F.array_join(F.array_sort(F.array_remove("letters", F.col("filter"))), ""))
    )

    def case(before, count: str = "removed"):
        return F.coalesce(F.try_element_at("cases", F.concat_ws(">", before, "filter"))[count], F.lit(0)).cast("long")

    so_far = Window.partitionBy("part", "filter_order").orderBy("at")
    return steps.withColumn("removed", case("before")).select(
        "part", "filter_order", (F.col("at") + 1).alias("step"),
        (F.col("n_docs") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (case(F.lit("")) - F.col("removed")).alias("redundant"),
        case("others").alias("unique_fails"),
        case("before", "good_lost").alias("good_lost"),
        case("before", "toxic_lost").alias("toxic_lost"),
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))
