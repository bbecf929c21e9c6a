"""Mixing sources to target weights by entropy balancing.

Each source gets a share of all words by its weight, at most a fixed multiple of
what it holds.  Among all document rates that meet these word totals, the ones
closest to 1 in relative entropy are exponentials of the document's size,
rate = exp(a * size), with one multiplier a per source, cut at the largest rate
allowed.  The multipliers are the solution of a convex dual problem, found by
Newton steps: every step is one aggregation over the documents' sizes.  Rates are
then rounded to whole copies so that each source keeps its word total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.sources.store import stored

MAX_RATE = 3
WEIGHTS = (1, 2, 3)
TOLERANCE = 1e-6
GROUP_DOCUMENTS = 2_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """(source, words, n_docs, target): how many words the mix takes from each source.

    Sources in order of their names' code points, null last, weigh weights[0],
    weights[1], ... repeating.  The total stays that of all documents.  A target
    above max_rate times its source's words is cut there and the rest shared by
    weight among the others, until none is above."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = totals.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
    # Sources reach their cap in the order of cap / weight; those before the level are cut.
    by_cap = Window.orderBy(F.col("words") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("words").over(Window.partitionBy()) - max_rate * F.coalesce(F.sum("words").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = weighted.withColumn("level", level).withColumn("cut", F.col("level") * F.col("weight") >= max_rate * F.col("words"))
    final = F.max(F.when(~F.col("cut"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("final", final).select(
        "source", "words", "n_docs",
        F.when(F.col("cut"), max_rate * F.col("words")).otherwise(F.col("final") * F.col("weight")).cast("double").alias("target"))


def _rate(a: F.Column, size: F.Column, unit: F.Column, max_rate: int) -> F.Column:
    return F.least(F.exp(F.least(a * size / unit, F.lit(50.0))), F.lit(float(max_rate)))


def _multipliers(sizes: DataFrame, targets: DataFrame, max_rate: int) -> DataFrame:
    """The targets with each source's multiplier a, for sizes counted in its mean size.

    The dual's slope per source is the words taken at the present multiplier less
    the target; it grows with the multiplier, so the solution stays bracketed, and a
    Newton step that leaves the bracket is replaced by its middle."""
    histogram = stored(sizes.groupBy(F.col("source").alias("of"), "size").agg(F.count("*").alias("n")), "sizes")
    state = stored(targets.where("words > 0").select(
        "*", (F.col("words") / F.col("n_docs")).alias("unit"), F.lit(0.0).alias("a"),
        F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"), (F.col("target") < max_rate * F.col("words")).alias("open")), "multipliers")
    while not state.where("open").isEmpty():
        rate = _rate(F.col("a"), F.col("size"), F.col("unit"), max_rate)
        slopes = histogram.join(state.where("open"), F.col("of").eqNullSafe(F.col("source"))).groupBy("of").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
            F.sum(F.when(rate < max_rate, F.col("n") * F.col("size") * F.col("size") / F.col("unit") * rate).otherwise(0.0)).alias("slope"))
        step = F.greatest(F.abs("a"), F.lit(1.0))
        moved = (
            state.join(slopes, F.col("of").eqNullSafe(F.col("source")), "left")
            .withColumn("error", F.col("taken") - F.col("target"))
            .withColumn("low", F.when(F.col("error") < 0, F.col("a")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("error") > 0, F.col("a")).otherwise(F.col("high")))
            .withColumn("left", F.greatest("low", F.col("a") - step)).withColumn("right", F.least("high", F.col("a") + step))
            .withColumn("newton", F.when(F.col("slope") > 0, F.col("a") - F.col("error") / F.nullif(F.col("slope"), F.lit(0.0))))
            .withColumn("newton", F.least(F.greatest("newton", F.col("a") - step), F.col("a") + step))
            .withColumn("next", F.when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                        .otherwise((F.col("left") + F.col("right")) / 2))
            # Done when the words meet the target, or when no number lies between the bounds any more.
            .withColumn("open", F.col("open") & (F.abs("error") > TOLERANCE * F.col("target")) & (F.col("next") != F.col("a")))
            .withColumn("a", F.when(F.col("open"), F.col("next")).otherwise(F.col("a"))))
        state = stored(moved.select(*state.columns), "multipliers")
    return state.select("source", "words", "n_docs", "target", "unit", "a")


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one group of a source's documents, largest first: each document is
    rounded to the side that keeps the words taken so far closest to those due."""
    rows = rows.sort_values(["size", "id"], ascending=[False, True])
    sizes, rates = rows["size"].to_numpy(), rows["rate"].to_numpy()
    due, taken, copies = np.cumsum(sizes * rates), 0, np.floor(rates).astype(np.int64)
    for i, size in enumerate(sizes.tolist()):
        down = taken + int(copies[i]) * size
        if copies[i] < rates[i] and abs(down + size - due[i]) < abs(down - due[i]):
            copies[i] += 1
            down += size
        taken = down
    return rows.assign(copies=copies).drop(columns=["part", "rate"])


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """(id, source, size, source_size, target, copies) for every row of docs.

    size is the number of words (runs of anything but ASCII white space; 0 for a null,
    empty or blank text), copies how often the mix takes the document, from 0 to
    max_rate.  A null source is a source of its own.  Documents are rounded in groups
    of bounded size, by a hash of their id, so reruns agree and no task holds a whole
    source.  Documents without words do not count towards any target and are taken
    once.  An empty table gives an empty result.
    """
    sizes = stored(docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "documents")
    solved = _multipliers(sizes, source_targets(sizes, weights, max_rate), max_rate).withColumnRenamed("source", "of")
    rate = F.when(F.col("target") >= max_rate * F.col("words"), F.lit(float(max_rate))).otherwise(
        _rate(F.col("a"), F.col("size"), F.col("unit"), max_rate))
    rated = sizes.join(solved, F.col("of").eqNullSafe(F.col("source")), "left").select(
        "id", "source", "size", F.coalesce("words", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"),
        rate.alias("rate"), F.pmod(F.xxhash64("id"), F.ceil(F.col("n_docs") / GROUP_DOCUMENTS)).alias("part"))
    id_type = docs.schema[id_column].dataType.simpleString()
    rounded = rated.where("size > 0").groupBy("source", "part").applyInPandas(
        _round_group, f"id {id_type}, source string, size long, source_size long, target double, copies long")
    wordless = rated.where("size = 0").drop("rate", "part").withColumn("copies", F.lit(1).cast("long"))
    return rounded.unionByName(wordless).withColumnRenamed("id", id_column)


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", **options: object) -> DataFrame:
    """The mix itself: every row of docs as often as mix_sources takes it, with all columns.
    options are those of mix_sources."""
    copies = mix_sources(docs, id_column, **options).groupBy(F.col(id_column).alias("of")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"))
    taken = rows.join(copies.where("copies > 0"), F.col("id").eqNullSafe(F.col("of")))
    return taken.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select("row.*")
