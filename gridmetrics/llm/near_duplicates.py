"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct n-word shingles; two documents are linked
when their sets' Jaccard similarity reaches a threshold.  Under each random
permutation both the smallest and the largest shingle are kept, so half as many
permutations are evaluated for a signature of the same length, and the two
values vary less together than two minima do.  Runs of signature values form
band keys; documents that share a key are candidates, and every link is
confirmed on the whole shingle sets.

Large groups of copies never meet as pairs:

* equal sets fold into one representative before anything is compared;
* the documents of a bucket are compared with its most central member, the one
  whose buckets are fullest, which resembles the others most;
* only buckets that still hold several components after that are compared
  member by member, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.llm.components import connected_components
from gridmetrics.llm.words import Words, first_of_each, mix, slices, span_hashes, split_words
from gridmetrics.sources.store import stored

PERMUTATIONS = 100
BAND_VALUES = 5
BLOCK_ROWS = 1024
BLOCK_CHARS = 2_000_000


def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.Generator(np.random.PCG64(20))
    return (random.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
            random.integers(0, 1 << 63, n, dtype=np.uint64))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct n-word shingles of every text, in text order.  A text
    with fewer words has its whole word sequence as its only shingle."""
    hashes = words.hashes(lower=True)
    at, keys = words.runs(hashes, n)
    owner = words.text_of[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        keys = np.concatenate([keys, span_hashes(hashes, words.first[short], words.first[short + 1])])
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        keys, owner = keys[order], owner[order]
    first, _ = first_of_each(owner, keys)
    return owner[first], keys[first]


def _sketch(batches: Iterator[pa.RecordBatch], n: int, permutations: int, band: int) -> Iterator[pa.RecordBatch]:
    factors, shifts = _permutations(permutations)
    for batch in slices(batches):
        owner, keys = shingles(split_words(batch.column("text")), n)
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        sizes = np.diff(cuts)
        some = np.flatnonzero(sizes)
        at = cuts[some]
        sums = np.zeros((2, batch.num_rows), np.uint64)
        bands = np.zeros((len(some), 2 * permutations // band), np.uint64)
        if len(some):
            sums[0, some] = np.add.reduceat(mix(keys), at)
            sums[1, some] = np.add.reduceat(mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)), at)
            signature = np.empty((2 * permutations, len(some)), np.uint64)
            for k in range(permutations):
                permuted = keys * factors[k] + shifts[k]
                signature[2 * k] = np.minimum.reduceat(permuted, at)
                signature[2 * k + 1] = np.maximum.reduceat(permuted, at)
            for b in range(bands.shape[1]):
                key = np.full(len(some), b, np.uint64)
                for value in signature[b * band:(b + 1) * band]:
                    key = mix(key + value)
                bands[:, b] = key
        counts = np.where(sizes > 0, bands.shape[1], 0)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                                     pa.array(bands.ravel().view(np.int64))),
        ], ["id", "n_shingles", "set_a", "set_b", "bands"])


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _confirm(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Of the pairs (a, text, b, other), those whose whole shingle sets are similar enough."""
    for batch in slices(slices(batches), "other"):
        own, mine = shingles(split_words(batch.column("text")), n)
        also, theirs = shingles(split_words(batch.column("other")), n)
        _, times = first_of_each(np.concatenate([own, also]), np.concatenate([mine, theirs]))
        common = np.bincount(own, times[:len(own)] == 2, batch.num_rows).astype(np.int64)
        linked = _similar(common, np.bincount(own, minlength=batch.num_rows), np.bincount(also, minlength=batch.num_rows), percent)
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _compare_block(block: pa.Table, n: int, percent: int) -> pa.Table:
    """Links that join different components within one block, one per pair of components met.

    Only documents outside the block's largest component are compared with the others."""
    ids, (_, comps) = block.column("id"), np.unique(block.column("component").to_numpy(), return_inverse=True)
    owner, keys = shingles(split_words(block.column("text").combine_chunks()), n)
    distinct, keys = np.unique(keys, return_inverse=True)
    cuts = np.searchsorted(owner, np.arange(len(comps) + 1))
    sizes = np.diff(cuts)
    a, b, marked = [], [], np.zeros(len(distinct), np.int64)
    for i in np.flatnonzero(comps != np.bincount(comps).argmax()):
        own = keys[cuts[i]:cuts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[keys], cuts[:-1])
        marked[own] = 0
        others = np.flatnonzero(_similar(common, sizes[i], sizes, percent) & (comps != comps[i]))
        for j in others[np.unique(comps[others], return_index=True)[1]]:
            a.append(i)
            b.append(j)
    return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})


def _central_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Every member of a bucket with the bucket's most central member, each pair once."""
    score = members.groupBy("id").agg(F.sum("size").alias("score"))
    centre = members.join(score, "id").groupBy("key").agg(
        F.max_by(F.struct(F.col("id").alias("b"), F.col("n_shingles").alias("n_b")), F.struct("score", "id")).alias("c"))
    return members.join(centre, "key").select(F.col("id").alias("a"), "c.b", "n_shingles", "c.n_b").where(
        (F.col("a") != F.col("b"))
        & (100 * F.least("n_shingles", "n_b") >= percent * F.greatest("n_shingles", "n_b"))
    ).select("a", "b").distinct()


def _mixed_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members (id, component) of buckets that hold several components, cut into blocks
    (key, p, q) such that any two members of a bucket meet in a block."""
    labelled = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (
        labelled.groupBy("key").agg(
            F.count("*").alias("n"), F.sum("n_chars").alias("chars"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"),
            F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .groupBy("who", "n").agg(F.min("key").alias("key"), F.first("chars").alias("chars"))  # the same documents often share several buckets
        .select("key", F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("chars") / BLOCK_CHARS)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (
        labelled.join(mixed, "key").withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .where("blocks = 1 or own <> other")
        .select("key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "id", "component"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    percent: int = 80, permutations: int = PERMUTATIONS, band_values: int = BAND_VALUES) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of docs.

    Words are runs of anything but ASCII white space, A-Z taken as a-z.  Two
    documents are linked when percent % of their joint shingles are common;
    component_id is the smallest id reachable over links, and kept marks the
    document that bears it.  With the defaults a pair of exactly that
    similarity misses every shared band with a probability of about 1e-7.

    Null, empty and blank texts have no shingles and are linked with nothing; so
    are rows without an id, which are all kept.  Rows that repeat an id count as
    one document.  Other columns of docs are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketch = stored(
        docs.mapInArrow(partial(_sketch, n=shingle_words, permutations=permutations, band=band_values),
                        f"id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    with_set = sketch.where("n_shingles > 0 and id is not null")
    same = with_set.groupBy("set_a", "set_b").agg(F.min("id").alias("same_as"))
    folded = with_set.select("id", "n_shingles", "set_a", "set_b").join(same, ["set_a", "set_b"]).select("id", "same_as", "n_shingles")
    folded = stored(folded, "equal-sets")

    keys = with_set.join(folded.where("id = same_as").select("id").distinct(), "id", "left_semi").select(
        "id", "n_shingles", F.explode("bands").alias("key")).distinct()
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(keys.join(shared, "key"), "buckets")
    texts = stored(docs.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "candidates")

    pairs = (_central_pairs(members, percent)
             .join(texts.withColumnRenamed("id", "a"), "a")
             .join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b"))
    pair_type = f"a {id_type}, b {id_type}"
    links = stored(pairs.mapInArrow(partial(_confirm, n=shingle_words, percent=percent), pair_type), "confirmed")
    components = connected_components(links)

    def compare(block: pa.Table) -> pa.Table:
        return _compare_block(block, shingle_words, percent)

    blocks = _mixed_buckets(members.join(texts.select("id", F.length("text").alias("n_chars")), "id"), components).join(texts, "id")
    late = stored(blocks.groupBy("key", "p", "q").applyInArrow(compare, pair_type), "late-links")
    if not late.isEmpty():
        components = connected_components(links.union(late))

    of_set = folded.join(components.withColumnRenamed("id", "same_as"), "same_as", "left").select(
        "id", F.coalesce("component", "same_as").alias("component_id")).distinct()
    result = sketch.select("id", "n_shingles").join(of_set, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_column), "n_shingles", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all columns.

    Of rows that repeat an id one stays, the one whose text sorts first.  Rows without an id all stay.
    options are those of near_duplicates."""
    found = near_duplicates(docs, id_column, text_column, **options)
    kept = found.where(F.col("kept") & F.col(id_column).isNotNull()).select(id_column).distinct()
    first = F.row_number().over(Window.partitionBy(id_column).orderBy(F.col(text_column).asc_nulls_last()))
    ranked = docs.select(F.struct("*").alias("row"), id_column, text_column).where(F.col(id_column).isNotNull())
    chosen = ranked.join(kept, id_column, "left_semi").withColumn("place", first).where("place = 1").select("row.*")
    return chosen.union(docs.where(F.col(id_column).isNull()))
