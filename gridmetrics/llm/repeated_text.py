"""Removal of passages that repeat across a corpus, by relative Lempel-Ziv parsing.

The corpus is its own reference.  It is cut into overlapping blocks by content:
every window of WINDOW words belongs to the seed, a run of SEED_WORDS words, with the
smallest hash inside it, and the consecutive windows of one seed form a block.
Equal windows therefore fall into blocks of equal seeds wherever they stand, and all
blocks of a seed meet in one shuffle, the index.

* A block whose words stand at an earlier place as well is settled at once.
* Greedy parsing joins neighbouring settled blocks with one source into factors.
* Where a factor ends, the next block shares its seed with other blocks but not all
  its words.  Only the windows of these boundary blocks are looked up one by one.

Every word inside a window that starts at an earlier place too is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.llm.words import Words, mix, slices, span_hashes, split_words
from gridmetrics.sources.store import stored

WINDOW = 20
SEED_WORDS = 6

_LOW = np.uint64(0xFFFFFFFF)


def _blocks(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, number of windows, seed hash) of every block."""
    at, seeds = words.runs(hashes, min(SEED_WORDS, window))
    seed = np.full(len(hashes), ~np.uint64(0))
    seed[at] = seeds
    # High half: hash; low half: place, so that the first of equal seeds is the smallest.
    least = (seed & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    span, width = window - min(SEED_WORDS, window) + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    starts, _ = words.runs(hashes, window)
    chosen = (least[starts] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    return starts[new], np.diff(np.append(new, len(starts))), seed[chosen[new]]


def _entries(batch: pa.RecordBatch, words: Words, key: np.ndarray, content: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Index entries of one slice.  Of equal contents only the first goes to the index; the
    others have found an earlier place already and are spread evenly.  Of equal rows only one
    has entries, which hold for all of them."""
    order = pc.sort_indices(
        pa.table({"i": batch.column("id"), "v": batch.column("version")}), sort_keys=[("i", "ascending"), ("v", "ascending")]).to_numpy()
    rank = np.empty(batch.num_rows, np.int64)
    rank[order] = np.arange(batch.num_rows)
    names, versions = batch.column("id").dictionary_encode().indices.to_numpy()[order], batch.column("version").to_numpy()[order]
    repeated = np.zeros(batch.num_rows, bool)
    repeated[order[1:]] = (names[1:] == names[:-1]) & (versions[1:] == versions[:-1])
    text = words.text_of[at] if len(at) else at
    single = ~repeated[text]
    key, content, at, n, text = key[single], content[single], at[single], n[single], text[single]
    place = at - words.first[text]
    sort = np.lexsort((place, rank[text], content))
    leader = np.maximum.accumulate(np.where(np.diff(content[sort], prepend=~content[sort[:1]]) != 0, np.arange(len(sort)), 0)) if len(sort) else sort
    source = np.empty(len(sort), np.int64)
    source[sort] = sort[leader]
    known = source != np.arange(len(sort))
    key = np.where(known, mix(content + np.arange(len(sort), dtype=np.uint64)), key)
    ids = batch.column("id")
    return pa.RecordBatch.from_arrays([
        pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), ids.take(pa.array(text)), batch.column("version").take(pa.array(text)),
        pa.array(place.astype(np.int32)), pa.array(n.astype(np.int32)),
        ids.take(pa.array(text[source], mask=~known)), pa.array(place[source].astype(np.int32), mask=~known),
    ], ["key", "content", "id", "version", "at", "n", "source_id", "source_at"])


def _index_blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        hashes = words.hashes()
        at, n, seed = _blocks(words, hashes, window)
        yield _entries(batch, words, seed, span_hashes(hashes, at, at + n - 1 + window), at, n)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _index_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Index entries of the single windows of each text's open blocks."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        opened = batch.column("spans")
        text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(opened).to_numpy(zero_copy_only=False).astype(np.int64))
        spans = opened.flatten()
        at, n = (spans.field(f).to_numpy().astype(np.int64) for f in ("at", "n"))
        at = _spread(at + words.first[text], n)
        content = span_hashes(words.hashes(), at, at + window)
        yield _entries(batch, words, content, content, at, np.ones(len(at), np.int64))


def _earlier_places(entries: DataFrame) -> DataFrame:
    """Entries whose content has an earlier place, with that place as source; and, without a
    source, the first entry of each content whose key other contents share."""
    by_content = Window.partitionBy("key", "content").orderBy("id", "version", "at")
    by_key = Window.partitionBy("key")
    first = F.first(F.struct("id", "version", "at")).over(by_content.rowsBetween(Window.unboundedPreceding, 0))
    found = (
        entries.repartition("key").withColumn("first", first)
        .withColumn("shared", F.min("content").over(by_key) != F.max("content").over(by_key))
        .withColumn("later", F.struct("id", "version", "at") != F.col("first")))
    return found.where("later or source_at is not null or shared").select(
        "id", "version", "at", "n",
        F.coalesce("source_id", F.when(F.col("later"), F.col("first.id"))).alias("source_id"),
        F.coalesce("source_at", F.when(F.col("later"), F.col("first.at"))).alias("source_at"))


def _remove(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Parse each text into factors from its found spans and drop the words they cover."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        found = batch.column("spans")
        lengths = pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        text, spans = np.repeat(np.arange(batch.num_rows), lengths), found.flatten()
        at, n, source_at = (spans.field(f).to_numpy(zero_copy_only=False).astype(np.int64) for f in ("at", "n", "source_at"))
        order = np.lexsort((at, text))
        # Equal rows in different slices can have found different sources for one place.
        order = order[(np.diff(text[order], prepend=-1) != 0) | (np.diff(at[order], prepend=-1) != 0)]
        text, at, n, source_at = text[order], at[order], n[order], source_at[order]
        source = spans.field("source_id").take(pa.array(order))
        codes = source.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        start, end = at + words.first[text], at + words.first[text] + n - 1 + window

        # A factor goes on while the next span follows at once in the text and in its source.
        goes_on = np.zeros(len(at), bool)
        goes_on[1:] = (text[1:] == text[:-1]) & (codes[1:] == codes[:-1]) & (at[1:] == at[:-1] + n[:-1]) & (at[1:] - source_at[1:] == at[:-1] - source_at[:-1])
        begins = np.flatnonzero(~goes_on)
        stops = np.append(begins[1:], len(at)) - 1
        cover = np.zeros(len(words.starts) + 1, np.int64)  # the factors are what is removed
        np.add.at(cover, start[begins], 1)
        np.subtract.at(cover, end[stops] if len(at) else at, 1)
        keep = np.cumsum(cover[:-1]) == 0
        factors = pa.StructArray.from_arrays(
            [pa.array(at[begins]), pa.array((end[stops] - start[begins]) if len(at) else at), source.take(pa.array(begins)), pa.array(source_at[begins])],
            ["start", "length", "source_id", "source_start"])

        kept = np.flatnonzero(keep)
        bounds = np.searchsorted(kept, words.first)
        sizes = words.ends[kept] - words.starts[kept] + 1
        sizes[bounds[1:][np.diff(bounds) > 0] - 1] -= 1  # no space after a text's last word
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        out = np.append(words.data, np.uint8(0x20))[_spread(words.starts[kept], sizes)] if len(kept) else np.zeros(0, np.uint8)
        inner = np.ones(len(kept), bool)
        inner[bounds[1:][np.diff(bounds) > 0] - 1] = False
        out[offsets[1:][inner] - 1] = 0x20
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(words.counts), pa.array(words.counts - np.diff(bounds)),
            pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets[bounds].astype(np.int64)), pa.py_buffer(out)).cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(text[begins], np.arange(batch.num_rows + 1)).astype(np.int32)), factors),
        ], ["id", "n_words", "n_removed", "text", "factors"])


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """(id, n_words, n_removed, text, factors) for every row of docs.

    A word goes when it lies in window consecutive words that also start earlier: in a
    document with a smaller id, or before in the same one.  All windows are judged on
    the input.  text holds the words that stay, joined by single spaces; factors lists
    the repeated passages as (start, length, source_id, source_start), in words.

    Words are runs of anything but ASCII white space.  Null, empty and blank texts have
    none and give an empty text, as does a text that repeats throughout.  Texts shorter
    than the window stay whole.  Equal rows do not count as copies of each other; other
    rows with the same id are ordered by their text's hash.  Rows without an id stay
    whole and are no source.  Other columns of docs are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    entry = f"key long, content long, id {id_type}, version long, at int, n int, source_id {id_type}, source_at int"
    blocks = stored(_earlier_places(docs.where("id is not null").mapInArrow(partial(_index_blocks, window=window), entry)), "blocks")

    def by_text(spans: DataFrame) -> DataFrame:
        return spans.groupBy("id", "version").agg(F.collect_set(F.struct("at", "n", "source_id", "source_at")).alias("spans"))

    open_blocks = docs.join(by_text(blocks.where("source_at is null")), ["id", "version"])
    windows = _earlier_places(open_blocks.mapInArrow(partial(_index_windows, window=window), entry)).where("source_at is not null")
    spans = by_text(blocks.where("source_at is not null").union(windows))
    return docs.join(spans, ["id", "version"], "left").mapInArrow(
        partial(_remove, window=window),
        f"id {id_type}, n_words long, n_removed long, text string, factors array<struct<start: long, length: long, source_id: {id_type}, source_start: long>>",
    ).withColumnRenamed("id", id_column)
