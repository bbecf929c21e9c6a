"""Byte-level byte-pair encoding of a corpus through its distinct words.

Texts are cut into words by the vocabulary's split pattern.  Each slice of the corpus
keeps, for every place in its texts, the number of the word there, and sends its
distinct words through one shuffle.  Equal words of all slices meet there and are
merged once.  Their ids then join the places again, and the texts' ids are laid out in
order.  What is shuffled grows with the distinct words of the slices, not with the text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.words import slices, text_bytes
from gridmetrics.sources.store import stored_in_buckets

SLICE_BYTES = 48 << 20  # the larger, the fewer distinct words for the same text
PICK_ROWS = 1 << 18

SLICE_BITS = 9  # slices of one task; with a task's number they take the upper half of a place's address

# The split pattern of byte-level vocabularies: contractions, then words, numbers and other
# characters with at most one space before them, then white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Letters and numbers that are newer than Unicode 16, by which the vocabulary's own library splits.
NEWER = (
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F), (0x209D, 0x209F),
    (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2), (0xA7F1, 0xA7F1),
    (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7), (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A),
    (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1), (0x1246F, 0x1246F), (0x12475, 0x1247F), (0x12550, 0x12686),
    (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3), (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA), (0x18D09, 0x18D20),
    (0x18D80, 0x18DF2), (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE), (0x1E6E0, 0x1E6E2),
    (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED), (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF), (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E),
    (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F),
)


_SPLIT = regex.compile(PATTERN)


@lru_cache(maxsize=1)
def _newer() -> tuple[frozenset[str], regex.Pattern]:
    """The newer characters, and the split pattern that counts them as neither letters nor numbers."""
    newer = "[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in NEWER) + "]"
    pattern = PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]||{newer}]")
    pattern = pattern.replace(r"\p{L}+|", rf"[\p{{L}}--{newer}]+|").replace(r"\p{N}+|", rf"[\p{{N}}--{newer}]+|")
    return frozenset(chr(c) for a, b in NEWER for c in range(a, b + 1)), regex.compile(pattern, regex.V1)


def split_text(text: str) -> list[str]:
    """The words of a text by the split pattern."""
    if text.isascii():
        return _SPLIT.findall(text)
    newer, careful = _newer()
    return (_SPLIT if newer.isdisjoint(text) else careful).findall(text)


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: neighbours that form the token of lowest rank are joined first,
    from the left, until no two neighbours form a token."""
    if word in ranks:
        return [ranks[word]]
    end = list(range(1, len(word) + 1))       # where the part that starts at i ends
    start = list(range(-1, len(word)))        # where the part that ends at i starts
    heap: list[tuple[int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and end[at] < len(word) and (rank := ranks.get(word[at:end[end[at]]])) is not None:
            heapq.heappush(heap, (rank, at))

    for i in range(len(word) - 1):
        offer(i)
    while heap:
        rank, at = heapq.heappop(heap)
        middle = end[at]
        if not middle or middle == len(word) or ranks.get(word[at:end[middle]]) != rank:
            continue  # one of the two parts has been joined with another since
        end[at], end[middle] = end[middle], 0
        start[end[at]] = at
        offer(at)
        offer(start[at])
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with one token per line: its bytes in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary for all tasks; its size is that of the file, whatever the corpus."""
    return spark.sparkContext.broadcast(read_ranks(path))


def _pick(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chosen: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The runs values[starts[c]:starts[c] + lengths[c]] for every c in chosen, one after another, and how
    many values come before each stop, a place in chosen."""
    picked, before, total = [values[:0]], np.zeros(len(stops), np.int64), 0
    for at in range(0, len(chosen), PICK_ROWS):  # the places of all values at once would take many times their bytes
        some = chosen[at:at + PICK_ROWS]
        cuts = np.concatenate([[0], np.cumsum(lengths[some])])
        index = np.repeat(starts[some] - cuts[:-1], lengths[some])
        index += np.arange(cuts[-1])
        picked.append(values[index])
        inside = slice(*np.searchsorted(stops, [at, at + len(some)], side="right"))
        before[inside] = total + cuts[stops[inside] - at]
        total += cuts[-1]
    return np.concatenate(picked), before


def _pack(places: np.ndarray) -> bytes:
    """Places as 4 bytes each, all lowest bytes first, compressed."""
    return pa.Codec("zstd").compress(np.ascontiguousarray(places.astype("<u4").view(np.uint8).reshape(-1, 4).T), asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.Codec("zstd").decompress(packed, 4 * n, asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _slice_row(key: int, ids: list[pa.Array], places: list[np.ndarray], known: dict[str, int]) -> pa.RecordBatch:
    """One row for a slice of texts: its key, the texts' ids and numbers of words, the place of every
    word in the list of distinct ones, and that list.

    Frequent words come first, those about as frequent in alphabetical order: both lists compress best so."""
    every, words = np.concatenate(places), np.array([w.encode() for w in known], object)
    order = np.argsort(words)
    order = order[np.argsort(-np.frexp(np.bincount(every, minlength=len(known)))[1][order], kind="stable")]
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    words = words[order]
    ids = pa.concat_arrays(ids)
    return pa.RecordBatch.from_arrays([
        pa.array([key], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
        pa.array([[len(p) for p in places]], pa.list_(pa.int64())), pa.array([_pack(rank[every])], pa.binary()),
        pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(words, pa.binary()))],
        ["slice", "ids", "counts", "places", "words"])


def _cut(batches: Iterator[pa.RecordBatch], slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Number the words of a task's texts, slice by slice."""
    key = TaskContext.get().partitionId() << SLICE_BITS
    ids, places, known, size = [], [], {}, 0
    for batch in slices(batches, limit=slice_bytes // 8):
        for text in batch.column("text"):
            words = split_text(text.as_py())
            places.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint32, len(words)))
        ids.append(batch.column("id"))
        size += batch.column("text").nbytes
        if size >= slice_bytes:
            row = _slice_row(key, ids, places, known)
            key, ids, places, known, size = key + 1, [], [], {}, 0  # let go before the row is sent
            yield row
    if ids:
        yield _slice_row(key, ids, places, known)


def _width(ranks: Broadcast) -> np.dtype:
    """The smallest type for the vocabulary's ids."""
    return np.dtype("<u2" if max(ranks.value.values(), default=0) < 1 << 16 else "<u4")


def _merge_words(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Replace words, which come in order, by their place in the slice and token ids, merging each
    distinct word once."""
    width = _width(ranks)
    last: dict[bytes, bytes] = {}
    for batch in batches:
        if batch.num_rows == 0:
            continue
        words = batch.column("word").dictionary_encode()
        distinct = words.dictionary.to_pylist()
        tokens = [last[w] if w in last else np.array(merge(w, ranks.value), width).tobytes() for w in distinct]
        last = {batch.column("word")[-1].as_py(): tokens[words.indices[-1].as_py()]}
        address = batch.column("address").to_numpy()
        place = pa.py_buffer(address.astype("<u4").tobytes())  # the lower half
        place = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4), len(address), [None, place]).cast(pa.binary())
        placed = pc.binary_join_element_wise(place, pa.array(tokens, pa.binary()).take(words.indices), b"")
        yield pa.RecordBatch.from_arrays([pa.array(address >> 32), placed], ["slice", "placed"])


def _lay_out(texts: pa.Table, words: pa.Table, ranks: Broadcast) -> pa.Table:
    """The token ids of one slice's texts, from its places and the ids of its distinct words."""
    ids, counts = texts.column("ids").combine_chunks().flatten(), texts.column("counts").combine_chunks().flatten().to_numpy()
    places, width = _unpack(texts.column("places")[0].as_py(), int(counts.sum())), _width(ranks)
    data, bounds = text_bytes(words.column("placed").combine_chunks())
    place = np.frombuffer(data[bounds[:-1, None] + np.arange(4)].tobytes(), "<u4")
    if len(places) and len(place) <= places.max():
        raise RuntimeError("a slice lacks words")
    order = np.argsort(place)
    starts, lengths = bounds[:-1][order] + 4, np.diff(bounds)[order] - 4
    tokens, ends = _pick(
        np.frombuffer(data.tobytes(), width), starts // width.itemsize, lengths // width.itemsize, places, np.concatenate([[0], np.cumsum(counts)]))
    packed_ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends * 4), pa.py_buffer(tokens.astype("<u4"))])
    return pa.table({"id": ids, "n_tokens": np.diff(ends), "tokens": packed_ids.cast(pa.binary())})


def encode_by_distinct_words(
    docs: DataFrame, ranks: Broadcast, id_column: str = "doc_id", text_column: str = "text", slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """(id, n_tokens, tokens) for every row of docs; tokens packs each id as 4 bytes, lowest first.

    ranks comes from share_ranks.  Special tokens written out in a text are ordinary text.
    A null or empty text has no tokens and an empty tokens.  Repeated rows and null ids
    give one row each; other columns of docs are ignored."""
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    cut = stored_in_buckets(texts.mapInArrow(
        partial(_cut, slice_bytes=slice_bytes), f"slice long, ids array<{id_type}>, counts array<long>, places binary, words array<binary>"), "slices", "slice")
    words = cut.select("slice", F.posexplode("words").alias("place", "word")).select(
        F.shiftleft("slice", 32).bitwiseOR(F.col("place").cast("long")).alias("address"), "word")
    merged = words.repartition("word").sortWithinPartitions("word").mapInArrow(
        partial(_merge_words, ranks=ranks), "slice long, placed binary")
    return (
        cut.select("slice", "ids", "counts", "places").groupBy("slice").cogroup(merged.groupBy("slice"))
        .applyInArrow(lambda texts, words: _lay_out(texts, words, ranks), f"id {id_type}, n_tokens long, tokens binary").withColumnRenamed("id", id_column))


def _pieces(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    table = [b""] * (max(ranks.value.values(), default=-1) + 1)
    for piece, rank in ranks.value.items():
        table[rank] = piece
    piece_bytes, lengths = np.frombuffer(b"".join(table), np.uint8), np.array([len(p) for p in table], np.int64)
    starts = np.cumsum(lengths) - lengths
    for batch in slices(batches, "tokens"):
        data, bounds = text_bytes(batch.column("tokens"))
        text, ends = _pick(piece_bytes, starts, lengths, np.frombuffer(data.tobytes(), "<u4"), bounds // 4)
        decoded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(text)]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("row"), decoded], ["row", "decoded"])


def decode_tokens(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """encoded with a binary column `decoded` for its packed `tokens`, by joining each id with the
    vocabulary's table of token bytes, which every task holds.

    Null tokens decode to nothing.  Other columns stay; one named decoded is replaced."""
    kept = [c for c in encoded.columns if c not in ("tokens", "decoded")]
    rows = encoded.select(F.struct(*kept).alias("row"), F.coalesce("tokens", F.lit(b"")).alias("tokens"))
    return rows.mapInArrow(
        partial(_pieces, ranks=ranks), f"row {rows.schema['row'].dataType.simpleString()}, decoded binary").select("row.*", "decoded")
