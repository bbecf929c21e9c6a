"""Byte-pair encoding of whole tables of texts, and decoding.

Texts are cut into units at single spaces between other characters, where no token
can cross.  Each distinct unit of a slice is tokenized once: cut into words by the
vocabulary's split pattern, looked up in a compiled lexicon, and merged rule by rule
if the lexicon lacks it.  Ids are then laid out for all units with array operations.
"""

from __future__ import annotations

import os
import re
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.lexicon import Lexicon, compile_lexicon, open_lexicon, save_lexicon
from gridmetrics.llm.words import slices, span_hashes, text_bytes

SLICE_BYTES = 1 << 20  # a text's tokens and their places take many times its bytes
FREQUENT_WORDS = 30_000  # words of the corpus that the automaton holds; all others are merged to the same ids

# The split pattern of byte-level vocabularies: contractions, then words, numbers and other
# characters with at most one space before them, then white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=1)
def _unassigned() -> tuple[frozenset[str], dict[int, str]]:
    """Characters that the pattern's library counts as letters or numbers but that are newer
    than the vocabulary's split rules, which count them as neither."""
    word = regex.compile(r"[\p{L}\p{N}]")
    new = [c for c in range(0x80, 0x110000) if unicodedata.category(chr(c)) == "Cn" and word.match(chr(c))]
    return frozenset(map(chr, new)), dict.fromkeys(new, "☃")


def split_unit(text: str) -> list[str]:
    """The words of a text by the split pattern."""
    new, plain = _unassigned()
    if text.isascii() or new.isdisjoint(text):
        return SPLIT.findall(text)
    found, at = [], 0
    for part in SPLIT.findall(text.translate(plain)):  # one character for one: only the places matter
        found.append(text[at:at + len(part)])
        at += len(part)
    return found


def _unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where units start: at each text's start and at each space between two characters that
    surely are no white space.  Leaving a cut out is always safe."""
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 2) & (at < len(data) - 1)]
    after, before = data[at + 1], data[at - 1]
    safe = (after > 0x20) & ~np.isin(after, (0x7F, 0xC2, 0xE1, 0xE2, 0xE3)) & (before > 0x20)
    safe &= (before < 0x7F) | ((data[at - 2] != 0xC2) & ~np.isin(data[at - 3], (0xE1, 0xE2, 0xE3)) & (before >= 0x80))
    start = np.zeros(len(data), bool)
    start[at[safe]] = True
    start[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(start)


def _gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs values[bounds[i]:bounds[i + 1]] for every chosen i, one after another, and their ends."""
    counts = bounds[chosen + 1] - bounds[chosen]
    ends = np.cumsum(counts)
    places = np.repeat(bounds[chosen] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
    return values[places], ends


def _distinct_units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where units start and end, one place and the number of times of each distinct unit, and which one each is."""
    starts = _unit_starts(data, bounds)
    ends = np.append(starts[1:], len(data))
    hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    _, sample, unit_of, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return starts, ends, sample, times, unit_of


def encode_slice(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the texts, one after another, and where each text's ids end."""
    data, bounds = text_bytes(texts)
    starts, ends, sample, _, unit_of = _distinct_units(data, bounds)

    numbers: dict[bytes, int] = {}
    special = re.compile("(" + "|".join(map(re.escape, lexicon.special)) + ")") if lexicon.special else None
    marks = {t: -1 - i for t, i in lexicon.special.items()}
    words, unit_ends = [], []
    raw = data.tobytes()
    for a, b in zip(starts[sample].tolist(), ends[sample].tolist()):
        unit = raw[a:b].decode()
        parts = special.split(unit) if special and "<" in unit else (unit,)
        for part in parts:
            if part in marks:
                words.append(marks[part])
            elif part:
                words += [numbers.setdefault(w.encode(), len(numbers)) for w in split_unit(part)]
        unit_ends.append(len(words))
    found = lexicon.encode(list(numbers)) if numbers else []
    specials = sorted(set(marks.values()))
    found += [[-1 - m] for m in specials]
    chosen = np.array(words, np.int64)
    for k, m in enumerate(specials):
        chosen[chosen == m] = len(numbers) + k
    word_bounds = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int64)
    word_ids = np.fromiter((i for f in found for i in f), np.int64, word_bounds[-1])
    unit_ids, word_stops = _gather(word_ids, word_bounds, chosen)
    stops = np.concatenate([[0], word_stops])[np.array([0, *unit_ends])]
    ids, unit_stops = _gather(unit_ids, stops, unit_of)
    return ids, np.concatenate([[0], unit_stops])[np.searchsorted(starts, bounds[1:])]


def _encode(batches: Iterator[pa.RecordBatch], lexicon: str) -> Iterator[pa.RecordBatch]:
    tables = open_lexicon(SparkFiles.get(lexicon))
    for batch in slices(batches, limit=SLICE_BYTES):
        ids, ends = encode_slice(batch.column("text"), tables)
        offsets = np.concatenate([[0], ends])
        packed = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), batch.num_rows, [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids.astype("<u4"))])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(offsets)), packed.cast(pa.binary())], ["id", "n_tokens", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], lexicon: str) -> Iterator[pa.RecordBatch]:
    tables = open_lexicon(SparkFiles.get(lexicon))
    for batch in slices(batches, "ids", SLICE_BYTES):
        data, bounds = text_bytes(batch.column("ids"))
        pieces, ends = _gather(tables.piece_bytes, tables.piece_bounds, np.frombuffer(data.tobytes(), "<u4").astype(np.int64))
        cuts = np.concatenate([[0], ends])[bounds // 4]
        raw = pieces.tobytes()
        texts = [raw[a:b].decode(errors="replace") for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        at = batch.schema.get_field_index("ids")
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words occur in units that a slice of texts holds more than once."""
    for batch in slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        starts, ends, sample, times, _ = _distinct_units(data, bounds)
        raw, counts = data.tobytes(), Counter()
        for k in np.flatnonzero(times > 1).tolist():
            for word in split_unit(raw[starts[sample[k]]:ends[sample[k]]].decode()):
                counts[word] += int(times[k])
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def frequent_words(docs: DataFrame, text_column: str = "text", most: int = FREQUENT_WORDS) -> tuple[str, ...]:
    """The words that texts repeat most, for the lexicon: they save merging and change no id."""
    counts = docs.select(F.col(text_column).alias("text")).where("text is not null").mapInArrow(_count_words, "word string, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return tuple(r.word for r in top.select("word").collect())


def share_lexicon(spark: SparkSession, vocabulary_file: str, words: tuple[str, ...] = ()) -> str:
    """Compile a vocabulary, with the frequent words of a corpus, and send it to all executors; returns the
    name they find it by."""
    tables, special = compile_lexicon(vocabulary_file, words)
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
    os.close(handle)
    save_lexicon(path, tables, special)
    spark.sparkContext.addFile(path)  # Spark serves the file to every executor, later ones too
    return os.path.basename(path)


def encode_texts(docs: DataFrame, lexicon: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, ids) for every row of docs; ids packs each token as 4 bytes, lowest first.

    lexicon is a name from share_lexicon.  Special tokens written out in a text become
    their own ids.  A null or empty text has no tokens and an empty ids.  Repeated rows
    and null ids give one row each; other columns of docs are ignored."""
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(
        partial(_encode, lexicon=lexicon), f"id {id_type}, n_tokens long, ids binary").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, lexicon: str) -> DataFrame:
    """encoded with its packed ids column replaced by text.  Bytes that form no character
    become U+FFFD; null ids an empty text; special tokens their written form."""
    kept = encoded.withColumn("ids", F.coalesce("ids", F.lit(b"")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != "ids" else "text string" for f in kept.schema)
    return kept.mapInArrow(partial(_decode, lexicon=lexicon), schema)
