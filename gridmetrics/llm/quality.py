"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  Its outcome is one bit of a mask that
is stored with the measurements behind it, so a policy - a named, versioned choice
of rules - is applied later by a bitwise test, without reading any text again, and
the effect of leaving a rule out is counted from the masks alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.words import SPACE, first_of_each, slices, span_hashes, split_words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals", "n_marks")

# Rule name -> when a document fails it.  A rule's place is its bit: append only.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 5 * word_chars",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 40 * n_lines",
    "capitals": "100 * n_capitals > 40 * n_letters",
    "exclamations": "100 * n_marks > 5 * word_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

# Policy version -> the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        data, bounds = words.data, words.bounds

        def per_text(flags: np.ndarray, cuts: np.ndarray = bounds) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
            return sums[cuts[1:]] - sums[cuts[:-1]]

        starts_char = (data & 0xC0) != 0x80
        in_word = ~SPACE[data]

        breaks = data == 0x0A
        begins = np.concatenate([[False], breaks[:-1]]) if len(data) else breaks
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        line_starts = np.flatnonzero(begins)
        line_ends = np.append(line_starts[1:], len(data))
        line_ends = np.where(breaks[line_ends - 1], line_ends - 1, line_ends) if len(data) else line_ends
        filled = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
        line_starts, line_ends = line_starts[filled], line_ends[filled]
        line_text = np.searchsorted(bounds, line_starts, side="right") - 1
        first, _ = first_of_each(line_text, span_hashes(data.astype(np.uint64) + np.uint64(1), line_starts, line_ends))

        at, threes = words.runs(words.hashes(), 3)
        _, times = first_of_each(words.text_of[at], threes)
        cover = np.zeros(len(words.starts) + 1, np.int64)
        for k in range(3):
            cover[at[times > 1] + k] = 1

        values = (
            words.counts, per_text(starts_char & in_word), per_text(_SYMBOL[data]), np.bincount(line_text, minlength=batch.num_rows),
            np.bincount(line_text[~first], minlength=batch.num_rows), per_text(cover[:-1], words.first),
            per_text(_LETTER[data]), per_text(_CAPITAL[data]), per_text(data == ord("!")),
        )
        yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(v.astype(np.int64)) for v in values)], ["row", *MEASURES])


def _ledger(docs: DataFrame, row: Column, text_column: str) -> DataFrame:
    """row, every measurement and the failure mask of every row of docs."""
    chosen = docs.select(row.alias("row"), F.col(text_column).alias("text"))
    measured = chosen.mapInArrow(_measure, f"row {chosen.schema['row'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES))
    failures = " | ".join(f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(RULES.values()))
    return measured.withColumn("failures", F.expr(failures))


def quality_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of docs: the id, every measurement and failures, the mask of failed rules.

    A word is a run of anything but ASCII white space.  n_dup_lines counts lines
    with a word that equal an earlier line of the text, n_repeat_words the words
    inside a three-word sequence that the text holds more than once.  Null, empty
    and blank texts measure 0 and fail few_words.  Repeated rows and null ids
    give one row each; other columns of docs are ignored.
    """
    return _ledger(docs, F.col(id_column), text_column).withColumnRenamed("row", id_column)


def passing_documents(docs: DataFrame, policy: str = "v1", text_column: str = "text") -> DataFrame:
    """The rows of docs that pass a policy, with all their columns as they are."""
    return _ledger(docs, F.struct("*"), text_column).where(passes(policy)).select("row.*")


def passes(policy: str = "v1") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it rejects.

    The ledger is first counted by mask, so at most one row per combination of
    failures goes on."""
    chosen = mask(POLICIES[policy])
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(chosen)).alias("failed")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]))
    return (
        counts.select("failed", "count", F.explode(rules).alias("r"))
        .groupBy("r.rule").agg(
            F.sum(F.when(F.expr("failed & r.bit") != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.expr("failed = r.bit"), F.col("count")).otherwise(0)).alias("n_rejected_alone")))
