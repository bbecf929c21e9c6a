"""Words of many texts at once, as arrays over the UTF-8 bytes of an Arrow batch.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  No Python string is made per word:
positions and 64-bit hashes of all words of a slice of texts come from a few
passes over the byte buffer, so a task needs memory for one slice, however
many texts it reads.  A text larger than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.Generator(np.random.PCG64(0x5EED))
_BYTE_VALUE = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]

_BASE = 0x9E3779B97F4A7C13  # odd, 3 modulo 8: low powers of two never divide it out
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest slice needed so far."""

    def __init__(self, base: int) -> None:
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), 1 << 64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_BASE_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each values[start:end], equal for equal content wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _POWERS.upto(len(values)), out=sums[1:])
    h = (sums[ends] - sums[starts]) * _INVERSES.upto(len(values) + 1)[starts]
    return mix(h + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """All words of one slice of texts, in text order."""

    data: np.ndarray     # the texts' bytes
    bounds: np.ndarray   # bytes of text i: data[bounds[i]:bounds[i + 1]]
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    first: np.ndarray    # words of text i: first[i] .. first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Which text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One hash per word; with lower, A-Z count as a-z."""
        return span_hashes((_BYTE_VALUE_LOWER if lower else _BYTE_VALUE)[self.data], self.starts, self.ends)

    def beginnings(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(word, hash of its first n bytes) of every word of at least n bytes; A-Z count as a-z."""
        at = np.flatnonzero(self.ends - self.starts >= n)
        return at, span_hashes(_BYTE_VALUE_LOWER[self.data], self.starts[at], self.starts[at] + n)

    def runs(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of n consecutive words that lies in one text."""
        last = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(len(hashes)) + n <= last)
        return at, span_hashes(hashes, at, at + n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binaries) and their bounds; a null has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer is not None and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


def split_words(texts: pa.Array, separators: np.ndarray = SPACE) -> Words:
    """Find the words of every text: runs of bytes that separators (a flag per byte) leaves out."""
    data, bounds = text_bytes(texts)
    inside = ~separators[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    cuts = bounds[:-1][np.diff(bounds) > 0]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[bounds[1:][np.diff(bounds) > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold at most limit bytes, or are one text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def first_of_each(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys (hashes) of several owners: which entries are the first with their owner and
    key, and how often each entry's key occurs with its owner."""
    both = mix(keys + (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
    order = np.argsort(both, kind="stable")
    new = np.ones(len(both), bool)
    new[1:] = both[order[1:]] != both[order[:-1]]
    group = np.cumsum(new) - 1
    first = np.zeros(len(both), bool)
    first[order[new]] = True
    times = np.empty(len(both), np.int64)
    times[order] = np.bincount(group, minlength=0)[group] if len(both) else 0
    return first, times
