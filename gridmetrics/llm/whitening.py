"""Whitening of embeddings through bit-sliced sums of products.

Entries are rounded down to steps of 1/64.  Within a batch, every dimension's steps
are shifted to start at 0 and cut into bit planes, each packed across the rows into
64-bit words.  The rows in which bit a of one dimension and bit b of another are both
set are counted by AND and popcount; weighted by 2^(a+b) these counts are the exact
sums of products.  All sums stay whole numbers until the covariance is divided out, so
it doesn't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64  # steps per unit
LARGEST = 1 << 40  # steps; sums of products of larger entries may not fit the 38 digits of a decimal


@dataclass(frozen=True)
class Whitening:
    """What `fit_whitening` learned from n vectors: `sums` of their steps per dimension, and
    components (one column each) by falling variance, in steps squared."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _steps(vectors: pa.Array) -> np.ndarray:
    """floor(64 * entry) of every vector, one row each."""
    lengths = np.unique(vectors.value_lengths())
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {lengths.tolist()}")
    steps = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    if np.abs(steps).max() > LARGEST:
        raise ValueError(f"entries beyond {LARGEST // STEPS} can't be summed exactly")
    return steps.astype(np.int64).reshape(len(vectors), -1)


def products(rows: np.ndarray) -> np.ndarray:
    """Sums over the rows of every product of two columns, as Python integers.

    rows holds non-negative whole numbers."""
    bits = max(1, int(rows.max()).bit_length())
    n, columns = rows.shape
    planes = np.stack([(rows >> k) & 1 for k in range(bits)]).astype(np.uint8)       # bit, row, column
    packed = np.packbits(planes.transpose(0, 2, 1), axis=2)                           # bit, column, eight rows
    packed = np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8)))
    words = np.ascontiguousarray(packed).view(np.uint64).reshape(bits * columns, -1)
    both = np.zeros((len(words), len(words)), np.int64)
    for k, plane in enumerate(words):
        if plane.any():
            both[k, k:] = np.bitwise_count(plane & words[k:]).sum(axis=1, dtype=np.int64)
    both = np.maximum(both, both.T).reshape(bits, columns, bits, columns)
    weights = np.array([1 << k for k in range(bits)], np.int64 if 2 * bits + n.bit_length() < 62 else object)
    return sum(w * (weights[:, None, None] * both[:, :, b]).sum(axis=0) for b, w in enumerate(weights)).astype(object)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row count, sums and sums of products of a task's vectors: entry (i, j) for the product of
    columns i <= j, where column 0 is 1 in every row.  width is the vectors' length."""
    total = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        steps = _steps(batch.column("vector"))
        low = steps.min(axis=0)
        sums = products(np.column_stack([np.ones(len(steps), np.int64), steps - low]))
        low = low.astype(object)
        sums[1:] += np.multiply.outer(low, sums[0])  # back from shifted steps, first one factor, then the other
        sums[:, 1:] += np.multiply.outer(sums[:, 0], low)
        total = sums if total is None else total + sums
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), len(total) - 1, np.int32)), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], ["width", "i", "j", "total"])


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def fit_whitening(vectors: DataFrame, column: str = "embedding", most: int = 32) -> Whitening:
    """Learn up to `most` components from every usable vector of the table.

    Null or empty vectors, and those with null or non-finite entries, are left out.
    Repeated rows count each.  Directions in which the vectors don't vary are no
    components, so an empty table, or one of equal vectors, has none.  Vectors of
    different lengths are an error.  What comes back to the driver grows with the
    square of the vectors' length, not with their number.
    """
    parts = _usable(vectors, column).select(F.col(column).alias("vector")).mapInArrow(_scatter, "width int, i int, j int, total decimal(38, 0)")
    rows = parts.groupBy("width", "i", "j").agg(F.sum("total").alias("total")).collect()
    widths = sorted({r.width for r in rows}) or [0]
    if len(widths) > 1:
        raise ValueError(f"vectors of different lengths: {widths}")
    found, width = {(r.i, r.j): int(r.total) for r in rows}, widths[0]
    n = found.get((0, 0), 0)
    sums = [found[0, j] for j in range(1, width + 1)]
    scatter = np.array([[n * found[min(i, j), max(i, j)] - sums[i - 1] * sums[j - 1] for j in range(1, width + 1)]
                        for i in range(1, width + 1)], object).reshape(width, width)
    covariance = (scatter / (n * n or 1)).astype(np.float64)  # whole numbers up to here
    variances, components = np.linalg.eigh(covariance)
    variances, components = variances[::-1], components[:, ::-1]
    varied = variances > width * np.finfo(np.float64).eps * max(variances, default=0)
    chosen = np.flatnonzero(varied)[:most]
    variances, components = variances[chosen], components[:, chosen]
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(chosen))).max(initial=0)
    return Whitening(n, tuple(sums), components, variances, variances / (np.trace(covariance) or 1), float(error))


def _project(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    sums = np.array(model.sums, object)
    means = np.array([s // model.n for s in model.sums], np.int64)
    rest = np.array([(s % model.n) / model.n for s in model.sums])
    scaled = model.components / np.sqrt(model.variances)
    for batch in batches:
        if batch.num_rows == 0:
            continue
        steps = _steps(batch.column("vector"))
        values = ((steps - means) - rest) @ scaled
        near = steps - means  # n * x - S = n * near - left, with both factors small enough for exact sums
        left = (sums - model.n * means.astype(object))
        squares = (near.astype(object) ** 2).sum(axis=1) if np.abs(near).max() > 1 << 24 else (near * near).sum(axis=1).astype(object)
        cross = near.astype(object) @ left if np.abs(near).max() * model.n > 1 << 50 else (near @ left.astype(np.int64)).astype(object)
        deviation = model.n**2 * squares - 2 * model.n * cross + int((left**2).sum())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(deviation.tolist(), pa.decimal128(38, 0)),
             pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())],
            ["id", "deviation", "whitened"])


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(id, deviation, whitened) of every usable vector; whitened has one entry per component.

    deviation is the squared distance from the mean in steps, times n squared, exactly.
    Repeated rows and null ids give one row each; other columns are ignored.  A model
    without components gives no rows."""
    id_type = vectors.schema[id_column].dataType.simpleString()
    usable = _usable(vectors, column) if len(model.variances) else vectors.limit(0)
    return usable.select(F.col(id_column).alias("id"), F.col(column).alias("vector")).mapInArrow(
        partial(_project, model=model), f"id {id_type}, deviation decimal(38, 0), whitened array<double>").withColumnRenamed("id", id_column)
