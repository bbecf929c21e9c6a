from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from gridmetrics.llm.whitening import fit_whitening, products, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, id string, vector string"


def _table(spark, rows, partitions=3):
    """Vectors with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, 1, "x", "y") for i, v in rows], SCHEMA).repartition(partitions)


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(1)
    for top in (2, 100, 1 << 33, 1 << 40):
        rows = rng.integers(0, top, (131, 5))
        exact = [[sum(int(a) * int(b) for a, b in zip(rows[:, i], rows[:, j])) for j in range(5)] for i in range(5)]
        assert products(rows).tolist() == exact


def test_whitened_vectors_against_exact_sums(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf"), 0.0, 0.0, 0.0, 0.0, 0.0]]
    rows = [*enumerate(vectors), (5, vectors[5]), (None, vectors[6]), *((1000 + k, v) for k, v in enumerate(odd))]
    table = _table(spark, rows)
    model = fit_whitening(table, most=4)
    kept = [(i, np.floor(np.float64(v) * 64).astype(int).tolist()) for i, v in rows[:302]]
    n = len(kept)
    sums = [sum(x[d] for _, x in kept) for d in range(6)]
    covariance = np.array([[float(Fraction(sum(x[a] * x[b] for _, x in kept), n) - Fraction(sums[a] * sums[b], n * n)) for b in range(6)] for a in range(6)])
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert (model.n, list(model.sums)) == (n, sums)
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-9) and model.identity_error < 1e-9

    found = whiten(table, model).collect()
    exact = sorted((i if i is not None else -1, sum((n * x[d] - sums[d]) ** 2 for d in range(6))) for i, x in kept)
    assert sorted((r.vec_id if r.vec_id is not None else -1, int(r.deviation)) for r in found) == exact
    white = np.array([r.whitened for r in found])
    assert np.allclose(white.mean(axis=0), 0, atol=1e-9) and np.allclose(white.T @ white / n, np.eye(4), atol=1e-9)


def test_tables_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [0.5, 0.25])], [(1, [0.5, 0.25])] * 3):
        model = fit_whitening(_table(spark, rows))
        assert len(model.variances) == 0 and whiten(_table(spark, rows), model).collect() == []
    flat = _table(spark, [(1, [0.0, 1.0]), (2, [1.0, 1.0])])  # varies in one direction only
    assert sorted(abs(r.whitened[0]) for r in whiten(flat, fit_whitening(flat)).collect()) == [1.0, 1.0]


def test_large_entries_stay_exact(spark):
    rows = [(1, [3e7, 1.0]), (2, [-3e7, 2.0]), (3, [0.0, 5.0])]
    found = {r.vec_id: int(r.deviation) for r in whiten(_table(spark, rows), fit_whitening(_table(spark, rows))).collect()}
    steps = {i: [int(x * 64) for x in v] for i, v in rows}
    sums = [sum(x[d] for x in steps.values()) for d in range(2)]
    assert found == {i: sum((3 * x[d] - sums[d]) ** 2 for d in range(2)) for i, x in steps.items()}


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(Exception, match="different lengths"):
        fit_whitening(_table(spark, [(1, [0.5]), (2, [0.5, 1.0])]))
