from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from gridmetrics.llm.mixing import _multipliers, mix_sources, mixed_documents, source_targets
from tests.llm.made_up import ODD, documents


def shared_out(totals: dict, weights: tuple = (1, 2, 3), most: int = 3) -> dict:
    """Targets by repeating: share by weight, cut what is too much, share the excess again."""
    names = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    cut: set = set()
    while True:
        left = sum(totals.values()) - sum(most * totals[s] for s in cut)
        open_weight = sum(weight[s] for s in names if s not in cut)
        target = {s: most * totals[s] if s in cut else left * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in cut and target[s] > most * totals[s]}
        if not over:
            return target
        cut |= over


def corpus() -> list[tuple]:
    rng = random.Random(8)
    sources = [("big", 400), ("Zoo", 60), ("a", 50), (None, 40), ("é", 30), ("tiny", 3), ("two", 2)]
    rows, i = [], 0
    for source, n in sources:
        for _ in range(n):
            rows.append((i, "w " * int(rng.lognormvariate(3, 1)), source))
            i += 1
    return rows


def test_targets_and_words_taken(spark):
    rows = corpus()
    totals: dict = {}
    for _, text, source in rows:
        totals[source] = totals.get(source, 0) + len(text.split())
    expected = shared_out(totals)
    found = mix_sources(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for source, total in totals.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {total}
        assert all(math.isclose(r.target, expected[source], rel_tol=1e-9) for r in own)
        assert all(0 <= r.copies <= 3 for r in own)
        assert abs(sum(r.copies * r.size for r in own) - expected[source]) <= max(3, 0.02 * expected[source])
    assert sorted(found) == sorted(mix_sources(documents(spark, rows, 5)).collect())


def test_rates_solve_the_balancing_problem(spark):
    sizes = spark.createDataFrame([("a", s) for s in (1, 5, 9, 40)] + [("b", s) for s in (3, 3, 80)] + [("c", 200)], "source string, size long")
    targets = source_targets(sizes)
    for r in _multipliers(sizes, targets, 3).collect():
        own = [x.size for x in sizes.where(f"source = '{r.source}'").collect()]
        if r.target < 3 * r.words:
            taken = sum(s * min(3, math.exp(r.a * s / r.unit)) for s in own)
            assert math.isclose(taken, r.target, rel_tol=1e-5)


def test_a_source_without_words_is_not_gathered(spark):
    rows = [(i, " ", "blank") for i in range(400)] + [(400 + i, "some words", "s") for i in range(4)]
    found = mix_sources(documents(spark, rows, 4)).where("source = 'blank'").withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 400 and {(r.copies, r.source_size, r.target) for r in found} == {(1, 0, 0.0)}
    assert len({r.task for r in found}) > 1


def test_odd_rows(spark):
    rows = [(*r, None) for r in ODD] + [(1, "one two three", "s"), (1, "one two three", "s"), (2, "", "empty source")]
    docs = documents(spark, rows)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    assert all(r.copies == 1 for r in found if r.size == 0)
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs.where("false")).count() == 0
