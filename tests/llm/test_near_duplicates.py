from __future__ import annotations

import random

from pyspark.sql import functions as F

from gridmetrics.llm.components import connected_components
from gridmetrics.llm.near_duplicates import near_duplicates, without_near_duplicates
from tests.llm.made_up import ODD, documents, words


def shingle_set(text: str | None, n: int) -> frozenset:
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(zip(*(found[i:] for i in range(n)))) if len(found) >= n else frozenset([tuple(found)] if found else [])


def brute_force(rows: list[tuple], n: int, percent: int) -> dict:
    sets = {i: shingle_set(t, n) for i, t in rows}
    component = {i: i for i in sets}

    def find(i: int) -> int:
        while component[i] != i:
            i = component[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                component[y] = x
    return {i: find(i) for i in sets}


def edited(text: list[str], share: float, rng: random.Random) -> str:
    return " ".join(f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in text)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(words(i, 60))) for i in range(40)]
    for group, size in enumerate((2, 5, 80)):
        base = words(500 + group, 120)
        rows += [(1000 * (group + 1) + i, edited(base, rng.choice((0.0, 0.02, 0.05, 0.08)), rng)) for i in range(size)]
    rows += [(5000, "One two"), (5001, "one TWO"), (5002, "one"), (5003, "one"), (5004, ""), (5005, None)]
    for n in (2, 5):
        found = near_duplicates(documents(spark, rows), shingle_words=n).collect()
        assert {r.doc_id: r.component_id for r in found} == brute_force(rows, n, 80)
        assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingle_set(t, n)) for i, t in rows}
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(139, 90), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{i: 0 for i in range(51)}, **{i: 90 for i in (90, *range(100, 140))}}


def test_odd_rows(spark):
    rows = ODD + [(903, "word"), (910, "word")]
    docs = documents(spark, rows)
    assert near_duplicates(docs).count() == len(rows)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.where("doc_id is not null").collect())
    assert ids == [r[0] for r in ODD if r[0] is not None]  # one of 903, its copy and 910
    assert kept.where(F.col("doc_id").isNull()).count() == 2
    assert near_duplicates(docs.where("false")).count() == 0
