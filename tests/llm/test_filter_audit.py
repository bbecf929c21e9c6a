from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from gridmetrics.llm.filter_audit import audit_filters
from tests.llm.made_up import ODD, documents, words

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _brute_force(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """Apply every order of the filters to every document, one after another."""
    first: dict[str, int] = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    fails = []
    for doc_id, text, _ in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({f for f, failed in {
            "A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": text in first and (doc_id is None or first[text] < doc_id)}.items() if failed})
    out = defaultdict(lambda: [0] * 7)
    for part in {p or "" for _, _, p in rows}:
        members = [(i, f) for (i, _, p), f in zip(rows, fails) if (p or "") == part]
        total = defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                total[name] += len(gone)
                marks = [labels.get(i, (None, None)) for i in gone]
                failing = [f for _, f in members if name in f]
                out[part, order, step][:6] = [len(left), len(gone), len(failing) - len(gone), sum(f == {name} for f in failing),
                                              sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)]
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                out[part, order, step][6] = total[name]
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_as_applied_one_by_one(spark):
    long = " ".join(words(1, 80))
    texts = [long, long, long + " #", "SHOUTED " * 60, "one two " * 40, "few words", long.upper(), " ".join(words(2, 60)) + " | A", None, ""]
    rows = [(i, texts[i % len(texts)], ["a", "b", None][i % 3]) for i in range(60)] + [(7, texts[7], "b"), (7, texts[7], "b"), (99, "clean " + long, "only clean")]
    rows += [(i, t, "odd") for i, t in ODD]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 60, 2)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (2, 0, 0)], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows).withColumn("entry", F.lit(1)).withColumn("before", F.lit("A"))
    result = audit_filters(docs, table).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in result} == _brute_force(rows, labels)
    assert len(result) == 5 * 600


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(documents(spark, ODD).where("false"), labels).collect() == []
