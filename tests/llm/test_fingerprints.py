from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from gridmetrics.llm.fingerprints import changed_paragraphs, fingerprint, likeness
from tests.llm.made_up import ODD, documents, words

TEXT = "\n\n".join("\n".join(" ".join(words(10 * s + p, 40)) for p in range(4)) for s in range(3))


def compared(spark, pairs: list[tuple]) -> list:
    df = spark.createDataFrame(pairs, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return df.select("a", "b", likeness(F.col("a"), F.col("b")).alias("like"), changed_paragraphs(F.col("a"), F.col("b")).alias("changed")).collect()


def test_edits_are_located(spark):
    lines = TEXT.split("\n")
    edited = "\n".join([*lines[:6], "another paragraph", *lines[7:]])  # section 2, paragraph 2
    same, edit, other, spaces = compared(spark, [(TEXT, TEXT), (TEXT, edited), (TEXT, " ".join(words(99, 400))), (TEXT, TEXT + " ")])
    assert same.a == same.b and same.like == 1 and same.changed == []
    assert [tuple(c) for c in edit.changed] == [(2, 2)] and 0.85 < edit.like < 1
    assert other.like == 0 and len(other.changed) == 12
    assert spaces.a != spaces.b


def test_likeness_grows_with_what_two_texts_share(spark):
    found = compared(spark, [(TEXT, TEXT[:len(TEXT) * k // 10]) for k in range(1, 11)])
    scores = [r.like for r in found]
    assert scores == sorted(scores) and scores[0] < 0.3 and scores[-1] == 1


def test_texts_without_spaces(spark):
    rng = random.Random(6)  # made-up characters, no real text
    han, base64 = ("".join(rng.choice(a) for _ in range(1200)) for a in ([chr(c) for c in range(0x4E00, 0x9FA0)], string.ascii_letters + string.digits))
    for text in (han, base64):
        start, inside, other = compared(spark, [(text[:1000], text[:900] + text[1100:]), (text[:1000], text[:500] + "x" + text[500:1000]), (text[:500], text[600:1100])])
        assert start.like > 0.8 and inside.like > 0.9 and other.like < 0.1


def test_odd_rows(spark):
    docs = documents(spark, ODD + ODD).withColumn("print", fingerprint(F.col("text")))
    found = docs.select("doc_id", "text", "print").distinct().collect()
    assert len({r.print for r in found}) == len({r.text or "" for r in found})
    assert docs.where("false").count() == 0
