"""Small made-up documents for the tests: invented words, no real text."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, id long, row string, key string, n_words long, size long, component_id long, part int, version long"


def words(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    """n invented words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeioustnrl") for _ in range(2)) + str(rng.randrange(vocabulary)) for _ in range(n)]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Rows (doc_id, text[, source]) with further columns whose names the operators use themselves."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "s", 7, "row", "key", -1, -2, -3, 0, 9) for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(partitions)


ODD = [
    (900, None), (901, ""), (902, " \n\t "), (903, "word"), (904, "two words"),
    (905, " ".join(words(5, 30_000))),                     # a very long text
    (906, "x" * 200_000), (907, "é ü 中文 \U0001f600 <|endoftext|>"),
    (None, None), (None, "a text without an id"),
]
