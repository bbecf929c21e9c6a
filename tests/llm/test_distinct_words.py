from __future__ import annotations

import os
import random

import numpy as np
import pytest

from gridmetrics.llm.distinct_words import PATTERN, decode_tokens, encode_by_distinct_words, merge, read_ranks, share_ranks
from tests.llm.made_up import ODD, documents
from tests.llm.test_bpe import PIECES

tiktoken = pytest.importorskip("tiktoken")


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _library(ranks: dict[bytes, int]):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("slice_bytes", [1 << 25, 4000])
def test_same_ids_as_the_library_and_back(spark, ranks_file, slice_bytes):
    rng = random.Random(3)  # deliberately odd texts, made up for the test
    rows = ODD + [(i, "".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 60)))) for i in range(800)] + [(1000, "ab" * 3000)] * 2
    docs, ranks = documents(spark, rows), share_ranks(spark, ranks_file)
    encoded = encode_by_distinct_words(docs.withColumn("tokens", docs.text).withColumn("slice", docs.doc_id), ranks, slice_bytes=slice_bytes)
    library = _library(read_ranks(ranks_file))
    found = sorted((r.doc_id or -1, r.n_tokens, np.frombuffer(r.tokens, "<u4").tolist()) for r in encoded.collect())
    wanted = [library.encode_ordinary(t or "") for _, t in rows]
    assert found == sorted((i or -1, len(ids), ids) for (i, _), ids in zip(rows, wanted))
    decoded = decode_tokens(encoded, ranks)
    assert decoded.columns == ["doc_id", "n_tokens", "decoded"]
    assert sorted((r.doc_id or -1, r.decoded.decode()) for r in decoded.collect()) == sorted((i or -1, t or "") for i, t in rows)


def test_empty_table(spark, ranks_file):
    ranks = share_ranks(spark, ranks_file)
    assert decode_tokens(encode_by_distinct_words(documents(spark, ODD).where("false"), ranks), ranks).collect() == []


def test_merging_takes_the_lowest_rank_first_from_the_left():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"aa": 258, b"aab": 259, b"abc": 260}
    library = _library(ranks)
    rng = random.Random(4)
    for word in ["aaaa", "aaab", "abcbc", *("".join(rng.choice("abc") for _ in range(rng.randrange(1, 40))) for _ in range(500))]:
        assert merge(word.encode(), ranks) == library.encode_ordinary(word)
