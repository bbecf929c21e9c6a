from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark import SparkFiles

from gridmetrics.llm.bpe import decode_ids, encode_texts, frequent_words, share_lexicon
from gridmetrics.llm.lexicon import Lexicon, automaton, compile_lexicon, open_lexicon
from tests.llm.made_up import ODD, documents

tokenizers = pytest.importorskip("tokenizers")

PIECES = ["a", "the", " the", "'ll", "'", "'re", " ", " ", "  ", "\n", "\t", "1", "42", "é", "ß", " ", "　", "<|endoftext|>", "<|", "!", "?!",
          "中文", "\U0001f600", "\x85", "\x1c", "\x00", "tion", "ing", "QX", "́", "՘", "zzzz"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_same_ids_as_the_tokenizers_library_and_back(spark, vocabulary):
    rng = random.Random(2)  # deliberately odd texts, made up for the test
    rows = ODD + [(i, "".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 60)))) for i in range(800)] + [(1000, "ab" * 3000), (1000, "ab" * 3000)]
    lexicon = share_lexicon(spark, vocabulary)
    encoded = encode_texts(documents(spark, rows), lexicon)
    reference = tokenizers.Tokenizer.from_file(vocabulary)
    found = sorted((r.doc_id or -1, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in encoded.collect())
    wanted = [reference.encode(t or "", add_special_tokens=False).ids for _, t in rows]
    assert found == sorted((i or -1, len(ids), ids) for (i, _), ids in zip(rows, wanted))
    texts = sorted((r.doc_id or -1, r.text) for r in decode_ids(encoded, lexicon).collect())
    assert texts == sorted((i or -1, t or "") for i, t in rows)
    assert encode_texts(documents(spark, rows).where("false"), lexicon).count() == 0


def test_automaton_numbers_words_in_order():
    words = sorted({b"a", b"tap", b"taps", b"top", b"tops", b"stop", b"stops", "é".encode()})
    tables = automaton(words)
    empty = {k: np.zeros(1, np.int64) for k in ("pairs", "ranks", "byte_id", "byte_of")}
    machine = Lexicon(tables | empty, {})
    assert machine.numbers([*words, b"t", b"tapsy", b"", b"zz"]).tolist() == [*range(len(words)), -1, -1, -1, -1]
    assert len(tables["finals"]) < len({w[:i] for w in words for i in range(len(w) + 1)})  # endings are shared


def test_words_of_the_automaton_have_their_merged_ids(vocabulary):
    tables, special = compile_lexicon(vocabulary, ("unbelievable", " frequently"))
    machine = Lexicon(tables, special)
    words = [b"the", b" the", b"unbelievable", b" frequently", "é".encode()]
    assert (machine.numbers(words) >= 0).all()
    assert machine.encode(words) == machine.merge(words)


def test_frequent_words_are_looked_up_and_change_no_id(spark, vocabulary):
    made_up = "Zwolfington"  # a word of several tokens
    docs = documents(spark, [(i, f"The {made_up} of {i} and the {made_up}, once{i}") for i in range(50)] + ODD)
    words = frequent_words(docs)
    assert f" {made_up}" in words and " once7" not in words and len(frequent_words(docs, most=3)) == 3
    with_words, plain = share_lexicon(spark, vocabulary, words), share_lexicon(spark, vocabulary)
    lexicons = [open_lexicon(SparkFiles.get(name)) for name in (with_words, plain)]
    assert [m.numbers([f" {made_up}".encode()])[0] >= 0 for m in lexicons] == [True, False]
    assert sorted(encode_texts(docs, with_words).collect(), key=repr) == sorted(encode_texts(docs, plain).collect(), key=repr)
    assert frequent_words(docs.where("false")) == ()
