from __future__ import annotations

import os
import tempfile

import pytest

from gridmetrics.llm.bpe import decode_ids, share_lexicon
from gridmetrics.sources.store import shared_root
from tests.llm.made_up import ODD, words

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_from_documents_to_tokens(spark):
    """Made-up documents: distinct ones, near copies, rejected ones and one with a made-up phone number."""
    texts = {i: " ".join(words(i, 120)) for i in range(40)}
    rows = [(i, t, ["a", "b"][i % 2]) for i, t in texts.items()]
    rows += [(100 + i, texts[i] + " more", "a") for i in range(10)]                     # near copies
    rows += [(200, "too short", "a"), (201, "same words " * 90, "b"), (202, " ".join(words(77, 90)) + " call 555-123-4567", "b")]
    rows += [(i, t, "odd") for i, t in ODD if i != 905]
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")

    root = shared_root(spark).removeprefix("file:")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    tokens = corpus_pipeline.run(spark, folder)
    assert [d.rsplit("-", 1)[0] for d in set(os.listdir(root)) - before] == ["tokens"]  # nothing else is left

    kept = {r.doc_id for r in tokens.collect()}
    assert kept <= {*range(40), 202} and len(kept) > 20
    lexicon = share_lexicon(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = {r.doc_id: r.text for r in decode_ids(tokens, lexicon).collect()}
    assert all(decoded[i] == texts[i] for i in kept - {202})
    assert 202 not in kept or "555-123-4567" not in decoded[202]
