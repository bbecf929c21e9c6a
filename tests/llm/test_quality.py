from __future__ import annotations

from gridmetrics.llm.quality import POLICIES, RULES, ablations, mask, passes, passing_documents, quality_ledger
from tests.llm.made_up import ODD, documents, words


def test_measures_by_hand(spark):
    rows = [(1, "a b c\na b c\n#1 *\n\n \n#1 *\nÄé &x"), (2, "a b a b a"), (3, "x\ny\nx"), (4, "x \nx")]
    found = {r.doc_id: r for r in quality_ledger(documents(spark, rows)).collect()}
    one = found[1]
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_lines, one.n_dup_lines, one.n_repeat_words) == (12, 16, 5, 5, 2, 6)
    assert found[2].n_repeat_words == 5  # "a b a" occurs twice, overlapping
    assert (found[3].n_dup_lines, found[4].n_dup_lines) == (1, 0)  # "x " and "x" differ


def test_policies_read_the_same_ledger(spark):
    good = " ".join(words(1, 80))
    rows = [(1, good), (2, "too short"), (3, good.replace(" ", "### ")), (4, " ".join(words(2, 5) * 20)), (5, good.upper() + "!")]
    ledger = quality_ledger(documents(spark, rows)).cache()
    kept = {policy: {r.doc_id for r in ledger.where(passes(policy)).collect()} for policy in POLICIES}
    assert kept == {"base": {1, 3, 5}, "v1": {1}}
    effect = {r.rule: (r.n_failed, r.n_rejected_alone) for r in ablations(ledger).collect()}
    assert effect["few_words"] == (1, 1) and effect["symbols"] == (1, 1) and effect["capitals"] == (1, 1)
    assert set(effect) == set(RULES)
    assert mask(("few_words", "symbols")) == 0b101


def test_odd_rows(spark):
    docs = documents(spark, ODD * 2)
    ledger = quality_ledger(docs)
    assert ledger.count() == 2 * len(ODD)
    assert {r.n_words for r in ledger.where("doc_id < 903").collect()} == {0}
    kept = passing_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {905}
    assert passing_documents(docs.where("false")).count() == 0
