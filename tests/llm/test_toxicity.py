from __future__ import annotations

import random

from gridmetrics.llm.toxicity import GRAMMAR, clause_score, score_toxicity, train
from tests.llm.made_up import ODD, documents, words


def score(symbols: str, weight: float = 2.0) -> float:
    names = {"I": "insult", "H": "harm", "Y": "target", "W": "intent", "N": "negation", "R": "report", ".": "other"}
    return clause_score([names[s] for s in symbols], [weight if s == "I" else 1.0 for s in symbols])


def test_clauses_are_judged_as_a_whole():
    assert score("...") == score("Y.N") == score("H..") == 0
    assert score(".I.") == 2
    assert score("Y.I") > score("..I") > score("R.I") > 0   # aimed at someone; reported
    assert score("..I") > score("N.I") and score("N....I") == score(".....I")  # a denial reaches three words on
    assert score("WHY") > 0 and score("WHY") > score("NWHY")
    assert score("II") == 2 * score("I")
    assert GRAMMAR.states == 1 * 3 * 2 * 5 * 3


def labelled(n: int, seed: int) -> list[tuple]:
    """Invented texts; the toxic ones hold words that begin with a made-up insult."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        text = words(seed * 10_000 + i, rng.randrange(20, 200))
        toxic = rng.random() < 0.15
        if toxic:
            for _ in range(rng.randrange(1, 6)):
                text.insert(rng.randrange(len(text)), rng.choice(["Blargface,", "blargish", "snorkwit.", "SNORKWITS"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_learns_and_holds_out(spark):
    seen = spark.createDataFrame([(t, int(x)) for _, t, x in labelled(900, 1)] + [(None, None), ("", 0), (None, 0)], "text string, toxic int")
    model = train(seen)
    fresh = labelled(400, 2)
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, [r[:2] for r in fresh]), model).collect()}
    assert sum((scores[i] >= 0.5) == x for i, _, x in fresh) >= 0.97 * len(fresh)
    odd = score_toxicity(documents(spark, ODD + ODD), model).collect()
    assert len(odd) == 2 * len(ODD) and all(0 <= r.score < 0.5 for r in odd)


def test_one_sided_labels(spark):
    model = train(spark.createDataFrame([("a b", 0)] * 5, "text string, toxic int"))
    assert all(r.score < 0.5 for r in score_toxicity(documents(spark, ODD), model).collect())
    nothing = train(spark.createDataFrame([], "text string, toxic int"))
    assert all(0 <= r.score <= 1 for r in score_toxicity(documents(spark, ODD), nothing).collect())
