"""Toxicity scores from a weighted finite-state grammar of clauses.

Words are read as symbols: insult, harm, target, intent, negation, report or other.
Five small transducers follow a clause symbol by symbol and give weights:

* insult      an abusive word counts its learned weight;
* threat      an intention or a target together with a harmful act;
* target      abuse aimed at someone counts more;
* negation    a denied insult or threat counts less;
* report      what somebody else is said to have said counts less.

They are composed into one machine, so a clause is judged as a whole and not by its
words.  The abusive words are learned from labelled texts, as word beginnings that occur
in toxic ones far more often than chance allows; a logistic curve, fitted on other
labelled texts, turns the sum of a document's clauses into a score from 0 to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.words import Words, first_of_each, slices, span_hashes, split_words

TRAINING_TEXTS = 30_000   # labelled texts that the lexicon and the curve are learned from, at most (about)
BEGINNINGS = range(3, 13)  # lengths in bytes

# Small closed word classes, in English, German, French and Spanish.
CLASSES = {
    "target": """you your yours yourself u ur he him his she her they them their these those people everyone
        du dich dir dein deine ihr euch sie ihn ihnen tu te toi ton ta vous votre ils elles eux tú tus usted ustedes ellos ellas""",
    "intent": """will shall would should must gonna going want wanna let werde wirst wird soll sollte muss will
        vais va veux doit devrait voy vas quiero debe debería""",
    "negation": """not no never none nobody neither nor without isn't aren't wasn't don't doesn't didn't won't can't cannot
        nicht kein keine nie niemals ohne ne pas jamais aucun sans nunca jamás ningún sin""",
    "report": """said says say told tells wrote writes called calls asked claimed claims reported quoted according
        sagte sagt schrieb nannte behauptet laut dit disait écrit selon dijo dice escribió llamó según""",
    "harm": """kill kills hurt hurts beat stab shoot strangle burn hang destroy punish rape murder
        töten umbringen schlagen erschießen tuer frapper brûler matar golpear quemar""",
}
SYMBOLS = ("other", "insult", *CLASSES)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), ord("'"), *range(0x80, 256)]] = True
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?;:\n", np.uint8))


@dataclass(frozen=True)
class Transducer:
    """States from 0; moves (state, symbol) -> (state, strength, factor), where symbols without a
    move leave the state as it is.  A clause's strengths add up and its factors multiply."""

    states: int
    moves: dict[tuple[int, str], tuple[int, float, float]]


INSULT = Transducer(1, {(0, "insult"): (0, 1.0, 1.0)})  # times the word's own weight
THREAT = Transducer(3, {
    (0, "intent"): (1, 0.0, 1.0), (0, "harm"): (2, 0.0, 1.0),
    (1, "harm"): (2, 1.0, 1.0), (2, "target"): (0, 1.0, 1.0)})
TARGET = Transducer(2, {(0, "target"): (1, 0.0, 1.25)})
NEGATION = Transducer(5, {
    **{(s, "negation"): (3, 0.0, 1.0) for s in range(4)},
    **{(s, "other"): (s - 1, 0.0, 1.0) for s in (1, 2, 3)},   # a denial reaches three words on
    **{(s, a): (4, 0.0, 0.5) for s in (1, 2, 3) for a in ("insult", "harm")}})
REPORT = Transducer(3, {(0, "report"): (1, 0.0, 1.0), **{(1, a): (2, 0.0, 0.6) for a in ("insult", "harm")}})


def compose(*machines: Transducer) -> Transducer:
    """One machine that follows all of them at once: its states are their states' combinations."""
    combined = {c: i for i, c in enumerate(product(*(range(m.states) for m in machines)))}
    moves = {}
    for state, number in combined.items():
        for symbol in SYMBOLS:
            steps = [m.moves.get((s, symbol), (s, 0.0, 1.0)) for m, s in zip(machines, state)]
            move = (combined[tuple(s for s, _, _ in steps)], sum(a for _, a, _ in steps), math.prod(f for _, _, f in steps))
            if move != (number, 0.0, 1.0):
                moves[number, symbol] = move
    return Transducer(len(combined), moves)


GRAMMAR = compose(INSULT, THREAT, TARGET, NEGATION, REPORT)


def clause_score(symbols: list[str], weights: list[float], grammar: Transducer = GRAMMAR) -> float:
    """The grammar's weight for one clause; weights holds each word's own weight."""
    state, strength, factor = 0, 0.0, 1.0
    for symbol, weight in zip(symbols, weights):
        state, add, times = grammar.moves.get((state, symbol), (state, 0.0, 1.0))
        strength += add * weight
        factor *= times
    return strength * factor


def _hash_words(words: list[str]) -> np.ndarray:
    found = split_words(pa.array([w.lower() for w in words]), ~_LETTER)
    return found.hashes(lower=True)


def _class_codes(hashes: np.ndarray) -> np.ndarray:
    """The symbol number of each word by the closed classes; 0 for other words."""
    codes = np.zeros(len(hashes), np.int64)
    for number, symbol in enumerate(SYMBOLS):
        if symbol in CLASSES:
            codes[np.isin(hashes, _hash_words(CLASSES[symbol].split()))] = number
    return codes


def _insults(words: Words, lexicon: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Each word's learned weight, 0 for harmless ones.  lexicon: length -> (hashes in order, weights)."""
    found = np.zeros(len(words.starts))
    for n, (known, weights) in lexicon.items():
        at, hashes = words.beginnings(n)
        some = np.zeros(1 << 16, bool)
        some[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
        likely = some[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
        at, hashes = at[likely], hashes[likely]
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[place] == hashes
        found[at[hit]] = np.maximum(found[at[hit]], weights[place[hit]])
    return found


def _clause_sums(texts: pa.Array, lexicon: dict) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the sum of its clauses' scores and the highest one."""
    words = split_words(texts, ~_LETTER)
    n = len(words.starts)
    total, top = np.zeros(len(texts)), np.zeros(len(texts))
    if not n:
        return total, top
    weights = _insults(words, lexicon)
    hashes = words.hashes(lower=True)
    harmful = np.isin(hashes, _hash_words(CLASSES["harm"].split()))
    stops = np.concatenate([[0], np.cumsum(_STOP[words.data])])
    new = np.ones(n, bool)
    new[1:] = (stops[words.starts[1:]] != stops[words.starts[:-1]]) | (words.text_of[1:] != words.text_of[:-1])
    starts = np.flatnonzero(new)
    clause = np.cumsum(new) - 1
    chosen = np.unique(clause[(weights > 0) | harmful])
    ends = np.append(starts[1:], n)
    wanted = np.isin(clause, chosen)
    codes = np.zeros(n, np.int64)
    codes[wanted] = _class_codes(hashes[wanted])
    codes[weights > 0] = SYMBOLS.index("insult")
    owner = words.text_of
    for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist()):
        own = np.where(weights[a:b] > 0, weights[a:b], 1.0).tolist()
        score = clause_score([SYMBOLS[c] for c in codes[a:b].tolist()], own)
        total[owner[a]] += score
        top[owner[a]] = max(top[owner[a]], score)
    return total, top


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each word beginning: in how many toxic and harmless texts of the slice it occurs, with its
    longer forms' parent, the beginning one byte shorter."""
    for batch in slices(batches):
        words = split_words(batch.column("text"), ~_LETTER)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for n in BEGINNINGS:
            at, keys = words.beginnings(n)
            if not len(at):
                continue
            first, _ = first_of_each(words.text_of[at], keys)
            at, keys = at[first], keys[first]
            parents = span_hashes_of_beginnings(words, at, n - 1)
            distinct, sample, which = np.unique(keys, return_index=True, return_inverse=True)
            bad = np.bincount(which, toxic[words.text_of[at]]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(distinct), n, np.int32)), pa.array(distinct.view(np.int64)), pa.array(parents[sample].view(np.int64)),
                pa.array(bad), pa.array(np.bincount(which) - bad)], ["length", "key", "parent", "toxic", "clean"])


def span_hashes_of_beginnings(words: Words, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the first n bytes of the chosen words."""
    every, hashes = words.beginnings(n)
    return hashes[np.searchsorted(every, at)]


def _learn_lexicon(texts: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Word beginnings that mark toxic texts.  A beginning qualifies when its surplus in toxic texts
    is too unlikely to be chance among all beginnings counted, and its parent is less specific."""
    totals = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    if not 0 < totals["bad"] < totals["n"]:
        return {}
    rate = totals["bad"] / totals["n"]
    counts = texts.mapInArrow(_count_beginnings, "length int, key long, parent long, toxic long, clean long").groupBy("length", "key").agg(
        F.first("parent").alias("parent"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surplus = F.col("toxic") * F.log(share / rate) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    found = counts.where((F.col("toxic") >= 3) & (share > 0.9)).withColumn("surplus", surplus).where(
        F.col("surplus") > math.log(totals["n"])).orderBy(F.desc("surplus"), "length", "key").toPandas()  # bounded by the training texts
    # Of a chain of beginnings that occur in practically the same texts, the longest says it best.
    best = {(r.length, r.key): r for r in found.itertuples()}
    replaced = {(r.length - 1, r.parent) for r in found.itertuples()
                if (r.length - 1, r.parent) in best and r.toxic >= 0.99 * best[r.length - 1, r.parent].toxic}
    lexicon = {}
    for n in BEGINNINGS:
        own = sorted((np.uint64(np.int64(r.key).view(np.uint64)), math.log((r.toxic + 0.5) / (r.clean + 0.5) * (1 - rate) / rate))
                     for r in best.values() if r.length == n and (n, r.key) not in replaced)
        if own:
            lexicon[n] = (np.array([k for k, _ in own], np.uint64), np.array([w for _, w in own]))
    return lexicon


def _features(total: np.ndarray, top: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(total)), total > 0, np.log1p(total), np.log1p(top)])


def _fit_curve(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Coefficients of a ridge logistic regression, by Newton steps that are halved until they help."""
    hold = np.diag([1e-3, *[ridge] * (features.shape[1] - 1)])

    def loss(c: np.ndarray) -> float:
        x = features @ c
        return float(np.logaddexp(0, x).sum() - toxic @ x + c @ hold @ c / 2)

    c = np.zeros(features.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(features @ c, -30, 30)))
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + hold, features.T @ (toxic - p) - hold @ c)
        while loss(c + step) > loss(c) and np.abs(step).max() > 1e-9:
            step /= 2
        c += step
        if np.abs(step).max() < 1e-6:
            break
    return c


@dataclass(frozen=True)
class Model:
    """A learned lexicon and curve."""

    lexicon: dict
    curve: np.ndarray


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        total, top = _clause_sums(batch.column("text"), model.lexicon)
        p = 1 / (1 + np.exp(-np.clip(_features(total, top) @ model.curve, -30, 30)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(p), pa.array(total)], ["id", "score", "clause_sum"])


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> Model:
    """Learn from labelled texts (label 1: toxic, 0: not).  Rows without a label are left out.

    At most about TRAINING_TEXTS rows are used, chosen by a hash of the text; a quarter of
    them fits the curve and the rest the lexicon, so the curve sees the lexicon's errors.
    Without toxic or without harmless texts, every score is the share of toxic ones."""
    rows = labelled.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.col(label_column).cast("int").alias("toxic")).where("toxic is not null")
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000))
    rows = rows.where(draw < int(1_000_000 * min(1.0, TRAINING_TEXTS / max(1, rows.count()))))
    part = F.pmod(F.xxhash64("text", F.lit("part")), F.lit(4))
    lexicon = _learn_lexicon(rows.where(part > 0))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total, top = _clause_sums(batch.column("text"), lexicon)
            yield pa.RecordBatch.from_arrays([pa.array(total), pa.array(top), batch.column("toxic")], ["total", "top", "toxic"])

    seen = rows.where(part == 0).mapInArrow(sums, "total double, top double, toxic int").toPandas()
    return Model(lexicon, _fit_curve(_features(seen["total"].to_numpy(), seen["top"].to_numpy()), seen["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, clause_sum) for every row of docs.

    score, from 0 to 1, grows with the weight of abusive clauses.  Null, empty and
    wordless texts get the score of a text without any.  Repeated rows and null ids give
    one row each; other columns of docs are ignored."""
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_score, model=model), f"id {id_type}, score double, clause_sum double").withColumnRenamed("id", id_column)
