"""Toxicity of whole texts by a weighted finite-state pattern grammar.

Small transducers read a clause word by word: insults, threats, the person
addressed, negation and reported speech. Composed, they give every insult or
threat a weight that depends on its clause, so "you idiot" counts more than
"nobody said idiot". Insults and their weights are learned from labelled texts
in any language; a logistic curve turns a text's clause weights into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import written

# Labelled texts that a model is fitted on, about. They bound its lexicon too.
TRAINING_ROWS = 30_000
# An entry needs this many sightings in toxic texts, and this ratio to its rate in others.
LEAST_SIGHTINGS = 5
LEAST_RATIO = 4.0
STEM_LETTERS = range(4, 9)
# Words whose weight a task remembers.
REMEMBERED_WORDS = 100_000

# Grammar words in English, French, German and Spanish.
TARGETS = "you your you're u tu toi vous ton votre du dich ihr euch dein usted tú ti ustedes vosotros".split()
THREATS = ("kill murder hurt stab shoot strangle burn tuer frapper étrangler töten umbringen schlagen "
           "matar golpear apuñalar").split()
NEGATIONS = "not no never nobody don't isn't aren't ne pas jamais kein keine nicht nie niemand nunca nadie".split()
REPORTS = ("said says say wrote called claims reported quote dit écrit sagte sagt schrieb dijo dice "
           "escribió").split()
THREAT_WEIGHT = 4.0

_CLAUSE_END = re.compile(r"[.,;:!?\n|]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

# A transducer: (state, word class) -> (next state, factor on the weight of the word). Pairs left out keep
# the state and the weight. Every transducer starts each clause in state 0.
ADDRESS = {(0, "target"): (1, 1.0), (1, "insult"): (1, 1.5), (0, "threat"): (2, 0.25), (1, "threat"): (1, 1.0),
           (2, "target"): (1, 3.0)}
NEGATION = {(0, "negation"): (1, 1.0), (1, "insult"): (0, 0.6), (1, "threat"): (0, 0.3)}
REPORTED = {(0, "report"): (1, 1.0), (1, "insult"): (1, 0.7), (1, "threat"): (1, 0.5)}
CLASSES = ("insult", "threat", "target", "negation", "report")


def compose(*transducers: dict) -> dict:
    """One transducer that runs all at once and multiplies their factors."""
    states = [sorted({0} | {s for s, _ in t} | {s for s, _ in t.values()}) for t in transducers]
    table = {}
    for state in product(*states):
        for word_class in CLASSES:
            steps = [t.get((s, word_class), (s, 1.0)) for t, s in zip(transducers, state)]
            table[state, word_class] = tuple(s for s, _ in steps), float(np.prod([w for _, w in steps]))
    return table


GRAMMAR = compose(ADDRESS, NEGATION, REPORTED)
_CLASS_OF = {word: name for name, words in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS),
                                            ("threat", THREATS)) for word in words}


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults (whole words, and stems ending in ``*``) and the curve of the score."""

    lexicon: dict[str, float]
    curve: tuple[float, ...]


class _Insults(dict):
    """A word's weight in a lexicon: that of its heaviest matching entry, or 0; bounded memory."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        entries = [word, *(word[:n] + "*" for n in STEM_LETTERS if n <= len(word))]
        weight = self[word] = max(self.lexicon.get(entry, 0.0) for entry in entries)
        return weight


def clause_weight(words: list[str], insults) -> float:
    """The weight the grammar gives to one clause."""
    state, total, threat = (0, 0, 0), 0.0, 0.0
    for word in words:
        weight = insults[word]
        word_class = "insult" if weight else _CLASS_OF.get(word)
        if word_class is None:
            continue
        before = state
        state, factor = GRAMMAR[state, word_class]
        if word_class == "insult":
            total += weight * factor
        elif word_class == "threat":
            threat = THREAT_WEIGHT * factor
            total += threat
        elif word_class == "target" and before[0] == 2:
            total += threat * (factor - 1.0)
    return total


def text_features(text: str | None, insults) -> tuple[float, float, float]:
    """Summed clause weights, the same against the text's length, and the heaviest clause.

    A clause that repeats in a text counts once.
    """
    text = (text or "").lower()
    words = set(_WORD.findall(text))
    if not any(insults[word] or _CLASS_OF.get(word) == "threat" for word in words):
        return 0.0, 0.0, 0.0
    weights = [clause_weight(_WORD.findall(clause), insults) for clause in set(_CLAUSE_END.split(text))]
    total = sum(weights)
    return np.log1p(total), total / len(words) ** 0.5, np.log1p(max(weights))


def _features(texts: pd.Series, insults: _Insults) -> np.ndarray:
    return np.array([text_features(text, insults) for text in texts], dtype=float).reshape(-1, 3)


def _score(features: np.ndarray, curve: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] + features @ np.array(curve[1:]), -30, 30)))


def _fit_curve(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small ridge, by Newton steps."""
    x = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([1e-6] + [1e-2] * features.shape[1])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = _score(features, tuple(beta))
        slope = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(slope, x.T @ (toxic - p) - ridge @ beta)
        beta = beta + np.clip(step, -5, 5)
    return tuple(float(b) for b in beta)


def labelled_texts(labels: DataFrame, docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of about ``training_rows`` labelled documents at most, the same ones every time.

    ``labels`` has ``doc_id`` and ``toxic``, ``docs`` has ``doc_id`` and
    ``text``. Labels are drawn before any text is read, so only the texts of
    the drawn ones move. Nulls are never drawn.
    """
    labels = labels.filter("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, training_rows / max(labels.count(), 1))
    drawn = labels.filter(F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # No more rows than are drawn.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn a model from ``text`` and ``toxic`` (0 or 1), as ``labelled_texts`` draws them.

    Rows with a null label or text are ignored. Without toxic rows every score is 0.
    """
    sample = written(labelled.filter("toxic is not null and text is not null").select("text", F.col("toxic").cast("int")),
                     "toxicity")
    words = sample.select("toxic", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+(?:'\p{L}+)?)")))).alias("word")) \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("seen"))
    words = written(words, "toxicity")
    totals = words.agg(F.sum("toxic"), F.sum("seen")).first()
    if not totals[0]:
        return ToxicityModel({}, (-30.0, 0.0, 0.0, 0.0))
    stems = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM_LETTERS]
    entries = words.select("toxic", "seen", F.explode(F.array_compact(F.array("word", *stems))).alias("entry")) \
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    other_rate = (F.col("seen") - F.col("toxic") + 0.5) / (totals[1] - totals[0] + 1)
    ratio = F.col("toxic") / F.lit(totals[0]) / other_rate
    chosen = entries.filter(F.col("toxic") >= LEAST_SIGHTINGS).withColumn("ratio", ratio) \
        .filter(F.col("ratio") >= LEAST_RATIO)
    lexicon = {row["entry"]: float(np.log(row["ratio"])) for row in chosen.collect()}

    def describe(frames):
        insults = _Insults(lexicon)
        for frame in frames:
            yield pd.DataFrame(np.column_stack([frame["toxic"], _features(frame["text"], insults)]))

    rows = sample.select("toxic", "text").mapInPandas(
        describe, "toxic double, total double, density double, peak double").toPandas().to_numpy()
    return ToxicityModel(lexicon, _fit_curve(rows[:, 1:], rows[:, 0]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score (0 to 1) of a text; null and empty texts score as texts without a match."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        insults = _Insults(model.lexicon)
        for texts in batches:
            yield pd.Series(_score(_features(texts, insults), model.curve))

    return score(text)
