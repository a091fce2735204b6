"""Toxic documents, and where they are toxic, learnt from labels of whole documents.

A document is toxic if one of its sentences is.  So each sentence with a telling
word gets a probability, a logistic function of its words, and the document's is the
noisy-or of them and of one base probability: one minus the chance that none is toxic.
Other sentences add nothing, so a text does not become toxic by its length.  Training on
document labels then shows which sentences made the difference.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORDS = re.compile(r"[^\W\d_]+").findall
# A word counts as itself and by its first letters, so that endings and compounds are recognised.
STEMS = (4, 5, 6, 7)


def features(word: str) -> Iterator[str]:
    yield word
    for n in STEMS:
        if len(word) > n:
            yield word[:n] + "-"


class WordWeights(dict):
    """The summed weights of a word's features, remembered for the first `limit` words."""

    def __init__(self, weights: dict[str, float], limit: int = 300_000):
        self._weights, self._limit = weights, limit

    def __missing__(self, word: str) -> float:
        total = sum(self._weights.get(f, 0.0) for f in features(word))
        if len(self) < self._limit:
            self[word] = total
        return total


@dataclass(frozen=True)
class Model:
    """Feature weights, the bias of a sentence that has one of them, and the bias of every document."""

    weights: dict[str, float]
    bias: float
    base: float

    def scorer(self) -> Callable[[str | None], tuple[float, list[tuple[int, int, float]]]]:
        """A function from a text to its score and its sentences that are toxic by themselves: start, end, score."""
        of_word, bias = WordWeights(self.weights), self.bias
        wordless, plain = (float(np.logaddexp(0, b)) for b in (bias, self.base))

        def score(text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
            text = text or ""
            total, found = plain if SENTENCE.search(text) else 0.0, []
            if not any(map(of_word.__getitem__, set(WORDS(text.lower())))):
                return float(-np.expm1(-total)), found
            for sentence in SENTENCE.finditer(text):
                weight = sum(map(of_word.__getitem__, WORDS(sentence[0].lower())))
                if not weight:
                    continue
                z = bias + weight
                total += float(np.logaddexp(0, z)) - wordless
                if z >= 0:
                    found.append((sentence.start(), sentence.end(), float(1 / (1 + np.exp(-z)))))
            return float(-np.expm1(-total)), found

        return score


def fit(texts: list[str], toxic: np.ndarray, importance: np.ndarray, kept: int = 2000, steps: int = 400) -> Model:
    """Learn from texts with labels 0 and 1, each counting `importance` times.

    The `kept` features that tell toxic texts best are weighted; weights are
    not negative, since a sentence is not made harmless by other words.
    """
    toxic = np.asarray(toxic, dtype=bool)
    if not toxic.any():
        return Model({}, -20.0, -20.0)
    seen = {True: Counter(), False: Counter()}
    for text, label, times in zip(texts, toxic, importance):
        for f in {f for word in set(WORDS(text.lower())) for f in features(word)}:
            seen[bool(label)][f] += times
    all_toxic, all_clean = importance[toxic].sum(), importance[~toxic].sum()

    def gain(f: str) -> float:
        """Log-likelihood gained by knowing whether a text has the feature."""
        a, b = seen[True][f], seen[False][f]
        share = lambda x, n: x * np.log(x / n) if x else 0.0
        split = share(a, a + b) + share(b, a + b)
        rest = share(all_toxic - a, all_toxic + all_clean - a - b) + share(all_clean - b, all_toxic + all_clean - a - b)
        return split + rest

    telling = [f for f, n in seen[True].items() if n >= 3 * importance[toxic].min() and
               n / all_toxic > 3 * seen[False][f] / max(all_clean, 1)]
    telling = sorted(telling, key=lambda f: (-gain(f), f))[:kept]
    index = {f: k for k, f in enumerate(telling)}

    # Only the sentences that have a weighted feature matter, by what it adds to one without.
    at_sentence, at_feature, of_document = [], [], []
    for d, text in enumerate(texts):
        for sentence in SENTENCE.finditer(text.lower()):
            hits = [index[f] for word in WORDS(sentence[0]) for f in features(word) if f in index]
            if hits:
                at_sentence += [len(of_document)] * len(hits)
                at_feature += hits
                of_document.append(d)
    at_sentence, at_feature, of_document = (np.array(x, dtype=np.int64) for x in (at_sentence, at_feature, of_document))
    weights, bias, base, n = np.full(len(telling), 1.0), -6.0, -6.0, len(of_document)
    moment, scale = np.zeros(len(telling) + 2), np.zeros(len(telling) + 2)
    for step in range(1, steps + 1):
        z = bias + np.bincount(at_sentence, weights[at_feature], n)
        harmless = np.bincount(of_document, np.logaddexp(0, z) - np.logaddexp(0, bias), len(texts)) + np.logaddexp(0, base)
        # The slope of the loss by a document's sum of -log(1 - p) over its sentences and the base.
        slope = np.where(toxic, -1 / np.expm1(np.clip(harmless, 1e-12, 700)), 1.0) * importance / importance.sum()
        by_sentence = slope[of_document] / (1 + np.exp(-z))
        slopes = np.r_[np.bincount(at_feature, by_sentence[at_sentence], len(telling)) + 1e-6 * weights,
                       (by_sentence - slope[of_document] / (1 + np.exp(-bias))).sum(), slope.sum() / (1 + np.exp(-base))]
        moment, scale = 0.9 * moment + 0.1 * slopes, 0.99 * scale + 0.01 * slopes ** 2
        move = 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-9)
        weights = np.maximum(weights - move[:-2], 0)
        bias, base = (float(min(b - m, -3.0)) for b, m in zip((bias, base), move[-2:]))
    return Model({f: float(w) for f, w in zip(telling, weights) if w > 0}, bias, base)


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000, text: str = "text", id_: str = "doc_id",
          label: str = "toxic") -> Model:
    """Learn from the documents that `labels` marks 1 or 0; other labels are ignored.

    The model is fitted on the driver to `sample` toxic and twice as many
    clean documents at most, those with the smallest hashes of their ids.  They count
    as often as their class occurs among all labels.  Without toxic ones, everything is clean.
    """
    known = labels.select(F.col(id_).alias("id"), F.col(label).alias("toxic")).where("toxic in (0, 1) and id is not null")
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("id")
    chosen = known.where("toxic = 1").orderBy(order, "id").limit(sample).union(
        known.where("toxic = 0").orderBy(order, "id").limit(2 * sample))
    # At most three times `sample` rows: of rows that repeat an id, the one whose text has the smallest hash.
    rows = docs.select(F.col(id_).alias("of"), F.coalesce(text, F.lit("")).alias("text")).join(
        F.broadcast(chosen), F.col("of") == F.col("id")).groupBy("id", "toxic").agg(
        F.min_by("text", F.xxhash64("text")).alias("text")).toPandas()
    toxic = rows["toxic"].to_numpy() == 1
    share = np.where(toxic, totals.get(1, 0) / max(toxic.sum(), 1), totals.get(0, 0) / max((~toxic).sum(), 1))
    return fit(list(rows["text"]), toxic, np.maximum(share, 1.0))


def scores(model: Model) -> Callable:
    """A column function: a text's probability to be toxic.  Null and empty texts have no sentence and score 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for texts in batches:
            yield pd.Series([of(t)[0] for t in texts], dtype="float64")

    return score


def offending_sentences(model: Model) -> Callable:
    """A column function: the sentences of a text that are toxic by themselves, as array<struct<start, end, score>>."""

    @F.pandas_udf("array<struct<start: int, end: int, score: double>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for texts in batches:
            yield pd.Series([[{"start": a, "end": b, "score": p} for a, b, p in of(t)[1]] for t in texts], dtype=object)

    return find
