"""A quality classifier learned from trusted good texts and unlabelled text.

Positive-unlabelled learning: the loss on negatives is not observed, so it is
taken from the unlabelled texts less the share that the positives among them
cause, and kept from falling below zero, where a flexible model would overfit
(the non-negative risk estimator). The share of positives among the unlabelled
texts, the class prior, is estimated from the labelled rows or given.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histload.llm.common import binaries

#: At most so many positives, and as many unlabelled texts, are learned from.
SAMPLE = 8_000
HIDDEN = 16
#: Texts that a Python worker copies out of a batch at a time.
ROWS = 500
MARKS = b".,;:'\"?!-()"


def _kinds() -> np.ndarray:
    """The kind of each byte: 0 lower case, 1 upper case, 2 digit, 3 part of a
    non-ASCII character, 4 white space, 5 common mark, 6 another symbol."""
    kinds = np.full(256, 6)
    kinds[[*b" \t\n\r\x0b\x0c"]] = 4
    kinds[[*MARKS]] = 5
    kinds[ord("0") : ord("9") + 1] = 2
    kinds[ord("A") : ord("Z") + 1] = 1
    kinds[ord("a") : ord("z") + 1] = 0
    kinds[128:] = 3
    return kinds


KINDS = _kinds()


def describe(text: bytes) -> list[float]:
    """What the classifier sees of a text: its make-up of characters and how much it repeats itself."""
    kinds = np.bincount(KINDS, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 7) / max(len(text), 1)
    words, lines = text.split(), text.split(b"\n")
    n = max(len(words), 1)
    doubled = sum(map(operator.eq, words, words[1:])) / n
    return [
        *np.sqrt(kinds),
        np.log1p(len(words)),
        np.log1p(len(text) / n),
        len(set(words)) / n,
        len(set(words)) / n**0.75,
        np.sqrt(doubled),
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
    ]


def described(texts: pa.Array) -> np.ndarray:
    """What the classifier sees of each text; only ``ROWS`` of them are copied at a time."""
    return np.array([describe(t) for i in range(0, len(texts), ROWS) for t in binaries(texts.slice(i, ROWS))])


@dataclass
class Model:
    """A network with one hidden layer over standardized features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((features - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features), -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, batch: int = 1000, rate: float = 0.01, seed: int = 7) -> Model:
    """Minimize the non-negative risk with logistic loss by Adam.

    Without positives or unlabelled rows the model scores every text ``prior``.
    """
    width = max(positive.shape[1] if positive.ndim == 2 else 0, unlabelled.shape[1] if unlabelled.ndim == 2 else 0, len(describe(b"")))
    if not len(positive) or not len(unlabelled):
        level = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
        return Model(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array(level)])
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p, u = rng.integers(len(positive), size=batch), rng.integers(len(unlabelled), size=batch)
        x = (np.concatenate([positive[p], unlabelled[u]]) - mean) / scale
        hidden = np.tanh(x @ weights[0] + weights[1])
        score = 1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30)))
        as_negative = -np.log1p(-np.minimum(score, 1 - 1e-12))
        negative_risk = as_negative[batch:].mean() - prior * as_negative[:batch].mean()
        # Slopes of the loss by logit: score - 1 as a positive, score as a negative.
        slope = np.concatenate([-prior * score[:batch], score[batch:]]) / batch
        if negative_risk >= 0:
            slope[:batch] += prior * (score[:batch] - 1) / batch
        else:  # below zero the negative part is undone instead
            slope = -slope
        inner = slope[:, None] * weights[2] * (1 - hidden**2)
        slopes = [x.T @ inner, inner.sum(0), hidden.T @ slope, slope.sum()]
        for k, g in enumerate(slopes):
            g = g + 1e-4 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] = weights[k] - rate * (1 - step / steps) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, weights)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", prior: float | None = None, sample: int = SAMPLE) -> Model:
    """Learn from rows of ``docs`` whose ``label`` in ``labels`` is 1 and from ``docs`` at large.

    At most ``sample`` of either are taken, those with the lowest hashes of
    their keys. ``prior`` defaults to the share of 1 among the labels. Rows
    with a null key or label teach nothing.
    """

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([*described(texts)], pa.list_(pa.float64()))

    def drawn(keys: DataFrame) -> np.ndarray:
        some = keys.where(F.col(key).isNotNull()).select(key).distinct().orderBy(F.xxhash64(key), key).limit(sample)
        found = docs.select(key, text).join(F.broadcast(some), key, "left_semi").select(features(text).alias("x")).limit(2 * sample)
        return np.array([r["x"] for r in found.collect()])

    known = labels.where(F.col(label).isin(0, 1))
    if prior is None:
        prior = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
        prior = 0.5 if prior is None else min(max(prior, 0.01), 0.99)
    return fit(drawn(known.where(F.col(label) == 1)), drawn(docs), prior)


def scorer(spark, model: Model):
    """A function from a text column to its score, the chance that the text is good.

    Null counts as empty; every text has a score from 0 to 1.
    """
    shared = spark.sparkContext.broadcast(model)  # a few hundred numbers

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        seen = described(texts)
        return pa.array(shared.value.scores(seen) if len(seen) else [], pa.float64())

    def apply(text: Column) -> Column:
        return score(text)

    return apply
