"""A document quality score learned from preference pairs (Bradley-Terry).

A pair of a good and a bad labelled document is a won comparison; logistic
loss on the difference of their features gives one weight per feature, and a
document's score is the weighted sum of its features.  Documents under a
quantile of the scores are rejected.  All labelled documents take part: they are
dealt into blocks, and each is compared with all of the other label in its block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkwing.llm.shingles import texts_of, word_hashes
from parkwing.operators.layout import materialize
from parkwing.operators.ordering import running_total

BLOCK_ROWS = 500
"""Documents of the other label that each labelled document is compared with, about."""

FEATURES = 16

_KIND = np.full(256, 5)                        # other symbols
_KIND[[32, *range(9, 14)]] = 0                 # white space
_KIND[65:91] = 1                               # upper-case letters
_KIND[[*range(97, 123), *range(128, 256)]] = 2  # lower-case and non-ASCII letters
_KIND[48:58] = 3                               # digits
_KIND[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 4  # sentence punctuation


def features(data: np.ndarray) -> np.ndarray:
    """What is measured of one text, given as UTF-8 bytes; an empty text gives its own flag."""
    kinds = _KIND[data]
    counts = np.bincount(kinds, minlength=6)
    words = word_hashes(data)
    if not len(words):
        return np.concatenate([[1.0], np.zeros(FEATURES - 1)])
    n, filled = len(words), len(data) - counts[0]
    _, repeats = np.unique(words, return_counts=True)
    pairs = words[1:] * np.uint64(3) + words[:-1]
    distinct_pairs = len(np.unique(pairs)) / max(1, len(pairs)) if len(pairs) else 1.0
    after_letter = np.count_nonzero((kinds[1:] >= 4) & (kinds[:-1] <= 2)) / n
    runs = np.count_nonzero((data[1:] == data[:-1]) & (kinds[1:] >= 3)) / n
    alone = np.count_nonzero((kinds[1:-1] == 5) & (kinds[:-2] == 0) & (kinds[2:] == 0)) / n
    lines = 1 + np.count_nonzero(data == 10)
    shares = counts[1:] / filled
    return np.array([0.0, *np.sqrt(shares), np.log(n), filled / n / 10, len(repeats) / n ** 0.8, repeats.max() / n,
                     distinct_pairs, np.count_nonzero(words[1:] == words[:-1]) / n, after_letter, runs, alone,
                     np.log(n / lines)])


@dataclass
class Ranking:
    """A fitted scorer: standardization, weights, and the cut that splits good from bad."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float
    threshold: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Weighted sums of features."""
        return expand((x - self.mean) / self.scale) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``threshold`` where the raw score meets the cut."""
        at = self.slope * (self.raw(x) - self.cut) + np.log(self.threshold / (1 - self.threshold))
        return 1 / (1 + np.exp(-np.clip(at, -500, 500)))


def expand(z: np.ndarray) -> np.ndarray:
    """Standardized features, each with its part over and under one deviation."""
    z = np.clip(z, -6, 6)
    return np.hstack([z, np.maximum(z - 1, 0), np.maximum(-z - 1, 0), np.maximum(z - 3, 0), np.maximum(-z - 3, 0)])


def _comparisons(mean: np.ndarray, scale: np.ndarray, w: np.ndarray):
    """Sums over all pairs of a good and a bad document of the same block: their
    number, and the gradient and Hessian of the logistic loss at weights ``w``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, grad, hess = 0, np.zeros(len(w)), np.zeros((len(w), len(w)))
        for batch in batches:
            for good, x in zip(batch.column(0), batch.column(1)):
                good = good.values.to_numpy(zero_copy_only=False)
                z = expand((x.values.to_numpy().reshape(-1, FEATURES) - mean) / scale)
                a, b = z[good], z[~good]
                p = 1 / (1 + np.exp(np.clip((a @ w)[:, None] - (b @ w), -500, 500)))
                h = p * (1 - p)
                across = a.T @ h @ b
                pairs += p.size
                grad += p.sum(axis=1) @ a - p.sum(axis=0) @ b
                hess += (a.T * h.sum(axis=1)) @ a + (b.T * h.sum(axis=0)) @ b - across - across.T
        yield pa.record_batch([pa.array([np.concatenate([[pairs], grad, hess.ravel()])], pa.list_(pa.float64()))], ["sums"])
    return run


def _blocks(known: DataFrame, good: int, bad: int) -> DataFrame:
    """Labelled documents in blocks (good, x) in which they are compared.

    Every document is in a block with about ``BLOCK_ROWS`` of the other label, or
    with all of them if they are fewer; the rarer label is repeated for that."""
    most = max(1, max(good, bad) // BLOCK_ROWS)
    parts = F.when(F.col("good"), max(1, good // BLOCK_ROWS)).otherwise(max(1, bad // BLOCK_ROWS))
    dealt = known.withColumn("block", F.explode(F.sequence(F.pmod(F.xxhash64("id"), parts), F.lit(most - 1).cast("long"), parts.cast("long"))))
    rows = dealt.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("good", "id", "x"))).alias("rows"))
    return materialize(rows.select("rows.good", F.flatten("rows.x").alias("x")), "labelled-blocks")


def _cut(known: DataFrame, raw: Column, good: int, bad: int) -> float:
    """The raw score that tells the labels apart best, both counting alike."""
    weighed = known.select(raw.alias("raw"), F.when(F.col("good"), -bad).otherwise(good).cast("long").alias("gain"))
    steps = materialize(weighed.groupBy("raw").agg(F.sum("gain").alias("gain")).withColumn("all", F.lit(True)), "raw-scores")
    summed = running_total(steps, ["all"], ["raw"], "gain", "before")
    at = summed.orderBy((F.col("before") + F.col("gain")).desc(), "raw").first()["raw"]
    after = steps.where(F.col("raw") > at).agg(F.min("raw")).first()[0]
    return at if after is None else (at + after) / 2


def fit(known: DataFrame, threshold: float = 0.3) -> Ranking:
    """Learn from all labelled documents (id, good, x: features); with one label only,
    every document gets that label; without any, all are good."""
    n = {r["good"]: r for r in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    good, bad = (n[k]["n"] if k in n else 0 for k in (True, False))
    if not good or not bad:
        return Ranking(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(5 * FEATURES), 1.0 if bad else -1.0, 1.0, threshold)
    each = [F.col("x")[i] for i in range(FEATURES)]
    mean, scale = np.array(known.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first(), float).reshape(2, FEATURES)
    scale = scale + 1e-3
    blocks = _blocks(known, good, bad)
    w = np.zeros(5 * FEATURES)
    for _ in range(25):  # Newton steps on the logistic loss with a small ridge
        parts = blocks.mapInArrow(_comparisons(mean, scale, w), "sums array<double>").toArrow()
        sums = np.sum([row.values.to_numpy() for row in parts.column(0)], axis=0)
        pairs, grad, hess = sums[0], sums[1: len(w) + 1], sums[len(w) + 1:].reshape(len(w), len(w))
        step = np.linalg.solve(hess / pairs + 1e-3 * np.eye(len(w)), grad / pairs - 1e-3 * w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    model = Ranking(mean, scale, w, 0.0, 1.0, threshold)

    @F.arrow_udf(T.DoubleType())
    def raw(x: pa.Array) -> pa.Array:
        return pa.array(model.raw(x.flatten().to_numpy().reshape(-1, FEATURES)), pa.float64())
    model.cut = _cut(known, raw(F.col("x")), good, bad)
    return model


def measured(text: Column) -> Column:
    """The features of a text column, as array<double>."""
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([features(t) for t in texts_of(texts)], pa.list_(pa.float64()))
    return run(text)


def learn_ranking(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", threshold: float = 0.3) -> Ranking:
    """Fit a ranking on all documents with a 0 or 1 label.

    Labels that are null, or of documents that don't exist, are ignored; a
    document labelled twice counts twice."""
    given = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good"))
    # Features are taken before the join, so that it moves no texts.
    known = docs.select(F.col(id_col).alias("id"), measured(F.col(text_col)).alias("x")).join(given, "id")
    return fit(materialize(known, "labelled-features"), threshold)


def quality_score(model: Ranking, text: Column) -> Column:
    """The model's score (0 to 1) of a text column; null counts as an empty text."""
    @F.arrow_udf(T.DoubleType())
    def run(texts: pa.Array) -> pa.Array:
        found = texts_of(texts)
        return pa.array(model.scores(np.array([features(t) for t in found])) if found else [], pa.float64())
    return run(text)
