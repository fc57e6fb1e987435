"""Text classifiers learned from positive examples and unlabelled text.

Unlabelled text hides positives, so it can't serve as the negative class. With the
share of positives (the class prior) known, the loss that negatives would cause is the
loss of calling everything negative, minus the part that positives cause. An estimate
of that loss below zero means overfitting; training then undoes it instead of going on
(non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.session import ship_package

#: Numbers that hashed features are spread over.
FEATURES = 1 << 18
#: Most positive and unlabelled documents to learn from, chosen by a hash of their id.
POSITIVES, UNLABELLED = 4_000, 8_000
#: Features are used if their shares in both samples lie this many standard errors apart; from so many to so many.
LEAST_Z, LEAST_FEATURES, MOST_FEATURES = 4.0, 50, 500
STEPS, RATE, PENALTY = 400, 0.05, 1e-3
CACHED_WORDS = 500_000


@dataclass(frozen=True)
class Learner:
    """What to learn: the label column of positives, and whether letter case matters."""

    label: str
    keep_case: bool


class _WordFeatures(dict):
    """Feature numbers of every word asked for: the word, its first 4 to 7 and last 1 to 3 characters."""

    def __init__(self, keep_case: bool, columns: np.ndarray | None = None):
        super().__init__()
        self._keep_case, self._columns = keep_case, columns

    def __missing__(self, word: str) -> tuple[int, ...]:
        plain = word if self._keep_case else word.lower().strip(".,!?;:|")
        parts = ["=" + plain, *("<" + plain[:k] for k in range(4, 8) if len(plain) >= k),
                 *(">" + plain[-k:] for k in range(1, 4) if len(plain) > k)]
        numbers = [zlib.crc32(part.encode()) % FEATURES for part in parts]
        if self._columns is not None:
            numbers = [int(c) for c in self._columns[numbers] if c >= 0]
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found = tuple(numbers)
        return found

    def of(self, text: str | None) -> np.ndarray:
        """The distinct features of a whole text."""
        found: set[int] = set()
        for word in set((text or "").split()):
            found.update(self[word])
        return np.fromiter(found, np.int32, len(found))


@dataclass(frozen=True)
class Model:
    """A logistic model: the column of each feature (-1 if unused), and a weight per column, the last for all."""

    columns: np.ndarray
    weights: np.ndarray
    keep_case: bool


def _probability(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def _select(positives: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Columns for the features whose shares differ most between the samples."""
    n, m = len(positives), len(unlabelled)
    in_p = np.bincount(np.concatenate(positives), minlength=FEATURES)
    in_u = np.bincount(np.concatenate(unlabelled), minlength=FEATURES)
    share = (in_p + in_u) / (n + m)
    z = np.abs(in_p / n - in_u / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-12)
    z[in_p + in_u < 5] = 0
    best = np.argsort(-z, kind="stable")[:MOST_FEATURES]
    best = best[:max(LEAST_FEATURES, int((z[best] > LEAST_Z).sum()))]
    best = best[z[best] > 0]
    columns = np.full(FEATURES, -1, np.int32)
    columns[best] = np.arange(len(best))
    return columns


def _matrix(rows: list[np.ndarray], columns: np.ndarray, width: int) -> np.ndarray:
    table = np.zeros((len(rows), width), np.float32)
    table[:, -1] = 1
    for i, row in enumerate(rows):
        used = columns[row]
        table[i, used[used >= 0]] = 1
    return table


def fit(positives: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, keep_case: bool) -> Model:
    """Minimise the non-negative risk of a logistic model over two samples of feature sets.

    Without positives or unlabelled text the model gives every document the prior.
    """
    prior = min(max(prior, 0.001), 0.999)
    start = np.log(prior / (1 - prior))
    if not positives or not unlabelled:
        return Model(np.full(FEATURES, -1, np.int32), np.array([start]), keep_case)
    columns = _select(positives, unlabelled)
    width = int(columns.max()) + 2  # the last column is 1 for every document
    p, u = _matrix(positives, columns, width), _matrix(unlabelled, columns, width)
    weights = np.zeros(width)
    weights[-1] = start
    mean, square = np.zeros(width), np.zeros(width)
    for step in range(1, STEPS + 1):
        of_p, of_u = p @ weights, u @ weights
        negative_risk = np.logaddexp(0, of_u).mean() - prior * np.logaddexp(0, of_p).mean()
        negative = u.T @ _probability(of_u) / len(u) - prior * (p.T @ _probability(of_p)) / len(p)
        positive = prior * (p.T @ (_probability(of_p) - 1)) / len(p)
        slope = positive + negative if negative_risk >= 0 else -negative
        slope[:-1] += PENALTY * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(columns, weights, keep_case)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned; false for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _sample(ids: DataFrame, limit: int) -> DataFrame:
    return ids.filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def learn(docs: DataFrame, labels: DataFrame, learner: Learner) -> Model:
    """Learn from labelled positives and from other documents taken as unlabelled.

    Labels of held-out documents are not used. The class prior is the share of
    positives among the labelled rows that remain. Both samples are bounded, and only
    their hashed features reach the driver.
    """
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col(learner.label).alias("label"))
    prior = known.agg(F.avg((F.col("label") == 1).cast("int"))).first()[0] or 0.0
    positives = _sample(known.filter("label = 1").select("doc_id"), POSITIVES).withColumn("role", F.lit(1))
    others = _sample(docs.filter(~held_out(F.col("doc_id"))).select("doc_id"), UNLABELLED).withColumn("role", F.lit(0))
    roles = positives.union(others).groupBy("doc_id").agg(F.collect_set("role").alias("roles"))
    keep_case = learner.keep_case

    def features(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _WordFeatures(keep_case)
        for table in tables:
            yield pd.DataFrame({"roles": table["roles"], "features": [words.of(text).tobytes() for text in table["text"]]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(roles), "doc_id").select("roles", "text")
            .mapInPandas(features, "roles array<int>, features binary").collect())
    found = [(row.roles, np.frombuffer(row.features, np.int32)) for row in rows]
    return fit([f for r, f in found if 1 in r], [f for r, f in found if 0 in r], prior, keep_case)


def score_documents(docs: DataFrame, labels: DataFrame, learner: Learner, threshold: float) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document, from its whole text alone.

    ``score`` is the probability of label 1, ``predicted`` is 1 from ``threshold`` on.
    Null text counts as empty and gets the score of a text without any known sign.
    Repeated rows score alike, an empty table gives no rows, other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(learn(docs, labels, learner))

    def score(tables: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, weights = _WordFeatures(model.value.keep_case, model.value.columns), model.value.weights
        for texts in tables:
            sums = np.array([weights[words.of(text)].sum() for text in texts], float)
            yield pd.Series(_probability(sums + weights[-1]))

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.pandas_udf(score, "double")("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
