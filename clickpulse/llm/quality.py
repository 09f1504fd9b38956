"""Document quality by a factorisation machine.

A text is a sparse vector of hashed words, binned structure statistics and
its binned length. The machine scores each feature and, through short factor
vectors, each pair of features; the pairs cost linear time because their sum
is half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField

from clickpulse.llm.arrow_text import (CLASS_NAMES, class_counts, fold_case, fold_of, map_texts, words)
from clickpulse.llm.training import labelled_texts
from clickpulse.session import table_path

WORD_BUCKETS = 1 << 13
BINS = 12
FACTORS = 6
TRAINING_ROWS = 8000
ACCEPTED = 0.3


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows as (row, feature, value), one row per text."""
    n, size = len(starts) - 1, np.diff(starts)
    hashes, begin, lengths = words(fold_case(data), starts)
    text = np.searchsorted(starts, begin, side="right") - 1
    keys, counts = np.unique(text * WORD_BUCKETS + (hashes >> np.uint64(51)).astype(np.int64),
                             return_counts=True)
    row, values = keys // WORD_BUCKETS, np.sqrt(counts)
    norm = np.sqrt(np.bincount(row, weights=values ** 2, minlength=n))
    amount = np.bincount(text, minlength=n)
    distinct = np.bincount(row, minlength=n)
    mean_length = np.bincount(text, weights=lengths, minlength=n) / np.maximum(amount, 1)
    shares = class_counts(data, starts) / np.maximum(size, 1)[:, None]
    # Each statistic on a scale of 0 to 1; rates near zero matter most.
    scaled = np.column_stack([np.sqrt(shares), distinct / np.maximum(amount, 1),
                              mean_length / 20, np.log2(size + 1) / 24])
    bins = np.minimum((scaled * BINS).astype(np.int64), BINS - 1)
    places = WORD_BUCKETS + np.arange(bins.shape[1]) * BINS + bins
    return (np.concatenate([row, np.repeat(np.arange(n), bins.shape[1])]),
            np.concatenate([keys % WORD_BUCKETS, places.ravel()]),
            np.concatenate([values / norm[row], np.full(bins.size, 0.5)]))


FEATURES = WORD_BUCKETS + (len(CLASS_NAMES) + 3) * BINS


def raw_scores(model: FactorisationMachine, row, feature, value, n: int) -> np.ndarray:
    total = model.bias + np.bincount(row, weights=model.weights[feature] * value, minlength=n)
    for factor in model.factors.T:
        part = factor[feature] * value
        total += 0.5 * (np.bincount(row, weights=part, minlength=n) ** 2
                        - np.bincount(row, weights=part ** 2, minlength=n))
    return total


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 500,
        batch: int = 200, rate: float = 0.08, decay: float = 1e-4) -> FactorisationMachine:
    """Logistic loss by AdaGrad over about ``steps`` small batches, always in
    the same order."""
    random = np.random.default_rng(7)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    bias, weights = np.log(share / (1 - share)), np.zeros(FEATURES)
    factors = random.normal(0, 0.05, (FEATURES, FACTORS))
    if len(set(labels)) < 2:
        return FactorisationMachine(float(bias), weights, np.zeros_like(factors))
    seen = [np.full(FEATURES, 1e-3), np.full(factors.shape, 1e-3)]
    batches = max(1, len(labels) // batch)
    for _ in range(-(-steps // batches)):
        for chosen in np.array_split(random.permutation(len(labels)), batches):
            feature = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            row = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            now = FactorisationMachine(bias, weights, factors)
            error = 1 / (1 + np.exp(-raw_scores(now, row, feature, value, len(chosen)))) - labels[chosen]
            push = error[row] * value / len(chosen)
            bias -= rate * error.mean()
            slope = np.bincount(feature, weights=push, minlength=FEATURES) + decay * weights
            seen[0] += slope ** 2
            slopes = np.empty_like(factors)
            for k in range(FACTORS):
                own = factors[feature, k] * value
                sums = np.bincount(row, weights=own, minlength=len(chosen))
                slopes[:, k] = np.bincount(feature, weights=push * (sums[row] - own), minlength=FEATURES)
            slopes += decay * factors
            seen[1] += slopes ** 2
            weights = weights - rate * slope / np.sqrt(seen[0])
            factors = factors - rate * slopes / np.sqrt(seen[1])
    return FactorisationMachine(float(bias), weights, factors)


def train(sample: DataFrame) -> FactorisationMachine:
    """Fit on (text, label) rows. Their number must be bounded: the sparse
    rows are gathered on the driver. With one class or none, every text gets
    that class's share."""

    def compute(data: np.ndarray, starts: np.ndarray) -> tuple[list, list]:
        row, feature, value = features(data, starts)
        order = np.argsort(row, kind="stable")
        cuts = np.cumsum(np.bincount(row, minlength=len(starts) - 1))[:-1]
        return (list(map(np.ascontiguousarray, np.split(feature[order].astype(np.int32), cuts))),
                list(map(np.ascontiguousarray, np.split(value[order].astype(np.float32), cuts))))

    made = map_texts(sample, compute, [StructField("feature", ArrayType(IntegerType())),
                                       StructField("value", ArrayType(FloatType()))])
    table = made.orderBy("doc_id").select("label", "feature", "value").toArrow().to_pandas()
    return fit(list(zip(table.feature, table.value)), table.label.to_numpy(np.float64))


def score(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Replace the text by its ``score``. Null and empty texts are scored by
    their structure features alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray]:
        raw = raw_scores(shared.value, *features(data, starts), len(starts) - 1)
        return (1 / (1 + np.exp(-np.clip(raw, -50, 50))),)

    return map_texts(documents, compute, [StructField("score", DoubleType())])


def quality_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """A model of ``labels.quality`` from up to ``rows`` labelled documents
    outside the held-out fifth."""
    return train(labelled_texts(documents, labels, "quality", fold_of(F.col("doc_id"), 5) != 0, rows))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; 1 in ``predicted`` means keep."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    model = quality_model(documents, spark.read.parquet(table_path(data_dir, "labels")))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
