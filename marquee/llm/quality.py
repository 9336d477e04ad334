"""A text quality classifier: hashed word n-grams, logistic regression, FTRL updates.

Every text is the bag of its words and word pairs, hashed into a fixed number
of weights.  Training follows the regularised leader with a learning rate per
weight, so rare features keep learning while frequent ones settle, and L1
regularisation leaves most weights at zero.  A score is a sparse dot product
through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.inputs import small_parts
from marquee.llm.words import U, hash_words, mix

BITS = 20
SAMPLE = 20_000
ACCEPT = 0.7
PAIR = U(0x9E3779B97F4A7C15)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, in order, and each text's limits among them.

    A text of n words has n word features, n - 1 pair features and a first one
    that all texts share; it is the only one of an empty text.
    """
    hashes, _, _, counts = hash_words(column)
    ends = np.cumsum(counts)
    rows = len(counts)
    pairs = mix(hashes[:-1] * PAIR + hashes[1:]) if len(hashes) else hashes
    inside = np.ones(len(pairs), dtype=bool)
    inside[ends[(ends > 0) & (ends < len(hashes))] - 1] = False
    row = np.repeat(np.arange(rows), counts)
    keys = np.concatenate([np.zeros(rows, dtype=U), hashes, pairs[inside]])
    owner = np.concatenate([np.arange(rows), row, row[:-1][inside]])
    order = np.argsort(owner, kind="stable")
    numbers = (keys[order] >> U(64 - BITS)).astype(np.int64)
    return numbers, np.searchsorted(owner[order], np.arange(rows + 1))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class FollowTheLeader:
    """FTRL-proximal for logistic loss.

    ``z`` holds the sum of adjusted gradients and ``n`` the sum of squared ones;
    the weights follow from both in closed form.
    """

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.05):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        held = -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, held)

    def learn(self, numbers: np.ndarray, label: int) -> None:
        at, counts = np.unique(numbers, return_counts=True)
        x = bag_values(counts)
        w = self.weights(at)
        g = (sigmoid(w @ x) - label) * x
        rate = (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += g - rate * w
        self.n[at] += g * g


def bag_values(counts: np.ndarray) -> np.ndarray:
    """Feature values of a text: counts, scaled to the same total for short and long texts."""
    return counts * (10.0 / counts.sum())


def train(sample: DataFrame, passes: int = 3) -> np.ndarray:
    """Weights learned from a sample with columns text and label, in one task.

    The sample must be bounded; rows are visited in the order of their texts'
    hashes, so reruns agree.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rows = FollowTheLeader(), []
        for part in small_parts(batches):
            numbers, limits = features(part.column(0))
            rows += [(int(numbers[a:b].sum()), numbers[a:b].astype(np.int32), label)
                     for a, b, label in zip(limits, limits[1:], part.column(1).to_pylist())]
        rows.sort(key=lambda row: row[0] * 2654435761 % (1 << 32))
        for _ in range(passes):
            for _, numbers, label in rows:
                model.learn(numbers, label)
        weights = model.weights().astype(np.float32)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    found = sample.select("text", "label").repartition(1).mapInArrow(fit, "weights binary").first()
    if found is None:  # Spark can skip the task when the sample is empty
        return np.zeros(1 << BITS, dtype=np.float32)
    return np.frombuffer(found["weights"], dtype=np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """At most ``size`` labelled documents outside the held-out quarter, chosen by hash.

    The chosen ids are few by that bound, so they are sent to the documents.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id"))
              .select(F.col("doc_id").alias("_id"), F.col("quality").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(size))
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label")


def held_out(doc_id: str):
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, weights: np.ndarray, accept: float = ACCEPT) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``accept`` on) to documents.

    Needs doc_id and text; returns doc_id, held_out, score and predicted.  A
    null or empty text has the score of a text without features.  Every row
    gets a score, repeated ones the same.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            numbers, limits = features(part.column(1))
            sums = np.add.reduceat(model.value[numbers].astype(np.float64), limits[:-1])
            scores = sigmoid(sums * (10.0 / np.diff(limits)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)],
                                             names=["doc_id", "score"])

    return (docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= accept).cast("int").alias("predicted")))
