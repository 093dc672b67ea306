"""Text quality from labelled examples: logistic regression over hashed word n-grams.

Weights are trained with follow-the-regularised-leader updates, one example at a time, on a
bounded number of labelled documents, and are then sent to all executors (their size is fixed
by the number of hash buckets). Scoring adds up the weights of a document's n-grams.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campo.llm.text import texts_of

BUCKETS = 1 << 18
MOST_EXAMPLES = 20_000  # labelled documents that training reads
PASSES = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.5, 1.0


class Features:
    """Hashed one- and two-word n-grams with weights of Euclidean length one."""

    def __init__(self, buckets: int = BUCKETS):
        self.buckets, self.known = buckets, {}

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        words = text.lower().split()
        if len(self.known) > 500_000:
            self.known = {}
        known = self.known
        for w in set(words):
            if w not in known:
                known[w] = zlib.crc32(w)
        one = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(40)
        at, n = np.unique(np.concatenate([one, two]) % np.uint64(self.buckets), return_counts=True)
        value = np.sqrt(n)
        return at.astype(np.int64), value / max(1.0, np.sqrt((value**2).sum()))


def train(examples: list[tuple[bytes, int]], passes: int = PASSES, buckets: int = BUCKETS) -> np.ndarray:
    """Weights and, in the last place, the intercept. Without examples all are zero."""
    features = Features(buckets)
    rows = [(np.r_[at, buckets], np.r_[value, 1.0], y) for (at, value), y in ((features(t), y) for t, y in examples)]
    z, n = np.zeros(buckets + 1), np.zeros(buckets + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(passes):
        for at, value, y in rows:
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            g = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - y) * value
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / ALPHA * w
            n[at] = ni + g * g
    return weights(z, n)


def fit(labelled: DataFrame, most_examples: int = MOST_EXAMPLES) -> np.ndarray:
    """Train on ``doc_id, text, quality``; rows without a label are left out.

    At most ``most_examples`` rows take part, chosen by the hash of their id. The examples go
    to one task in that order; the driver receives the weights.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [row for b in batches for row in zip(texts_of(b), b.column("quality").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([train(examples).astype("<f4").tobytes()])], ["weights"])

    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.xxhash64("text")]
    chosen = labelled.where("quality is not null").orderBy(*order).limit(most_examples).select("text", F.col("quality").cast("int"))
    rows = chosen.coalesce(1).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(rows[0][0], "<f4") if rows else np.zeros(BUCKETS + 1, "<f4")


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; an empty text gets the intercept's."""
    kept = [c for c in docs.columns if c.lower() != "score"]
    source = docs.select(*kept, F.col("text").cast("binary").alias("__text"))
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    fields = source.select(*kept, F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, features = sent.value, Features(len(sent.value) - 1)
        for batch in batches:
            sums = [float(weights[at] @ value) for at, value in map(features, texts_of(batch, "__text"))]
            result = 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64) + weights[-1], -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(result)], fields.names)

    return source.mapInArrow(run, fields)
