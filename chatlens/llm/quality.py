"""Quality scores of documents by their nearest labelled neighbours.

A text becomes a histogram of hashed byte trigrams, weighted by how few labelled
texts have them and projected to the main directions of the labelled ones (latent
semantic analysis).  Every document is compared with every labelled vector, in
blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import with_results

BUCKETS = 4096
TERMS = BUCKETS + 1  # the last one counts words that repeat the word before them
REPEAT = 6  # a repeated word weighs as much as this many trigrams
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def term_counts(text: str) -> np.ndarray:
    """Square roots of the counts of a text's terms."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.zeros(TERMS, dtype=np.float32)
    if len(data) >= 3:
        hashed = data[:-2] * MIX[0] + data[1:-1] * MIX[1] + data[2:] * MIX[2]
        counts[:BUCKETS] = np.bincount((hashed ^ (hashed >> 15)) >> 3 & (BUCKETS - 1), minlength=BUCKETS)
    words = text.split()
    counts[BUCKETS] = REPEAT * sum(map(eq, words, words[1:]))
    return np.sqrt(counts)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


class NeighbourModel:
    """Labelled vectors and the projection to their space."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int = 64,
                 neighbours: int = 15, power: int = 8):
        self.labels = labels.astype(np.float32)
        self.neighbours, self.power = min(neighbours, len(labels)), power
        rare = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
        self.weights = rare.astype(np.float32)
        weighted = unit_rows(counts * self.weights)
        # Randomized subspace iteration finds the main directions.
        rng = np.random.default_rng(0)
        basis = rng.standard_normal((TERMS, min(dimensions, len(labels)))).astype(np.float32)
        for _ in range(5):
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        self.projection = basis.astype(np.float32)
        self.vectors = unit_rows(weighted @ self.projection)
        # Each label counts alike, however often it occurs.
        share = np.where(self.labels == 1, self.labels.mean(), 1 - self.labels.mean())
        self.balance = (0.5 / np.maximum(share, 1e-9)).astype(np.float32)

    def score(self, texts: list[str]) -> np.ndarray:
        """Between 0 and 1, higher where label 1 is likelier; 0.5 without any evidence."""
        scores = []
        for start in range(0, len(texts), 256):
            counts = np.stack([term_counts(t) for t in texts[start:start + 256]])
            vectors = unit_rows((counts * self.weights) @ self.projection)
            cosine = vectors @ self.vectors.T
            nearest = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, :self.neighbours]
            votes = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) ** self.power
            votes = votes * self.balance[nearest] + 1e-9
            scores.append((votes * (self.labels[nearest] - 0.5)).sum(axis=1) / votes.sum(axis=1) + 0.5)
            scores[-1][~counts.any(axis=1)] = 0.5
        return np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)


def fit(labelled: DataFrame, text: str, label: str, key: str) -> NeighbourModel:
    """Fit on rows labelled 0 or 1, one for each ``key``; ``sample_labels`` bounds them.

    Rows without a text or label are left out; of several with the same key, the
    smallest text counts.  Without any labelled row, every score is 0.5.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_counts(t).astype(np.float16).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["terms", "label"])

    usable = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)) \
        .select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.col(key).alias("key")) \
        .groupBy("key").agg(F.min(F.struct("text", "label")).alias("row")).select("row.*")
    counted = usable.mapInArrow(count, "terms binary, label int").toArrow()
    if not counted.num_rows:
        return NeighbourModel(np.zeros((2, TERMS), np.float32), np.array([0, 1]))
    terms = np.frombuffer(b"".join(counted.column(0).to_pylist()), np.float16).reshape(-1, TERMS)
    return NeighbourModel(terms.astype(np.float32), counted.column(1).to_numpy())


def sample_labels(labels: DataFrame, label: str, key: str, per_label: int = 2000) -> DataFrame:
    """At most ``per_label`` rows of each label, picked by a hash of ``key``."""
    parts = [labels.where(F.col(label) == value).select(key, label)
             .orderBy(F.xxhash64(key), key).limit(per_label) for value in (0, 1)]
    return parts[0].unionByName(parts[1])


def score(df: DataFrame, model: NeighbourModel, text: str = "text") -> DataFrame:
    """Add ``score`` for the whole text; a null text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.score([t or "" for t in texts.to_pylist()]).astype(float), pa.float64())

    return with_results(df, F.struct(run(F.col(text)).alias("score")), ["score"])
