"""A text model learned from earlier answers, which scores chat without a hosted model.

The words of a text and its pairs of neighbouring words fall into hashed buckets.  What
is learned of a bucket is how far the scores of its texts lie from the mean, drawn
towards it where there are few, and how often each emotion came with it.  Counting is
one distributed pass over the examples, and the model has one size whatever their
number.  How much the buckets are trusted is measured on texts that are held out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import EMOTIONS
from chatlens.models.lexicon import reply_for
from chatlens.session import shipped_by_value
from chatlens.sinks import newest_version, write_version

BUCKETS = 1 << 16
PARTS = 5  # texts are dealt out to so many parts; two of them are held out in turn
UNIT = 10**9  # scores are summed as whole numbers, so that their order doesn't matter
SHRINKS = (1.0, 10.0, 100.0)  # mean scores that each bucket starts from, as if seen so often
LABEL_SHRINK = 5.0
WORD = re.compile(r"\w+|[^\w\s]")
COLUMNS = ["part", "bucket", "texts", "total", *EMOTIONS]


def buckets(text: str) -> list[int]:
    """The buckets of a text, each once.  The last bucket of the model counts every text."""
    words = WORD.findall(text.lower())
    return sorted({crc32(g.encode("utf-8", "replace")) % BUCKETS
                   for g in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))]})


def part_of(text: str) -> int:
    return crc32(text.encode("utf-8", "replace")) % PARTS


@dataclass
class TextModel:
    """Counts of each bucket (texts, total score, texts of each emotion) and three settings:
    how strongly buckets are drawn to the mean, how much they move a score, and whether
    they decide the emotion, which is else the most usual one."""

    counts: np.ndarray
    shrink: float = SHRINKS[0]
    weight: float = 0.0
    by_label: bool = True

    def __post_init__(self):
        texts, total, labels = self.counts[:, 0], self.counts[:, 1] / UNIT, self.counts[:, 2:]
        self.mean = total[-1] / max(texts[-1], 1)
        self.effects = (total - texts * self.mean) / (texts + self.shrink)
        share = (labels[-1] + 1) / (texts[-1] + len(EMOTIONS))
        self.prior = np.log(share)
        self.evidence = np.log((labels + LABEL_SHRINK * share) / (texts[:, None] + LABEL_SHRINK)) - self.prior
        self.evidence *= self.by_label

    def lean(self, found: list[int]) -> float:
        """How far the buckets of a text lie from the mean."""
        return float(self.effects[found].mean()) if found else 0.0

    def score(self, text: str) -> tuple[float, str]:
        found = buckets(text)
        sentiment = min(1.0, max(-1.0, self.mean + self.weight * self.lean(found)))
        return round(sentiment, 6), EMOTIONS[int(np.argmax(self.prior + self.evidence[found].sum(axis=0)))]


class LearnedBackend:
    """Answers like a hosted chat model, from a ``TextModel``."""

    def __init__(self, model: TextModel):
        self.model = model

    def __call__(self):
        def client(texts):
            import pandas as pd

            return pd.Series([None if t is None else reply_for(*self.model.score(t)) for t in texts], dtype="object")

        return client


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((PARTS, BUCKETS + 1, 2 + len(EMOTIONS)), dtype=np.int64)
    for batch in batches:
        for text, sentiment, emotion in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            at = (part_of(text), [*buckets(text), BUCKETS])
            counts[at] += [1, round(sentiment * UNIT), *(int(emotion == e) for e in EMOTIONS)]
    part, bucket = np.nonzero(counts[:, :, 0])
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, bucket, *counts[part, bucket].T)], COLUMNS)


def _errors(examples: DataFrame, part: int, models: list[TextModel]) -> np.ndarray:
    """For each model, sums over the texts of a part: texts, squared distance from the
    mean, distance times lean, squared lean, and texts with the right emotion."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(models), 5))
        for batch in batches:
            for text, sentiment, emotion in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part_of(text) == part:
                    found = buckets(text)
                    for i, model in enumerate(models):
                        away, lean = sentiment - model.mean, model.lean(found)
                        sums[i] += (1, away * away, away * lean, lean * lean, model.score(text)[1] == emotion)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(models))), *map(pa.array, sums.T)],
                                         ["model", *"abcde"])

    with shipped_by_value():
        sums = examples.mapInArrow(run, "model long, a double, b double, c double, d double, e double")
    rows = sums.groupBy("model").agg(*[F.sum(c) for c in "abcde"]).orderBy("model").collect()
    return np.array([tuple(r)[1:] for r in rows])


def fit(examples: DataFrame) -> tuple[TextModel, dict] | None:
    """Learn from ``content, sentiment, emotion``; None if there are no examples.

    Also returns the errors on texts that were held out: mean squared error of the score
    and share of right emotions, beside those of always giving the most usual answer.
    The model itself learns from all examples.
    """
    examples = examples.select("content", F.col("sentiment").cast("double"), "emotion").where(
        "content is not null and sentiment is not null and emotion is not null")
    with shipped_by_value():
        counted = examples.mapInArrow(_count, ", ".join(f"{c} long" for c in COLUMNS))
    table = counted.groupBy("part", "bucket").agg(*[F.sum(c).alias(c) for c in COLUMNS[2:]]).toArrow()
    counts = np.zeros((PARTS, BUCKETS + 1, 2 + len(EMOTIONS)), dtype=np.int64)
    part, bucket, *values = (table.column(c).to_numpy() for c in COLUMNS)
    counts[part, bucket] = np.stack(values, axis=1)
    if not counts[:, -1, 0].any():
        return None

    tried = [TextModel(counts[2:].sum(axis=0), shrink) for shrink in SHRINKS]
    sums = _errors(examples, 1, tried)
    gains = np.maximum(sums[:, 2], 0) ** 2 / np.maximum(sums[:, 3], 1e-12)
    best = int(np.argmax(gains))
    weight = round(float(max(sums[best, 2], 0) / max(sums[best, 3], 1e-12)), 2)
    usual = int(np.argmax(counts[2:, -1, 2:].sum(axis=0)))
    by_label = bool(sums[best, 4] > counts[1, -1, 2 + usual])
    held_out = TextModel(counts[1:].sum(axis=0), SHRINKS[best], weight, by_label)
    texts, squares, product, leans, right = _errors(examples, 0, [held_out])[0].tolist()
    usual = int(np.argmax(counts[1:, -1, 2:].sum(axis=0)))
    report = {"held_out": int(texts), "squared_error": (squares - 2 * weight * product + weight**2 * leans) / max(texts, 1),
              "constant_squared_error": squares / max(texts, 1), "right_emotions": right / max(texts, 1),
              "constant_right_emotions": float(counts[0, -1, 2 + usual] / max(texts, 1))}
    return TextModel(counts.sum(axis=0), SHRINKS[best], weight, by_label), report


def save(spark: SparkSession, model: TextModel, report: dict, target: str) -> None:
    """Write the model and its report as the next version at ``target``."""
    used = np.flatnonzero(model.counts[:, 0])
    rows = pa.table([pa.array([model.shrink] * len(used)), pa.array([model.weight] * len(used)),
                     pa.array([model.by_label] * len(used)), pa.array(used), *map(pa.array, model.counts[used].T)],
                    ["shrink", "weight", "by_label", *COLUMNS[1:]])
    write_version(spark.createDataFrame([report]), f"{target}/report")
    write_version(spark.createDataFrame(rows), f"{target}/model")


def load(spark: SparkSession, target: str) -> TextModel:
    """The newest saved model."""
    table = spark.read.parquet(newest_version(spark, f"{target}/model")).toArrow()
    counts = np.zeros((BUCKETS + 1, 2 + len(EMOTIONS)), dtype=np.int64)
    counts[table.column("bucket").to_numpy()] = np.stack([table.column(c).to_numpy() for c in COLUMNS[2:]], axis=1)
    return TextModel(counts, *(table.column(c)[0].as_py() for c in ("shrink", "weight", "by_label")))


def load_report(spark: SparkSession, target: str) -> DataFrame:
    """The errors of the newest saved model on held-out texts, beside the constant answer's."""
    return spark.read.parquet(newest_version(spark, f"{target}/report"))
