"""Importance resampling: draw the documents that look most like a target text collection.

Words and pairs of words fall into hashed buckets.  A bucket gains weight with its
frequency in the target texts and loses it with that in the documents; a document
weighs the mean gain of its features.  With Gumbel noise added to the weights, taking
the highest scores draws without replacement.

How high a drawn score must be is found without sorting all of them: each partition
reports the median of the keys still in question, the median of these, weighted by the
keys behind them, splits what is left, and the side without the wanted key goes.  Every
round discards about a quarter at least.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import materialize

BUCKETS = 10_000
# Bytes of UTF-8 text as parts of words: capitals become small, separators spaces.
FOLDED = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
               for b in range(256))
LAST_KEYS = 20_000  # so few keys in question are fetched instead of halved again


def features(text: str | None) -> np.ndarray:
    """The bucket of each word and of each pair of neighbouring words, repeats included."""
    words = (text or "").encode("utf-8").translate(FOLDED).split()
    hashes = list(map(crc32, words))
    # The hash of a pair goes on from that of its first word.
    spaced = map(crc32, repeat(b" "), hashes[:-1])
    hashes.extend(list(map(crc32, words[1:], spaced)))
    return np.array(hashes, dtype=np.int64) % BUCKETS


def bucket_counts(df: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts += np.bincount(features(value.as_py()), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "hits"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, hits in df.select(text).mapInArrow(run, "bucket long, hits long") \
            .groupBy("bucket").agg(F.sum("hits")).collect():
        counts[bucket] = hits
    return counts


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's smoothed frequencies."""
    all_target, all_source = int(target.sum()) + len(target), int(source.sum()) + len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for t, s in zip(target.tolist(), source.tolist(), strict=True)], dtype=np.int64)


def noise(key: int | None, seed: int) -> int:
    """Thousandths of Gumbel noise that depend on the key and the seed alone."""
    value = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((value + 0.5) / 2**32)))


def weigh(df: DataFrame, gain: np.ndarray, seed: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_features, weight, score`` of each text; one without words weighs 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(1)]
            weight = [int(gain[f].sum()) // len(f) if len(f) else 0 for f in found]
            score = [w + noise(k, seed) for w, k in zip(weight, batch.column(0).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, pa.int64()) for v in ([len(f) for f in found], weight, score))],
                ["key", "n_features", "weight", "score"])

    return df.select(F.col(key).cast("long"), text).mapInArrow(
        run, "key long, n_features long, weight long, score long")


def _inside(low: tuple | None, high: tuple | None) -> Column:
    """Whether a place lies between two others, themselves not included."""
    down, key = F.col("down"), F.col("key")
    after = F.lit(True) if low is None else (down > low[0]) | ((down == low[0]) & (key > low[1]))
    before = F.lit(True) if high is None else (down < high[0]) | ((down == high[0]) & (key < high[1]))
    return after & before


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lower median place of a partition, and how many places it has."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if parts:
        down, key = (np.concatenate(column) for column in zip(*parts, strict=True))
        middle = (len(down) - 1) // 2
        at = np.partition(down, middle)[middle]
        same = np.sort(key[down == at])
        yield pa.RecordBatch.from_arrays(
            [pa.array([at]), pa.array([same[middle - np.count_nonzero(down < at)]]), pa.array([len(down)])],
            ["down", "key", "rows"])


def nth_place(places: DataFrame, n: int, last_keys: int = LAST_KEYS) -> tuple[int, int]:
    """The ``n``-th smallest (from 1) of the pairs ``down, key``, found by medians of medians."""
    low = high = None
    while True:
        left = places.where(_inside(low, high))
        medians = sorted(tuple(r) for r in left.mapInArrow(_medians, "down long, key long, rows long").collect())
        rows = np.cumsum([r[2] for r in medians])
        if rows[-1] <= last_keys:
            return sorted(tuple(r) for r in left.collect())[n - 1]
        middle = medians[int(np.searchsorted(rows, rows[-1] / 2))][:2]
        at_middle = (F.col("down") == middle[0]) & (F.col("key") == middle[1])
        smaller, same = left.agg(F.count_if(_inside(None, middle)), F.count_if(at_middle)).first()
        if n <= smaller:
            high = middle
        elif n <= smaller + same:
            return middle
        else:
            low, n = middle, n - smaller - same


def _ranked(rows: DataFrame) -> DataFrame:
    """Sort by falling score, then key, and add ``rank`` from 1."""
    # The high bits of this id are the partition, the others the place in it.
    stored = materialize(rows.orderBy(F.desc("score"), "key").withColumn("at", F.monotonically_increasing_id()),
                         "resampling-winners")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = stored.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))  # one row for each partition
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    starts = F.broadcast(sizes.select("part", before.alias("before")))
    return stored.withColumn("part", part).join(starts, "part") \
        .withColumn("rank", F.col("before") + place + 1).drop("part", "before", "at")


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents, those most like the ``target`` texts more often.

    Returns ``key, n_features, weight, score, rank`` for every document; ``rank`` is its
    place among those drawn, by falling score and then key, and null for the others.
    Only documents with a key and at least ``least_words`` words can be drawn.  Of
    repeated rows at the border as many are drawn as places are left.
    """
    gain = gains(bucket_counts(target, text), bucket_counts(documents, text))
    weighed = materialize(weigh(documents, gain, seed, key, text), "resampling-weights")
    # A text of n words has 2 n - 1 features.
    able = F.col("key").isNotNull() & (F.col("n_features") >= 2 * least_words - 1)
    drawn = percent * weighed.where(able).count() // 100
    none = F.lit(None).cast("long")
    if drawn:
        places = weighed.where(able).select((-F.col("score")).alias("down"), "key")
        down, last = nth_place(places, drawn)
        high = able & ((F.col("score") > -down) | ((F.col("score") == -down) & (F.col("key") <= last)))
        rank = F.when(F.col("rank") <= drawn, F.col("rank"))
        won = _ranked(weighed.where(high)).withColumn("rank", rank)
        weighed = won.unionByName(weighed.where(~F.coalesce(high, F.lit(False))).withColumn("rank", none))
    else:
        weighed = weighed.withColumn("rank", none)
    return weighed.select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
