"""Mergeable metric rollups.

A rollup is a table of partial aggregates (messages, scored count and score sum) that
add up by key.  Each batch's part is written once into a folder of its own, so merging a
batch again changes nothing, and late rows update their old bucket.  ``compact`` sums all
batches up to the newest into one folder, so that reads stay short.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.session import list_dir, path_exists
from chatlens.sinks import write_once

KEYS = ("bucket_start", "channel", "is_subscriber", "emotion")
MEASURES = ("messages", "scored", "sentiment_sum")


def add_batch(partial: DataFrame, target: str, batch_id: int) -> bool:
    """Merge one batch's partial rollup; a batch already merged is skipped.

    Batches are numbered from 0 without gaps, as a stream numbers them.
    """
    return write_once(partial, f"{target}/batches/batch_id={batch_id}")


def _complete(spark: SparkSession, folder: str, name: str, above: int = -1) -> list[int]:
    """Numbers of the complete folders ``name=N`` with N over ``above``."""
    found = sorted(int(m[1]) for entry in list_dir(spark, folder) if (m := re.fullmatch(rf"{name}=(\d+)", entry)))
    return [n for n in found if n > above and path_exists(spark, f"{folder}/{name}={n}/_SUCCESS")]


def merge(partials: DataFrame, keys: Sequence[str] = KEYS, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per key with the measures summed."""
    return partials.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def read_rollup(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """The rollup of all batches, or of those up to number ``upto``."""
    compacted = _complete(spark, f"{target}/compacted", "upto")[-1:]
    batches = _complete(spark, f"{target}/batches", "batch_id", *compacted)
    folders = [f"{target}/compacted/upto={n}" for n in compacted] + \
        [f"{target}/batches/batch_id={n}" for n in batches if upto is None or n <= upto]
    if not folders:
        raise FileNotFoundError(f"no merged batch under {target}")
    return merge(spark.read.parquet(*folders).select(*KEYS, *MEASURES))


def compact(spark: SparkSession, target: str) -> None:
    """Sum the batches merged so far into one folder; later ones are added when reading."""
    done = _complete(spark, f"{target}/compacted", "upto")[-1:]
    last = done[0] if done else -1
    for batch in _complete(spark, f"{target}/batches", "batch_id", last):
        if batch != last + 1:  # the batch between is not merged yet
            break
        last = batch
    if last > (done[0] if done else -1):
        write_once(read_rollup(spark, target, last), f"{target}/compacted/upto={last}")
