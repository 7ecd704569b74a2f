"""Immutable, versioned emote dictionaries.

Each publish writes a new ``version=N`` folder (N above every number already
used at the target) holding the names as Parquet and the flat JSON-array
export, and only then a ``_COMPLETE`` marker.  Readers take the highest
complete version, so a half-written version is never seen and earlier
versions are never changed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.session import list_dir, path_exists, write_marker

COMPLETE = "_COMPLETE"


def versions(spark: SparkSession, target: str, complete_only: bool = True) -> list[int]:
    found = []
    for name in list_dir(spark, target):
        match = re.fullmatch(r"version=(\d+)", name)
        if not match:
            continue
        if complete_only and not path_exists(spark, f"{target}/{name}/{COMPLETE}"):
            continue
        found.append(int(match.group(1)))
    return sorted(found)


def export_row(names: DataFrame, version: int) -> DataFrame:
    """version, emotes, body: the JSON array of distinct names sorted by code point."""
    flat = names.select("emote").where(F.col("emote").isNotNull()).distinct()
    return flat.agg(
        F.lit(version).cast("long").alias("version"),
        F.count(F.lit(1)).alias("emotes"),
        F.to_json(F.array_sort(F.collect_list("emote"))).alias("body"))


def publish_dictionary(spark: SparkSession, dictionary: DataFrame, target: str) -> DataFrame:
    """Publish ``dictionary`` (channel, emote) as a new version; return the
    version row (version, emotes, body) read back from the store.

    The flat export is one JSON document by nature, so all names pass through
    one row there; the Parquet form has no such row.
    """
    used = versions(spark, target, complete_only=False)
    version = (used[-1] if used else 0) + 1
    folder = f"{target}/version={version}"
    rows = dictionary if "channel" in dictionary.columns else dictionary.withColumn(
        "channel", F.lit(None).cast("string"))
    rows = rows.select("channel", "emote").where(F.col("emote").isNotNull()).distinct()
    rows.write.mode("errorifexists").parquet(f"{folder}/names")
    export_row(rows, version).write.mode("errorifexists").parquet(f"{folder}/export")
    write_marker(spark, f"{folder}/{COMPLETE}", str(version))
    return spark.read.parquet(f"{folder}/export")


def latest_version(spark: SparkSession, target: str) -> int:
    complete = versions(spark, target)
    if not complete:
        raise FileNotFoundError(f"no complete dictionary version under {target}")
    return complete[-1]


def read_version(spark: SparkSession, target: str, version: int) -> DataFrame:
    """channel, emote of one complete version."""
    return spark.read.parquet(f"{target}/version={version}/names")
