"""Transport records of the chat topics.

A landed record can appear twice as identical rows, so every consumer counts
each ``record_id`` once.  Deduplication is applied after projecting to the
columns a job needs, which keeps the shuffle narrow.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.session import allow_repeated_keys

TASK_RECORDS = 100_000  # records that one task holds at most while it removes copies


def distinct_records(df: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per key.

    Copies of a landed record are identical rows, so on a batch this is a
    plain ``distinct`` over the projected columns: a hash aggregate with a
    map-side combine and no sort, shuffling only the columns the caller kept.
    (``dropDuplicates`` would plan ``first()`` over strings as a sort
    aggregate.)  Columns that cannot be grouped (maps, variants) fall back to
    ``dropDuplicates`` on the key.

    A stream remembers every key it has seen.  A watermark would bound that
    state, but it would also drop each record that lands later than its delay,
    which one lagging partition is enough for.  Use the RocksDB state store for
    long-lived streams.
    """
    if df.isStreaming or any(isinstance(f.dataType, (T.MapType, T.VariantType)) for f in df.schema.fields):
        return df.dropDuplicates([key])
    return df.distinct()


def by_record(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Deal the records of a batch out by their key to all ``spark.sql.shuffle.partitions``
    tasks, and to more where a task would get over ``TASK_RECORDS`` of a landed table.

    The memory of a task thus stays the same however many records have landed.  Counting
    them reads no column.  A micro-batch is not counted, as that would compute it twice;
    its size is bounded by the stream's own settings.

    Removing copies and joining on the key then need no other shuffle.  The number is
    given, as adaptive execution would merge these tasks into few large ones, each of
    which holds its rows several times over while copies are removed.
    """
    if records.isStreaming:
        return records
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if records.inputFiles():
        tasks = max(tasks, math.ceil(records.count() / TASK_RECORDS))
    return records.repartition(tasks, key)


def decode_records(records: DataFrame) -> DataFrame:
    """message_id, value as UTF-8 text (unchanged), timestamp (record time)."""
    decoded = records.select(
        F.col("record_id").alias("message_id"),
        F.col("value").cast("string").alias("value"),
        F.col("record_time").alias("timestamp"))
    return distinct_records(decoded, "message_id")


def read_records(spark: SparkSession, source: str, fmt: str = "parquet",
                 options: dict | None = None, stream: bool = False) -> DataFrame:
    """Scan a message topic.

    ``fmt="kafka"`` reads a broker topic (``source`` is the topic name and the
    connector package must be on the classpath); file formats read landed
    records with the columns record_id, record_time, value.
    """
    allow_repeated_keys(spark)
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        raw = reader.format("kafka").options(**(options or {})).option("subscribe", source).load()
        return raw.select(
            F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"),
                        F.col("offset").cast("string")).alias("record_id"),
            F.col("timestamp").alias("record_time"), F.col("value"))
    if stream:
        from chatlens.sources.tables import stream_source_path
        schema = spark.read.format(fmt).options(**(options or {})).load(source).schema
        return reader.format(fmt).schema(schema).options(**(options or {})).load(
            stream_source_path(spark, source))
    return reader.format(fmt).options(**(options or {})).load(source)
