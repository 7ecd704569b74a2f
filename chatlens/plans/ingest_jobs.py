"""Jobs over listener events and HTTP ingest requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import ingest as I
from chatlens.session import new_work_dir
from chatlens.sources.tables import read_table, stream_table
from chatlens.streaming.ingest import start_listener_ingest, start_request_ingest

# The channel followed when none is configured: the largest channel of the
# landed chat.
DEFAULT_CHANNELS = ("brimwoldlive",)


def select_channels(spark: SparkSession, tables_dir: str,
                    channels: Sequence[str] = DEFAULT_CHANNELS) -> DataFrame:
    events = I.select_channels(read_table(spark, tables_dir, "chat_events"), channels)
    return events.select("event_id", F.col("channel.name").alias("channel"))


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.normalize_events(read_table(spark, tables_dir, "chat_events"))


def dedupe_listener_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dedupe_listener_events(read_table(spark, tables_dir, "chat_events"))


def keep_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.keep_posts(read_table(spark, tables_dir, "ingest_requests"))


def strip_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.strip_envelope(read_table(spark, tables_dir, "ingest_requests"))


def normalize_listener_events(spark: SparkSession, tables_dir: str,
                              channels: Sequence[str] = DEFAULT_CHANNELS,
                              work: str | None = None) -> DataFrame:
    """Stream the listener events of ``channels`` into the raw chat sink
    (drained with availableNow) and return the sink's rows."""
    work = work or new_work_dir(spark, "listener-ingest")
    query = start_listener_ingest(stream_table(spark, tables_dir, "chat_events"), channels,
                                  f"{work}/sink", f"{work}/checkpoint",
                                  trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.parquet(f"{work}/sink")


def ingest_chat_requests(spark: SparkSession, tables_dir: str,
                         work: str | None = None) -> DataFrame:
    """Stream HTTP ingest requests into the raw chat sink (POST only, metadata
    stripped) and return the sink's rows."""
    work = work or new_work_dir(spark, "request-ingest")
    query = start_request_ingest(stream_table(spark, tables_dir, "ingest_requests"),
                                 f"{work}/sink", f"{work}/checkpoint",
                                 trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.parquet(f"{work}/sink")


# Reference SQL (DuckDB dialect) over views named after the landed tables.

SELECT_CHANNELS_SQL = """
SELECT event_id, channel.name AS channel FROM chat_events WHERE channel.name IN ('brimwoldlive')
"""

NORMALIZE_EVENTS_SQL = """
SELECT event_id, channel.name AS channel, strftime(timestamp, '%d-%m-%Y %H:%M:%S') AS timestamp,
       author.display_name AS chatter_name, author.is_broadcaster AS is_broadcaster,
       author.is_mod AS is_mod, author.is_subscriber AS is_subscriber, author.is_vip AS is_vip,
       content
FROM chat_events
"""

DEDUPE_LISTENER_EVENTS_SQL = """
SELECT min(event_id) AS event_id, count(*) AS copies FROM chat_events
GROUP BY channel.name, timestamp, content, echo, author.display_name, author.is_broadcaster,
         author.is_mod, author.is_subscriber, author.is_vip
"""

KEEP_POSTS_SQL = """
SELECT request_id, received_at FROM ingest_requests
WHERE json_valid(envelope) AND json_type(envelope) = 'OBJECT'
  AND json_type(envelope, '$.http.method') = 'VARCHAR'
  AND json_extract_string(envelope, '$.http.method') = 'POST'
"""
