"""Streaming emote filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.emote_filter import Dictionary, drop_emote_messages
from chatlens.session import read_marker, write_marker
from chatlens.sinks import dictionary_store as store
from chatlens.sinks.topic import write_topic
from chatlens.sources.records import distinct_records
from chatlens.sources.seen_offsets import stream_records
from chatlens.streaming import apply_trigger


def start_emote_filter(records: DataFrame, dictionary: Dictionary, sink: str,
                       checkpoint: str, trigger: dict | None = None,
                       set_lookup_limit: int | None = None, fmt: str = "parquet",
                       options: dict | None = None) -> StreamingQuery:
    """Forward, unchanged, the records of a raw chat stream that hold no emote.

    The dictionary, of any size, is fixed for the life of the query.  Each
    micro-batch has a folder ``batch_id=N`` that is written once, so every record
    lands once across restarts.  With ``fmt="kafka"``, ``sink`` names a topic (see
    ``chatlens.sinks.topic``).
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        kept = drop_emote_messages(batch, dictionary, set_lookup_limit=set_lookup_limit)
        write_topic(kept, sink, batch_id, fmt, options)

    writer = (stream_records(records, "record_id", "record_time", "value").writeStream
              .foreachBatch(run_batch).option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


def start_filter_with_reload(spark: SparkSession, records: DataFrame, dictionary_store: str,
                             sink: str, checkpoint: str,
                             trigger: dict | None = None, fmt: str = "parquet",
                             options: dict | None = None) -> StreamingQuery:
    """Filter a chat stream with the newest complete dictionary version.

    Each micro-batch reads the store's highest complete version, so a version
    published while the query runs applies from the next batch on and earlier
    output is not revised.  The version used is recorded per batch id, so a
    replayed batch is filtered exactly as before; its output folder is written
    once, so a replay adds nothing.
    """
    ledger = f"{checkpoint}/dictionary_versions"

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        noted = read_marker(spark, f"{ledger}/{batch_id}")
        version = int(noted) if noted else store.latest_version(spark, dictionary_store)
        if not noted:
            write_marker(spark, f"{ledger}/{batch_id}", str(version))
        names = store.read_version(spark, dictionary_store, version)
        kept = drop_emote_messages(batch, Dictionary(names.select("emote").distinct()))
        write_topic(kept.withColumn("dictionary_version", F.lit(version).cast("long")),
                    sink, batch_id, fmt, options)

    writer = (distinct_records(records).writeStream.foreachBatch(run_batch)
                     .option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()
