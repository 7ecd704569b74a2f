"""Streaming enrichment: parse, score and deliver to history and topic.

Each micro-batch is enriched once and staged under its batch id before any
sink is written.  Both sinks are then fed from that staged copy, so they hold
the same rows, the model is never asked twice for a replayed batch, and a
failure between the two writes is repaired by the replay on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.emote_filter import Dictionary, kept_messages
from chatlens.operators.history import encode_enriched, history_rows
from chatlens.operators.messages import parse_messages
from chatlens.operators.scoring import classify_scores
from chatlens.sinks import write_once
from chatlens.sinks.history import write_history
from chatlens.sinks.topic import write_topic
from chatlens.sources.seen_offsets import stream_records
from chatlens.streaming import apply_trigger

ENRICHED_STREAM_COLUMNS = ("message_id", "channel", "content", "chatter_name", "is_subscriber",
                           "is_mod", "is_vip", "is_broadcaster", "timestamp", "sent_at",
                           "sentiment", "emotion", "classify_error")


def enrich_messages(messages: DataFrame, backend) -> DataFrame:
    """Parsed messages -> enriched rows.  Blank text scores 0/neutral without a
    model call; every other distinct text is sent once."""
    return classify_scores(messages, backend).select(*ENRICHED_STREAM_COLUMNS)


def enrich_records(kept_records: DataFrame, backend) -> DataFrame:
    """Emote-free raw records -> enriched rows (each record_id once)."""
    return enrich_messages(parse_messages(kept_records), backend)


def fan_out(spark: SparkSession, enriched: DataFrame, work: str, batch_id: int,
            history: str, topic: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Stage ``enriched`` once under ``batch_id``, then write both sinks from it.

    Re-running the same batch id finds the staged rows and both sink folders
    complete and writes nothing again, so no folder gets duplicates.  ``fmt`` and
    ``options`` are those of the topic (see ``chatlens.sinks.topic``).
    """
    staged = f"{work}/staged/batch_id={batch_id}"
    write_once(enriched, staged)
    rows = spark.read.parquet(staged)
    write_history(history_rows(rows), history, batch_id)
    write_topic(encode_enriched(rows), topic, batch_id, fmt, options)


def start_enrich_stream(spark: SparkSession, records: DataFrame, dictionary: Dictionary,
                        backend, work: str, history: str, topic: str,
                        trigger: dict | None = None,
                        set_lookup_limit: int | None = None, fmt: str = "parquet",
                        options: dict | None = None) -> StreamingQuery:
    """Raw chat stream -> emote filter -> scoring -> history and enriched topic.

    Records are parsed once, in the same pass as the emote filter.  The filter runs
    on each micro-batch, so a dictionary of any size can be joined.
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # The messages feed both the text lookup and the join back; keep them so
        # the source and the dedupe state are read once.
        kept = kept_messages(batch, dictionary, set_lookup_limit).persist()
        try:
            fan_out(spark, enrich_messages(kept, backend), work, batch_id, history, topic, fmt, options)
        finally:
            kept.unpersist()

    writer = (stream_records(records, "record_id", "record_time", "value").writeStream.foreachBatch(run_batch)
                  .option("checkpointLocation", f"{work}/checkpoint"))
    return apply_trigger(writer, trigger).start()


def read_enriched_history(spark: SparkSession, history: str) -> DataFrame:
    """History rows with the stream's columns (partition columns dropped)."""
    return spark.read.parquet(history).select(*ENRICHED_STREAM_COLUMNS)

