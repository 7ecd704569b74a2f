"""Structured Streaming jobs: emote filter, enrichment with fan-out, feed,
live metrics and ingest.  Each ``start_*`` function returns the running
``StreamingQuery``; pass ``trigger={"availableNow": True}`` to drain what has
landed and stop (useful for backfills and tests)."""

from pyspark.sql import functions as F

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}


def apply_trigger(writer, trigger):
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def start_append(rows, sink, checkpoint, trigger=None, fmt="parquet", options=None):
    """Append the rows of a stream to the folder ``sink``, whose commit log gives
    exactly-once appends across restarts.

    With ``fmt="kafka"``, ``sink`` names a topic, which gets the column ``value``, or
    each row as JSON where there is none.
    """
    if fmt == "kafka" and "value" not in rows.columns:
        rows = rows.select(F.to_json(F.struct("*")).alias("value"))
    writer = (rows.writeStream.format(fmt).options(**(options or {}))
              .option("topic" if fmt == "kafka" else "path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return apply_trigger(writer, trigger).start()
