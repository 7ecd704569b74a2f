"""The chat feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.feed import chat_feed
from chatlens.sources.enriched import read_enriched
from chatlens.streaming import start_append


def start_chat_feed(enriched_records: DataFrame, sink: str, checkpoint: str, tz: str = "UTC",
                    trigger: dict | None = None, fmt: str = "parquet",
                    options: dict | None = None) -> StreamingQuery:
    """Enriched topic stream -> display rows (time in ``tz``, icon, colour)."""
    rows = chat_feed(read_enriched(enriched_records, ("chatter_name", "timestamp", "emotion",
                                                      "sentiment", "content", "record_time")), tz)
    return start_append(rows, sink, checkpoint, trigger, fmt, options)
