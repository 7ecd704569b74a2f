"""Streaming ingest into the raw chat sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.ingest import (encode_raw_message, normalize_events, select_channels,
                                       strip_envelope)
from chatlens.streaming import start_append


def start_listener_ingest(events: DataFrame, channels: Sequence[str], sink: str,
                          checkpoint: str, trigger: dict | None = None,
                          fmt: str = "parquet", options: dict | None = None) -> StreamingQuery:
    """Listener events of the chosen channels -> raw message JSON values."""
    rows = encode_raw_message(normalize_events(select_channels(events, channels)))
    return start_append(rows, sink, checkpoint, trigger, fmt, options)


def start_request_ingest(requests: DataFrame, sink: str, checkpoint: str,
                         trigger: dict | None = None, fmt: str = "parquet",
                         options: dict | None = None) -> StreamingQuery:
    """HTTP ingest requests -> POST only, metadata stripped -> raw chat sink."""
    rows = strip_envelope(requests, keep_only_posts=True)
    return start_append(rows, sink, checkpoint, trigger, fmt, options)
