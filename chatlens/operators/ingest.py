"""Ingest: listener events and HTTP envelopes become raw chat messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.json import parse_object
from chatlens.functions.time import format_day_first_utc

# Top-level envelope keys added by the HTTP ingest endpoint; everything else
# in an envelope is the message and is kept as it is.
ENVELOPE_METADATA = ("user_agent", "event", "url", "http", "@timestamp", "host", "@version")

RAW_MESSAGE_FIELDS = ("channel", "timestamp", "chatter_name", "is_broadcaster", "is_mod",
                      "is_subscriber", "is_vip", "content")


def select_channels(events: DataFrame, channels: Sequence[str] | DataFrame) -> DataFrame:
    """Events of the configured channels (exact, case-sensitive names).

    ``channels`` is a list of logins, or a one-column DataFrame of logins for
    very long lists (then a semi-join, broadcast by AQE when it is small).
    """
    if isinstance(channels, DataFrame):
        wanted = channels.select(F.col(channels.columns[0]).alias("_name")).distinct()
        return events.join(wanted, events["channel.name"] == wanted["_name"], "left_semi")
    if not channels:
        raise ValueError("channels must name at least one login")
    return events.where(F.col("channel.name").isin(list(channels)))


def normalize_events(events: DataFrame) -> DataFrame:
    """event_id plus the eight raw-message fields; time as day-first UTC text.

    A NULL author gives NULL name and flags; the event is still returned.
    """
    return events.select(
        "event_id",
        F.col("channel.name").alias("channel"),
        format_day_first_utc(F.col("timestamp")).alias("timestamp"),
        F.col("author.display_name").alias("chatter_name"),
        F.col("author.is_broadcaster").alias("is_broadcaster"),
        F.col("author.is_mod").alias("is_mod"),
        F.col("author.is_subscriber").alias("is_subscriber"),
        F.col("author.is_vip").alias("is_vip"),
        "content")


def encode_raw_message(normalized: DataFrame, key: str = "event_id") -> DataFrame:
    """key, value: the raw message as one JSON object; NULLs written as null."""
    value = F.to_json(F.struct(*RAW_MESSAGE_FIELDS), {"ignoreNullFields": "false"})
    return normalized.select(key, value.alias("value"))


def dedupe_listener_events(events: DataFrame) -> DataFrame:
    """event_id (smallest of the group), copies: events received twice after a
    reconnect collapse into one.  All compared fields must be equal, NULLs
    equal to NULLs; event_id is ignored."""
    keys = [F.col("channel.name").alias("_channel"), "timestamp", "content", "echo",
            F.col("author.display_name").alias("_name"),
            F.col("author.is_broadcaster").alias("_b"), F.col("author.is_mod").alias("_m"),
            F.col("author.is_subscriber").alias("_s"), F.col("author.is_vip").alias("_v")]
    return (events.select("event_id", *keys)
            .groupBy("_channel", "timestamp", "content", "echo", "_name", "_b", "_m", "_s", "_v")
            .agg(F.min("event_id").alias("event_id"), F.count(F.lit(1)).alias("copies"))
            .select("event_id", "copies"))


def is_post(envelope_doc) -> F.Column:
    """http.method is exactly the string POST."""
    method = F.variant_get(envelope_doc, "$.http.method", "variant")
    return F.coalesce(
        (F.schema_of_variant(method) == "STRING") & (F.variant_get(method, "$", "string") == "POST"),
        F.lit(False))


def keep_posts(requests: DataFrame) -> DataFrame:
    """request_id, received_at of requests whose method is exactly POST."""
    doc = parse_object(F.col("envelope"))
    return requests.where(is_post(doc)).select("request_id", "received_at")


def strip_envelope(requests: DataFrame, keep_only_posts: bool = False) -> DataFrame:
    """request_id, value: the envelope without the ingest metadata keys.

    Nested keys with those names stay.  Key order is not preserved (JSON
    objects are unordered).
    """
    parsed = requests.select("request_id", parse_object(F.col("envelope")).alias("_doc"))
    parsed = parsed.where(F.col("_doc").isNotNull())
    if keep_only_posts:
        parsed = parsed.where(is_post(F.col("_doc")))
    members = F.variant_get(F.col("_doc"), "$", "map<string,variant>")
    kept = F.map_filter(members, lambda k, v: ~k.isin(*ENVELOPE_METADATA))
    return parsed.select("request_id", F.to_json(kept).alias("value"))

