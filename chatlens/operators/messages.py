"""Raw chat records: content extraction, tokens, lenient parsing, quarantine.

Each value is parsed once into a VARIANT (``_doc``) and every field is read
from it with a JSON type check, so ``"true"`` is not a boolean and ``42`` is not
a string.  Copies of a landed record are removed after projecting to the
columns a job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.json import (boolean_field, compute_once, json_type, parse_object,
                                     scalar_text, string_field)
from chatlens.functions.text import tokens
from chatlens.functions.time import parse_day_first_utc
from chatlens.sources.records import distinct_records

FLAG_FIELDS = ("is_broadcaster", "is_mod", "is_subscriber", "is_vip")
TEXT_FIELDS = ("channel", "chatter_name", "timestamp", "content")


def with_doc(records: DataFrame) -> DataFrame:
    """Add ``_text`` (value as UTF-8) and ``_doc`` (the value parsed, only when
    it is a JSON object).  The parse runs once per record."""
    text = records.withColumn("_text", F.col("value").cast("string"))
    return compute_once(text, "_doc", parse_object(F.col("_text")))


def filter_content(doc, text) -> F.Column:
    """Content as the emote filter reads it: a string as is, a number or
    boolean as its JSON text, anything else (or any failure) the empty string."""
    return F.coalesce(scalar_text(doc, text, "content"), F.lit(""))


def extract_content(records: DataFrame) -> DataFrame:
    """record_id, content (never NULL)."""
    rows = with_doc(records).select("record_id", filter_content(F.col("_doc"), F.col("_text")).alias("content"))
    return distinct_records(rows)


def tokenize(records: DataFrame) -> DataFrame:
    """record_id, tokens: content split on runs of ASCII whitespace."""
    rows = with_doc(records).select(
        "record_id", tokens(filter_content(F.col("_doc"), F.col("_text"))).alias("tokens"))
    return distinct_records(rows)


def message_columns(doc) -> list:
    """The parsed message fields, typed strictly."""
    return [
        string_field(doc, "channel").alias("channel"),
        string_field(doc, "chatter_name").alias("chatter_name"),
        *[boolean_field(doc, f).alias(f) for f in FLAG_FIELDS],
        string_field(doc, "content").alias("content"),
    ]


def parsed_message_columns(doc) -> list:
    """message_id, the typed fields, timestamp (record time), sent_at and
    malformed, from records that carry ``_doc``."""
    return [
        F.col("record_id").alias("message_id"),
        *message_columns(doc),
        F.col("record_time").alias("timestamp"),
        parse_day_first_utc(string_field(doc, "timestamp")).alias("sent_at"),
        doc.isNull().alias("malformed"),
    ]


def parse_messages(records: DataFrame) -> DataFrame:
    """message_id, channel, chatter_name, four flags, content, timestamp
    (record time), sent_at (payload time read as UTC), malformed."""
    docs = with_doc(records)
    rows = docs.select(*parsed_message_columns(F.col("_doc")))
    return distinct_records(rows, "message_id")


def quarantine_reason(doc, text) -> F.Column:
    """First rule a record breaks, or NULL when it is well formed."""
    content_kind = json_type(doc, "content")
    mistyped = content_kind != "STRING"
    for name in ("channel", "chatter_name", "timestamp"):
        kind = json_type(doc, name)
        mistyped = mistyped | (kind.isNotNull() & (kind != "STRING"))
    for name in FLAG_FIELDS:
        kind = json_type(doc, name)
        mistyped = mistyped | (kind.isNotNull() & (kind != "BOOLEAN"))
    stamp = string_field(doc, "timestamp")
    return (F.when(text.isNull(), F.lit("null_value"))
             .when(doc.isNull(), F.lit("not_object"))
             .when(content_kind.isNull() | (content_kind == "VOID"), F.lit("no_content"))
             .when(mistyped, F.lit("bad_type"))
             .when(stamp.isNotNull() & parse_day_first_utc(stamp).isNull(), F.lit("bad_timestamp")))


def quarantine_malformed_records(records: DataFrame) -> DataFrame:
    """record_id, reason, value (text) for unreadable or mistyped records.

    The main path does not drop these records; this is a side table for
    inspection and repair.
    """
    docs = compute_once(with_doc(records), "reason",
                        quarantine_reason(F.col("_doc"), F.col("_text")))
    rows = (docs.where(F.col("reason").isNotNull())
                .select("record_id", "reason", F.col("_text").alias("value")))
    return distinct_records(rows)


def arrival_lag_by_channel(messages: DataFrame, late_after_seconds: int = 900) -> DataFrame:
    """Per channel: records, timed (with sent_at), late (lag over the limit)
    and the largest lag in seconds; sizes watermarks from real arrival delays."""
    lag = (F.unix_micros("timestamp") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    return (messages.withColumn("_lag", lag)
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count("sent_at").alias("timed"),
                 F.count(F.when(F.col("_lag") > late_after_seconds, True)).alias("late"),
                 F.max("_lag").alias("max_lag_seconds")))

