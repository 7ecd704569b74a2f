"""Enriched history: wire encoding, replay audit and replay removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.time import format_iso_utc_millis, utc_date
from chatlens.sources.enriched import ENRICHED_FIELDS, enriched_columns_from
from chatlens.functions.json import compute_once, parse_object
from chatlens.sources.records import distinct_records


def encode_enriched(enriched: DataFrame) -> DataFrame:
    """message_id, value: the enriched topic's JSON, keys in wire order.

    NULL columns are omitted, the time is UTC ISO-8601 with milliseconds and
    ``Z``, the score a JSON number; reading it back gives the same row.
    """
    fields = [format_iso_utc_millis(F.col(c)).alias(c) if c == "timestamp" else F.col(c)
              for c in ENRICHED_FIELDS]
    return enriched.select("message_id", F.to_json(F.struct(*fields)).alias("value"))


def search_document() -> Column:
    """The typed enriched columns as a search index takes them: JSON without NULL fields,
    the time as Unix milliseconds."""
    return F.to_json(F.struct(*[F.unix_millis(c).alias(c) if c == "timestamp" else F.col(c) for c in ENRICHED_FIELDS]))


def message_documents(enriched_records: DataFrame) -> DataFrame:
    """doc_id, document for each distinct value of the enriched topic; the id is its hash."""
    values = enriched_records.select(F.sha2("value", 256).alias("doc_id"), F.col("value").cast("string")).distinct()
    docs = compute_once(values, "_doc", parse_object(F.col("value")))
    return docs.select("doc_id", *enriched_columns_from(F.col("_doc"))).select(
        "doc_id", search_document().alias("document"))


def replayed_values(enriched_records: DataFrame) -> DataFrame:
    """keep_id, copies, record_ids, first_record_time for every value delivered
    under two or more record ids.  Values compare byte for byte."""
    distinct = distinct_records(enriched_records.select("record_id", "record_time", "value"))
    groups = (distinct.groupBy("value")
              .agg(F.min("record_id").alias("keep_id"),
                   F.count(F.lit(1)).alias("copies"),
                   F.array_sort(F.collect_list("record_id")).alias("record_ids"),
                   F.min("record_time").alias("first_record_time")))
    return groups.where(F.col("copies") >= 2).select("keep_id", "copies", "record_ids",
                                                     "first_record_time")


def dedupe_replays(enriched_records: DataFrame) -> DataFrame:
    """One typed row per distinct value: message_id is its smallest record_id and
    record_time its earliest record time."""
    distinct = distinct_records(enriched_records.select("record_id", "record_time", "value"))
    firsts = (distinct.groupBy("value")
              .agg(F.min("record_id").alias("message_id"),
                   F.min("record_time").alias("record_time")))
    doc = parse_object(F.col("value").cast("string"))
    return (firsts.select("message_id", "record_time", doc.alias("_doc"))
                  .select("message_id", "record_time", *enriched_columns_from(F.col("_doc"))))


def history_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows as the history table stores them: the ten fields (plus
    sent_at and classify_error when present), epoch_ms and the UTC ``date``
    partition column."""
    extra = [c for c in ("sent_at", "classify_error") if c in enriched.columns]
    return enriched.select(
        "message_id", *ENRICHED_FIELDS, *extra,
        F.unix_millis("timestamp").alias("epoch_ms"),
        utc_date(F.col("timestamp")).alias("date"))
