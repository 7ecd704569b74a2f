"""Enriched chat delivered to a search index as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.history import message_documents
from chatlens.session import path_exists, write_marker
from chatlens.sinks import write_once
from chatlens.streaming import apply_trigger

SEARCH_MAPPING = """{"mappings": {"properties": {
  "timestamp": {"type": "date", "format": "epoch_millis"},
  "sentiment": {"type": "double"}, "emotion": {"type": "keyword"},
  "channel": {"type": "keyword"}, "chatter_name": {"type": "keyword"}, "content": {"type": "text"},
  "is_subscriber": {"type": "boolean"}, "is_mod": {"type": "boolean"},
  "is_vip": {"type": "boolean"}, "is_broadcaster": {"type": "boolean"}}}}"""


def write_mapping(spark: SparkSession, target: str) -> None:
    """Write the field types of the index to ``mapping.json`` unless they are there."""
    if not path_exists(spark, f"{target}/mapping.json"):
        write_marker(spark, f"{target}/mapping.json", SEARCH_MAPPING)


def start_search_index(spark: SparkSession, enriched_records: DataFrame, target: str, checkpoint: str,
                       trigger: dict | None = None, fmt: str = "parquet",
                       options: dict | None = None) -> StreamingQuery:
    """Deliver every message of the enriched stream, one document for each distinct value.

    A document's id is a hash of the value.  An index keeps one document per id, so
    replays and restarts change nothing there, and no state is kept.  With the format of
    an index connector, documents go to the index named ``target`` (tell it in
    ``options`` that ``doc_id`` is the id, and create the index with ``SEARCH_MAPPING``);
    other formats write the folder of an index that ``read_index`` reads.
    """
    files = fmt in ("parquet", "json", "orc")
    if files:
        write_mapping(spark, target)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        documents = message_documents(batch)
        if files:
            write_once(documents, f"{target}/documents/batch_id={batch_id}", fmt=fmt, options=options)
        else:
            documents.write.format(fmt).options(**(options or {})).mode("append").save(target)

    writer = enriched_records.select("value").writeStream.foreachBatch(run_batch) \
        .option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def read_index(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """doc_id, document: the content of an index kept as files."""
    return spark.read.format(fmt).schema("doc_id string, document string").load(f"{target}/documents") \
        .select("doc_id", "document").distinct()
