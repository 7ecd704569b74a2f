"""Jobs that audit, deduplicate, encode and load enriched history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.operators import history as H
from chatlens.functions.time import utc_date
from chatlens.operators.metrics import DEFAULT_BUCKET, rollup
from chatlens.session import new_work_dir
from chatlens.sinks import write_once, write_version
from chatlens.sinks.history import next_batch, read_history, write_history
from chatlens.sinks.rollup import MEASURES, compact, merge, read_rollup
from chatlens.sources.enriched import read_enriched
from chatlens.sources.tables import read_table
from chatlens.streaming.live_metrics import merge_batch
from chatlens.streaming.search_index import write_mapping


def _landed(spark, tables_dir):
    return read_table(spark, tables_dir, "enriched_records")


def replayed_enriched_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.replayed_values(_landed(spark, tables_dir))


def dedupe_enriched_replays(spark: SparkSession, tables_dir: str,
                            target: str | None = None) -> DataFrame:
    """Write history without restart replays (one row per distinct value) as a new
    version of its table and return it."""
    target = target or new_work_dir(spark, "deduped-history")
    return write_version(H.dedupe_replays(_landed(spark, tables_dir)), target)


def backfill_enriched_history(spark: SparkSession, tables_dir: str,
                              target: str | None = None) -> DataFrame:
    """Load the landed enriched topic into the date-partitioned history table.

    A rerun adds the records that landed since, and nothing twice.
    """
    target = target or new_work_dir(spark, "history")
    return add_to_history(spark, _landed(spark, tables_dir), target).drop("batch_id")


def add_to_history(spark: SparkSession, records: DataFrame, target: str) -> DataFrame:
    """Add the enriched records that the history at ``target`` lacks; return all of it.

    Known records are left out before their values are parsed.  One run at a time
    may add to a table.
    """
    batch = next_batch(spark, target)
    schema = H.history_rows(read_enriched(records)).withColumn("batch_id", F.lit(batch)).schema
    if batch:
        known = read_history(spark, target, schema).select(F.col("message_id").alias("record_id"))
        records = records.join(known, "record_id", "left_anti")
    write_history(H.history_rows(read_enriched(records)), target, batch)
    return read_history(spark, target, schema)


def grow_enriched_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the enriched topic day by day, each run offered all that had landed by
    then, and report per run what it added and how much of it came late."""
    target = target or new_work_dir(spark, "growing-history")
    landed = _landed(spark, tables_dir).withColumn("load_day", utc_date(F.col("record_time")))
    days = [r[0] for r in landed.select("load_day").distinct().orderBy("load_day").collect()]
    first = next_batch(spark, target)
    history = None
    for day in days:
        history = add_to_history(spark, landed.where(F.col("load_day") <= day).drop("load_day"), target)
    runs = spark.createDataFrame([(first + i, day) for i, day in enumerate(days)], "batch_id int, load_day date")
    if history is None:
        history = runs.select("batch_id", F.col("load_day").alias("date"))
    parts = history.groupBy("batch_id", "date").agg(F.count("*").alias("rows"))
    counts = parts.join(runs, "batch_id", "full").groupBy("batch_id", "load_day").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("added"),
        F.coalesce(F.sum(F.when(F.col("date") < F.col("load_day"), F.col("rows"))), F.lit(0)).alias("late"),
        F.count("rows").alias("partitions"))
    so_far = F.sum("added").over(Window.orderBy("batch_id"))  # one row for each run
    return counts.withColumn("history_rows", so_far).where(F.col("load_day").isNotNull()).drop("batch_id")


def rollup_compaction(spark: SparkSession, tables_dir: str, bucket: str = DEFAULT_BUCKET,
                      target: str | None = None) -> DataFrame:
    """Roll the enriched topic up by the hour of its landing, fold the hours into one row
    per key, and report how many rows that saved.  Both tables are written."""
    target = target or new_work_dir(spark, "compacted-rollup")
    rows = read_enriched(_landed(spark, tables_dir)).where(F.col("timestamp").isNotNull()).withColumn(
        "landed_hour", F.floor(F.unix_seconds("record_time") / 3600))
    hourly = write_version(rollup(rows, bucket, keys=("channel", "is_subscriber", "emotion", "landed_hour")),
                           f"{target}/hourly")
    folded = merge(hourly.withColumn("rows_saved", F.lit(1).cast("long")), measures=(*MEASURES, "rows_saved"))
    return write_version(folded.withColumn("rows_saved", F.col("rows_saved") - 1), f"{target}/compacted")


def export_search_documents(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Export enriched chat for a search index: ``bulk`` holds the lines of its bulk
    interface, ``mapping.json`` the field types.  Documents have fixed ids, so
    loading an export again replaces them."""
    target = target or new_work_dir(spark, "search-export")
    documents = H.dedupe_replays(_landed(spark, tables_dir)).select(
        F.col("message_id").cast("string").alias("doc_id"), H.search_document().alias("document"))
    write_once(documents, f"{target}/documents")
    documents = spark.read.schema(documents.schema).parquet(f"{target}/documents")
    action = F.to_json(F.struct(F.struct(F.col("doc_id").alias("_id")).alias("index")))
    write_once(documents.select(F.concat(action, F.lit("\n"), "document")), f"{target}/bulk", fmt="text")
    write_mapping(spark, target)
    return documents


def encode_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.encode_enriched(read_enriched(_landed(spark, tables_dir)))


def fan_out(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Deliver the enriched rows to both the history table and the enriched
    topic from one staged copy; return (sink, message_id) read back from both."""
    from chatlens.streaming.enrich import fan_out as deliver

    work = work or new_work_dir(spark, "fan-out")
    rows = read_enriched(_landed(spark, tables_dir)).drop("record_time")
    deliver(spark, rows, work, 0, f"{work}/history", f"{work}/topic")
    history = spark.read.parquet(f"{work}/history").select(
        F.lit("history").alias("sink"), "message_id")
    topic = spark.read.parquet(f"{work}/topic").select(F.lit("topic").alias("sink"), "message_id")
    return history.unionByName(topic)


def metric_rollup_upsert(spark: SparkSession, tables_dir: str,
                         bucket: str = DEFAULT_BUCKET, target: str | None = None) -> DataFrame:
    """Merge the enriched history into the rollup table one topic partition at
    a time (newest partition first), compact after the first merge, merge the
    first partition a second time, and return the rollup; it equals one
    aggregation over all rows."""
    target = target or new_work_dir(spark, "rollup")
    landed = _landed(spark, tables_dir)
    partitions = sorted((r[0] for r in landed.select("kafka_partition").distinct().collect()),
                        reverse=True)
    for batch_id, partition in enumerate(partitions):
        rows = read_enriched(landed.where(F.col("kafka_partition") == partition))
        merge_batch(spark, rows, target, batch_id, bucket)
        if batch_id == 0:
            compact(spark, target)
    if partitions:
        again = read_enriched(landed.where(F.col("kafka_partition") == partitions[0]))
        merge_batch(spark, again, target, 0, bucket)
    return read_rollup(spark, target)


# Reference SQL (DuckDB dialect) over views named after the landed tables.

def _typed(source: str) -> str:
    from chatlens.sources.enriched import TYPED_ENRICHED_SQL
    return TYPED_ENRICHED_SQL.format(source=source)


REPLAYED_ENRICHED_VALUES_SQL = """
SELECT min(record_id) AS keep_id, count(*) AS copies, list_sort(list(record_id)) AS record_ids,
       min(record_time) AS first_record_time
FROM (SELECT DISTINCT record_id, record_time, value FROM enriched_records)
GROUP BY value HAVING count(*) >= 2
"""

DEDUPE_ENRICHED_REPLAYS_SQL = _typed("""
SELECT min(record_id) AS record_id, min(record_time) AS record_time, value
FROM (SELECT DISTINCT record_id, record_time, value FROM enriched_records) GROUP BY value""")


def _backfill_sql() -> str:
    from chatlens.sources.enriched import ENRICHED_ROWS_SQL
    return f"""
SELECT message_id, is_subscriber, is_mod, channel, content, chatter_name, is_vip, is_broadcaster,
       timestamp, sentiment, emotion, epoch_ms(timestamp) AS epoch_ms, CAST(timestamp AS DATE) AS date
FROM ({ENRICHED_ROWS_SQL})
"""


BACKFILL_ENRICHED_HISTORY_SQL = _backfill_sql()


def _rollup_sql() -> str:
    from chatlens.sources.enriched import ENRICHED_ROWS_SQL
    return f"""
SELECT to_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 30000000)) / 1000000) AS bucket_start,
       channel, is_subscriber, emotion, count(*) AS messages, count(sentiment) AS scored,
       sum(sentiment) AS sentiment_sum
FROM ({ENRICHED_ROWS_SQL}) WHERE timestamp IS NOT NULL
GROUP BY ALL
"""


METRIC_ROLLUP_UPSERT_SQL = _rollup_sql()


def _growth_sql() -> str:
    from chatlens.sources.enriched import ENRICHED_ROWS_SQL
    return f"""
WITH h AS (SELECT CAST(record_time AS DATE) AS load_day, CAST(timestamp AS DATE) AS date FROM ({ENRICHED_ROWS_SQL}))
SELECT load_day, count(*) AS added, count(*) FILTER (WHERE date < load_day) AS late,
       count(DISTINCT coalesce(date, DATE '0001-01-01')) AS partitions,
       CAST(sum(count(*)) OVER (ORDER BY load_day) AS BIGINT) AS history_rows
FROM h GROUP BY load_day
"""


GROW_ENRICHED_HISTORY_SQL = _growth_sql()


def _compaction_sql() -> str:
    from chatlens.sources.enriched import ENRICHED_ROWS_SQL
    return f"""
SELECT to_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 30000000)) / 1000000) AS bucket_start,
       channel, is_subscriber, emotion, count(*) AS messages, count(sentiment) AS scored,
       sum(sentiment) AS sentiment_sum,
       count(DISTINCT epoch_us(record_time) // 3600000000) - 1 AS rows_saved
FROM ({ENRICHED_ROWS_SQL}) WHERE timestamp IS NOT NULL
GROUP BY ALL
"""


ROLLUP_COMPACTION_SQL = _compaction_sql()
