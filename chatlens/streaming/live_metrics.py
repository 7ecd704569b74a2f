"""Live dashboard metrics from the enriched stream.

Each refresh (30 seconds by default) takes the newly landed enriched records,
drops landed copies, aggregates the batch into a partial rollup keyed by
(bucket, channel, subscriber flag, emotion) and merges it into a rollup table
(see ``chatlens.sinks.rollup``), which is compacted now and then.  Late rows
update their old bucket, a replayed batch is not counted twice, and the six
metrics are derived from sums, never by averaging averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.metrics import DEFAULT_BUCKET, metrics_from_rollup, rollup
from chatlens.sinks.rollup import add_batch, compact, read_rollup
from chatlens.sources.enriched import parse_enriched
from chatlens.streaming import apply_trigger


def merge_batch(spark: SparkSession, enriched: DataFrame, rollup_table: str, batch_id: int,
                bucket: str = DEFAULT_BUCKET) -> None:
    """Add one batch of typed enriched rows to the rollup table."""
    add_batch(rollup(enriched, bucket), rollup_table, batch_id)


def start_live_metrics(spark: SparkSession, enriched_records: DataFrame, rollup_table: str,
                       checkpoint: str, bucket: str = DEFAULT_BUCKET,
                       watermark: str | None = None, trigger: dict | None = None,
                       compact_every: int = 100) -> StreamingQuery:
    """Keep the rollup table current.

    Every record counts once, however late it lands; for that the ids of all
    records are kept as state.  A ``watermark`` on record time bounds the state,
    at the price of records that land later than it.  The rollup is compacted
    after every ``compact_every`` batches.
    """
    rows = parse_enriched(enriched_records)
    if watermark is None:
        rows = rows.dropDuplicates(["message_id"])
    else:
        rows = rows.withWatermark("record_time", watermark).dropDuplicates(["message_id", "record_time"])

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, rollup_table, batch_id, bucket)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, rollup_table)

    writer = rows.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def live_metrics(spark: SparkSession, rollup_table: str) -> DataFrame:
    return metrics_from_rollup(read_rollup(spark, rollup_table))
