"""Properties of the metrics: shares sum to one, results do not depend on how
the input is partitioned, and late rows still reach their old bucket."""

import json

from pyspark.sql import functions as F

from chatlens.operators import metrics
from chatlens.plans import enriched_reports as R
from chatlens.sinks.rollup import read_rollup
from chatlens.sources.enriched import read_enriched
from chatlens.sources.tables import read_table
from chatlens.streaming.live_metrics import merge_batch


def test_shares_sum_to_one(spark, odd_dir):
    for df, by in [(R.emotion_share(spark, odd_dir), None),
                   (R.emotion_share_by_channel(spark, odd_dir), "channel"),
                   (R.subscriber_share(spark, odd_dir), None),
                   (R.subscriber_share_by_channel(spark, odd_dir), "channel")]:
        groups = df.groupBy(*([by] if by else [])).agg(F.sum("share").alias("s")).collect()
        assert groups and all(abs(r["s"] - 1.0) < 1e-9 for r in groups)


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    landed = read_table(spark, mid_dir, "enriched_records")

    def run(parts):
        rows = read_enriched(landed.repartition(parts))
        out = metrics.sentiment_over_time(rows, by=("channel",))
        return sorted((r["channel"] or "", r["bucket_start"], round(r["avg_sentiment"] or 0, 9),
                       r["messages"]) for r in out.collect())

    assert run(1) == run(13)


def test_late_rows_update_their_old_bucket(spark, tmp_path):
    # Enriched values made up for the test.
    def batch(rows):
        values = [(rid, None, json.dumps({"channel": "c", "timestamp": ts, "sentiment": s,
                                          "emotion": "happy", "is_subscriber": True}).encode())
                  for rid, ts, s in rows]
        return read_enriched(spark.createDataFrame(
            values, "record_id long, record_time timestamp, value binary"))

    target = str(tmp_path / "rollup")
    merge_batch(spark, batch([(1, "2026-03-02T10:00:05.000Z", 0.5)]), target, 0)
    merge_batch(spark, batch([(2, "2026-03-02T11:00:00.000Z", -0.5),
                              (3, "2026-03-02T10:00:20.000Z", 0.25)]), target, 1)
    merge_batch(spark, batch([(2, "2026-03-02T11:00:00.000Z", -0.5),
                              (3, "2026-03-02T10:00:20.000Z", 0.25)]), target, 1)
    rows = {r["bucket_start"].strftime("%H:%M:%S"): (r["messages"], r["scored"], r["sentiment_sum"])
            for r in read_rollup(spark, target).collect()}
    assert rows == {"10:00:00": (2, 2, 0.75), "11:00:00": (1, 1, -0.5)}
