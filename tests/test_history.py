"""Enriched history: wire round trip, replays, backfill reruns, rollup merges,
approximate metrics and the dictionary store."""

import json

import pytest
from pyspark.sql import functions as F

from chatlens.operators import metrics
from chatlens.operators.history import dedupe_replays, encode_enriched, replayed_values
from chatlens.plans import dictionary_jobs, enriched_reports, history_jobs
from chatlens.sinks import dictionary_store as store
from chatlens.sources.enriched import ENRICHED_COLUMNS, read_enriched
from chatlens.sources.tables import read_table

from .compare import assert_same, duck

REPLAYED_SQL = """
SELECT min(record_id) AS keep_id, count(*) AS copies, list_sort(list(record_id)) AS record_ids,
       min(record_time) AS first_record_time
FROM (SELECT DISTINCT record_id, record_time, value FROM enriched_records)
GROUP BY value HAVING count(*) >= 2
"""


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_replayed_values_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(replayed_values(read_table(spark, tables, "enriched_records")), duck(tables),
                REPLAYED_SQL)


def test_dedupe_keeps_one_row_per_value(spark, mid_dir):
    landed = read_table(spark, mid_dir, "enriched_records")
    deduped = dedupe_replays(landed)
    assert deduped.count() == landed.select("value").distinct().count()
    assert deduped.select("message_id").distinct().count() == deduped.count()


def test_encode_round_trips(spark, odd_dir):
    typed = read_enriched(read_table(spark, odd_dir, "enriched_records"))
    encoded = encode_enriched(typed)
    back = read_enriched(encoded.select(F.col("message_id").alias("record_id"),
                                        F.lit(None).cast("timestamp").alias("record_time"),
                                        F.col("value").cast("binary").alias("value")))
    cols = [c for c in ENRICHED_COLUMNS if c != "record_time"]
    assert back.select(*cols).exceptAll(typed.select(*cols)).count() == 0
    assert typed.select(*cols).exceptAll(back.select(*cols)).count() == 0
    sample = json.loads(encoded.where(F.col("value").contains("timestamp")).first()["value"])
    assert list(sample)[:2] == ["is_subscriber", "is_mod"] or "is_subscriber" not in sample
    assert "null" not in encoded.first()["value"]


def test_backfill_rerun_adds_nothing(spark, mid_dir, tmp_path):
    target = str(tmp_path / "history")
    first = history_jobs.backfill_enriched_history(spark, mid_dir, target).count()
    again = history_jobs.backfill_enriched_history(spark, mid_dir, target).count()
    assert first == again == enriched_reports.read_enriched_records(spark, mid_dir).count()


def test_fan_out_sinks_agree(spark, mid_dir):
    rows = history_jobs.fan_out(spark, mid_dir)
    hist = {r[0] for r in rows.where("sink = 'history'").select("message_id").collect()}
    topic = [r[0] for r in rows.where("sink = 'topic'").select("message_id").collect()]
    assert hist == set(topic) and len(topic) == len(set(topic)) == len(hist)


def test_rollup_merges_equal_one_aggregation(spark, odd_dir, tmp_path):
    merged = history_jobs.metric_rollup_upsert(spark, odd_dir, target=str(tmp_path / "rollup"))
    whole = metrics.rollup(enriched_reports.enriched(spark, odd_dir))
    key = ["bucket_start", "channel", "is_subscriber", "emotion"]

    def as_map(df):
        return {tuple(r[k] for k in key): (r["messages"], r["scored"],
                                          None if r["sentiment_sum"] is None
                                          else round(r["sentiment_sum"], 9))
                for r in df.collect()}

    assert as_map(merged) == as_map(whole)


def test_approximate_metrics_stay_in_bounds(spark, mid_dir):
    exact = {r["channel"]: r["chatters"] for r in
             enriched_reports.enriched(spark, mid_dir, ("channel", "chatter_name"))
             .where(F.col("chatter_name").isNotNull()).groupBy("channel")
             .agg(F.count_distinct("chatter_name").alias("chatters")).collect()}
    for r in enriched_reports.approx_distinct_chatters_by_channel(spark, mid_dir).collect():
        assert abs(r["chatters_estimate"] - exact[r["channel"]]) <= 0.05 * exact[r["channel"]]
        assert 1 <= r["chatters_estimate"] <= r["messages"]
    scores = enriched_reports.enriched(spark, mid_dir, ("timestamp", "sentiment")).where(
        F.col("sentiment").isNotNull() & F.col("timestamp").isNotNull())
    by_bucket = {}
    for r in metrics.with_bucket(scores).select("bucket_start", "sentiment").collect():
        by_bucket.setdefault(r[0], []).append(r[1])
    for r in enriched_reports.approx_median_sentiment_over_time(spark, mid_dir).collect():
        values = sorted(by_bucket[r["bucket_start"]])
        n = len(values)
        assert r["scored"] == n and r["median_sentiment"] in values
        low = sum(v < r["median_sentiment"] for v in values) + 1
        high = sum(v <= r["median_sentiment"] for v in values)
        slack = max(1, 0.01 * n)
        assert low - slack <= n / 2 <= high + slack


def test_publish_makes_new_complete_versions(spark, tmp_path, mid_dir):
    target = str(tmp_path / "dictionary")
    first = dictionary_jobs.publish_dictionary(spark, mid_dir, target).first()
    names = spark.createDataFrame([("b",), ("a",), ("a",)], "emote string")
    second = store.publish_dictionary(spark, names, target).first()
    assert (first["version"], second["version"]) == (1, 2)
    assert json.loads(second["body"]) == ["a", "b"] and second["emotes"] == 2
    # A version without its completion marker is never read.
    (tmp_path / "dictionary" / "version=3").mkdir()
    assert store.latest_version(spark, target) == 2
    assert store.publish_dictionary(spark, names, target).first()["version"] == 4
    assert sorted(r["emote"] for r in store.read_version(spark, target, 2).collect()) == ["a", "b"]


def test_trailing_range_prunes_history_partitions(spark, mid_dir, tmp_path):
    target = str(tmp_path / "history")
    history_jobs.backfill_enriched_history(spark, mid_dir, target)
    window = metrics.trailing_range(spark.read.parquet(target), enriched_reports.DEFAULT_AS_OF)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    expected = enriched_reports.trailing_range(spark, mid_dir).count()
    assert window.count() == expected
