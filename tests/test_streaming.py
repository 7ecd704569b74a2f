"""Streaming jobs against their batch forms, restarts and dictionary reloads.

Chat rows below are made up for the tests.
"""

import json

import pytest

from pyspark.sql import functions as F

from chatlens.models.lexicon import LexiconBackend
from chatlens.operators.emote_filter import Dictionary, drop_emote_messages
from chatlens.sinks import dictionary_store as store
from chatlens.streaming.emote_filter import start_emote_filter, start_filter_with_reload
from chatlens.streaming.enrich import read_enriched_history, start_enrich_stream
from chatlens.streaming.live_metrics import live_metrics, start_live_metrics
from chatlens.operators.metrics import dashboard_metrics
from chatlens.sources.enriched import read_enriched
from chatlens.sources.tables import read_table

DRAIN = {"availableNow": True}
SCHEMA = "record_id long, record_time timestamp, value binary"


def land(spark, folder, rows):
    """Land one file of raw chat records."""
    df = spark.createDataFrame(
        [(rid, ts, json.dumps({"channel": "c", "content": text, "is_subscriber": rid % 2 == 0,
                               "timestamp": "02-03-2026 10:00:00"}).encode())
         for rid, ts, text in rows], "record_id long, record_time string, value binary")
    df.withColumn("record_time", F.to_timestamp("record_time")).coalesce(1) \
      .write.mode("append").parquet(folder)


def stream_of(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_equals_batch_and_restart_adds_nothing(spark, tmp_path, mid_dir):
    from chatlens.plans.chat_reports import flat_dictionary_from_files
    records = read_table(spark, mid_dir, "chat_records")
    dictionary = flat_dictionary_from_files(spark, mid_dir)
    src = str(tmp_path / "landing")
    # Land the records as three files in broker-time order, as a topic fills.
    stamps = sorted(r[0] for r in records.select(F.unix_micros("record_time")).distinct().collect())
    cuts = [stamps[len(stamps) // 3], stamps[2 * len(stamps) // 3]]
    bounds = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]
    for low, high in bounds:
        part = records
        if low is not None:
            part = part.where(F.unix_micros("record_time") >= low)
        if high is not None:
            part = part.where(F.unix_micros("record_time") < high)
        part.coalesce(1).write.mode("append").parquet(src)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(src)
    start_emote_filter(stream, dictionary, sink, ck, DRAIN).awaitTermination()
    first = spark.read.parquet(sink).count()
    start_emote_filter(spark.readStream.schema(records.schema).parquet(src), dictionary, sink, ck,
                       DRAIN).awaitTermination()
    streamed = spark.read.parquet(sink).drop("batch_id")
    batch = drop_emote_messages(records, dictionary)
    assert streamed.count() == first == batch.count()
    assert streamed.select("record_id").distinct().count() == first
    assert streamed.exceptAll(batch).count() == 0


def test_new_dictionary_applies_from_next_batch(spark, tmp_path):
    src, target = str(tmp_path / "landing"), str(tmp_path / "dictionary")
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    store.publish_dictionary(spark, spark.createDataFrame([("Kappa",)], "emote string"), target)
    land(spark, src, [(1, "2026-03-02 10:00:00", "hi PogU"), (2, "2026-03-02 10:00:01", "Kappa")])
    start_filter_with_reload(spark, stream_of(spark, src), target, sink, ck, DRAIN).awaitTermination()
    store.publish_dictionary(spark, spark.createDataFrame([("PogU",)], "emote string"), target)
    land(spark, src, [(3, "2026-03-02 10:01:00", "hi PogU"), (4, "2026-03-02 10:01:01", "Kappa")])
    start_filter_with_reload(spark, stream_of(spark, src), target, sink, ck, DRAIN).awaitTermination()
    got = {r["record_id"]: r["dictionary_version"] for r in spark.read.parquet(sink).collect()}
    assert got == {1: 1, 4: 2}


def test_enrich_stream_fans_out_consistently(spark, tmp_path):
    src, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(spark, src, [(1, "2026-03-02 10:00:00", "love this"), (2, "2026-03-02 10:00:05", "Kappa"),
                      (3, "2026-03-02 10:00:07", "   "), (4, "2026-03-02 10:00:40", "so sad")])
    land(spark, src, [(5, "2026-03-02 10:01:00", "love this"), (6, "2026-03-02 10:01:10", "hmm")])
    dictionary = Dictionary(spark.createDataFrame([("Kappa",)], "emote string"))
    history, topic = f"{work}/history", f"{work}/topic"
    start_enrich_stream(spark, stream_of(spark, src), dictionary, LexiconBackend(), work, history,
                        topic, DRAIN).awaitTermination()
    # A restart replays nothing new and adds no rows.
    start_enrich_stream(spark, stream_of(spark, src), dictionary, LexiconBackend(), work, history,
                        topic, DRAIN).awaitTermination()
    rows = {r["message_id"]: r for r in read_enriched_history(spark, history).collect()}
    assert sorted(rows) == [1, 3, 4, 5, 6]
    assert (rows[1]["sentiment"], rows[1]["emotion"], rows[1]["classify_error"]) == (
        0.75, "happy", None)
    assert (rows[3]["sentiment"], rows[3]["emotion"], rows[3]["classify_error"]) == (0.0, "neutral", None)
    values = spark.read.parquet(topic)
    assert sorted(r["message_id"] for r in values.collect()) == sorted(rows)
    parsed = {json.loads(r["value"])["content"] for r in values.collect()}
    assert parsed == {rows[m]["content"] for m in rows}


def test_failed_delivery_is_repaired_by_replay(spark, tmp_path, monkeypatch):
    from chatlens.streaming.enrich import fan_out
    enriched = spark.createDataFrame(
        [(1, "c", "hi", None, True, False, False, False, None, None, 0.5, "happy", None)],
        "message_id long, channel string, content string, chatter_name string, is_subscriber boolean, "
        "is_mod boolean, is_vip boolean, is_broadcaster boolean, timestamp timestamp, "
        "sent_at timestamp, sentiment double, emotion string, classify_error string"
    ).withColumn("timestamp", F.current_timestamp())
    work = str(tmp_path / "work")
    import chatlens.streaming.enrich as enrich_module

    def broken_topic(*args, **kwargs):
        raise OSError("topic unavailable")

    real_topic = enrich_module.write_topic
    monkeypatch.setattr(enrich_module, "write_topic", broken_topic)
    with pytest.raises(OSError):
        fan_out(spark, enriched, work, 0, f"{work}/history", f"{work}/topic")
    assert spark.read.parquet(f"{work}/history").count() == 1
    monkeypatch.setattr(enrich_module, "write_topic", real_topic)
    fan_out(spark, enriched, work, 0, f"{work}/history", f"{work}/topic")
    fan_out(spark, enriched, work, 0, f"{work}/history", f"{work}/topic")
    assert spark.read.parquet(f"{work}/history").count() == 1
    assert spark.read.parquet(f"{work}/topic").count() == 1


def test_live_metrics_equal_batch_metrics(spark, tmp_path, mid_dir):
    landed = read_table(spark, mid_dir, "enriched_records")
    src = str(tmp_path / "landing")
    landed.coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 1).parquet(src)
    table = str(tmp_path / "rollup")
    start_live_metrics(spark, stream, table, str(tmp_path / "ck"), trigger=DRAIN).awaitTermination()
    live = live_metrics(spark, table)
    batch = dashboard_metrics(read_enriched(landed))
    def as_map(df):
        return {(r["metric"], r["bucket_start"], r["group_value"]):
                (r["messages"], None if r["value"] is None else round(r["value"], 9))
                for r in df.collect()}

    assert as_map(live) == as_map(batch)


def test_read_records_batch_and_stream(spark, small_dir):
    from chatlens.sources.records import decode_records, read_records
    from chatlens.sources.tables import table_path

    path = table_path(small_dir, "chat_records")
    batch = read_records(spark, path)
    stream = read_records(spark, path, stream=True)
    assert stream.isStreaming and set(batch.columns) == set(stream.columns)
    decoded = decode_records(batch)
    assert decoded.columns == ["message_id", "value", "timestamp"]
    assert decoded.count() == batch.select("record_id").distinct().count()
