"""Dashboard metrics, live metrics, table versions, topic formats and the model client.

All chat in here is made up for the tests.
"""

import contextlib
import datetime as dt
import io
import json
import urllib.error

import pytest

from chatlens.models import http
from chatlens.operators.metrics import dashboard_metrics
from chatlens.plans import enriched_reports, history_jobs
from chatlens.session import list_dir
from chatlens.streaming.enrich import fan_out
from chatlens.streaming.live_metrics import live_metrics, start_live_metrics

DRAIN = {"availableNow": True}
START = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def test_dashboard_metrics_of_a_few_rows(spark):
    later = START + dt.timedelta(seconds=30)
    rows = spark.createDataFrame(
        [(START, True, "happy", 0.5), (START, False, "sad", -1.0), (START, None, None, None),
         (later, True, "happy", None), (None, True, "sad", 1.0)],
        "timestamp timestamp, is_subscriber boolean, emotion string, sentiment double")
    found = {(r.metric, r.bucket_start and r.bucket_start.astimezone(dt.timezone.utc), r.group_value):
             (r.messages, r.value) for r in dashboard_metrics(rows).collect()}
    assert found == {
        ("sentiment", START, None): (3, -0.25), ("sentiment", later, None): (1, None),
        ("subscriber_sentiment", START, None): (1, 0.5), ("subscriber_sentiment", later, None): (1, None),
        ("non_subscriber_sentiment", START, None): (1, -1.0),
        ("activity", START, None): (3, None), ("activity", later, None): (1, None),
        ("emotion_share", None, "happy"): (2, 2 / 3), ("emotion_share", None, "sad"): (1, 1 / 3),
        ("subscriber_share", None, "true"): (2, 2 / 3), ("subscriber_share", None, "false"): (1, 1 / 3)}


def test_dashboard_reads_only_the_dates_of_its_range(spark, mid_dir, tmp_path):
    history = str(tmp_path / "history")
    history_jobs.backfill_enriched_history(spark, mid_dir, history)
    served = enriched_reports.dashboard_snapshot(spark, mid_dir, history=history)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        served.explain("formatted")
    scans = [line for line in plan.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert len(scans) == 1 and "date" in scans[0]

    def rounded(df):
        return sorted(str((r.metric, r.bucket_start, r.group_value, r.messages, r.value and round(r.value, 9)))
                      for r in df.collect())

    assert rounded(served) == rounded(enriched_reports.dashboard_snapshot(spark, mid_dir)) != []
    recent = enriched_reports.trailing_range(spark, mid_dir, history=history)
    assert recent.count() == enriched_reports.trailing_range(spark, mid_dir).count()


def test_live_metrics_count_late_records_and_compact(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "rollup")
    schema = "record_id long, record_time timestamp, value binary"
    value = bytearray(json.dumps({"timestamp": "2026-03-02T10:00:00Z", "sentiment": 1}).encode())
    for i, hours in enumerate((5, 0, 3, 0)):  # the second is hours late, the last one a copy of it
        landed = START + dt.timedelta(hours=hours)
        spark.createDataFrame([(hours, landed, value)], schema).coalesce(1).write.mode("append").parquet(landing)
        start_live_metrics(spark, spark.readStream.schema(schema).parquet(landing), table, str(tmp_path / "cp"),
                           trigger=DRAIN, compact_every=2).awaitTermination()
    messages = {r.metric: r.messages for r in live_metrics(spark, table).collect()}
    assert messages == {"sentiment": 3, "activity": 3}
    assert {"upto=1", "upto=3"} <= set(list_dir(spark, f"{table}/compacted"))


def test_topic_takes_the_given_format(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, "c", "hi", "n", True, False, False, False, START, START, 0.5, "happy", None)],
        "message_id long, channel string, content string, chatter_name string, is_subscriber boolean, "
        "is_mod boolean, is_vip boolean, is_broadcaster boolean, timestamp timestamp, sent_at timestamp, "
        "sentiment double, emotion string, classify_error string")
    work = str(tmp_path)
    fan_out(spark, rows, work, 0, f"{work}/history", f"{work}/topic", "json", {"compression": "gzip"})
    assert any(name.endswith(".json.gz") for name in list_dir(spark, f"{work}/topic/batch_id=0"))
    assert json.loads(spark.read.json(f"{work}/topic").first().value)["content"] == "hi"


def failing(code):
    return urllib.error.HTTPError("http://model", code, "refused", {}, None)


@pytest.mark.parametrize(("answers", "reply", "calls"), [
    ([b"{}"], "{}", 1), ([failing(503), TimeoutError(), b"ok"], "ok", 3), ([failing(400)], None, 1),
    ([failing(500)] * 3, None, 3), ([failing(401)], urllib.error.HTTPError, 1)])
def test_model_client_retries_what_can_pass(monkeypatch, answers, reply, calls):
    asked = []

    def answer(request, timeout):
        asked.append(json.loads(request.data)["messages"][0]["content"])
        found = answers[len(asked) - 1]
        if isinstance(found, Exception):
            raise found
        return io.BytesIO(found)

    monkeypatch.setattr(http.urllib.request, "urlopen", answer)
    monkeypatch.setattr(http.time, "sleep", lambda seconds: None)
    client = http.HttpChatBackend("http://model", "m", "made-up key", concurrency=1)()
    if reply is urllib.error.HTTPError:
        with pytest.raises(reply):
            client([None, "hello"])
    else:
        assert client([None, "hello"]).tolist() == [None, reply]
    assert len(asked) == calls and all(text.endswith("hello") for text in asked)
