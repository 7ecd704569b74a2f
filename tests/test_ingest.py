"""Ingest jobs checked record by record against a plain-Python reading of the
same envelopes and events."""

import json
from datetime import timezone

from chatlens.operators.ingest import ENVELOPE_METADATA
from chatlens.plans import ingest_jobs as I
from chatlens.sources.tables import read_table


def _is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def test_strip_envelope_keeps_every_other_key(spark, odd_dir):
    got = {r["request_id"]: json.loads(r["value"]) for r in I.strip_envelope(spark, odd_dir).collect()}
    want = {}
    for r in read_table(spark, odd_dir, "ingest_requests").collect():
        if _is_object(r["envelope"]):
            doc = json.loads(r["envelope"])
            want[r["request_id"]] = {k: v for k, v in doc.items() if k not in ENVELOPE_METADATA}
    assert got == want


def test_request_ingest_stream_keeps_exact_posts(spark, odd_dir):
    got = {r["request_id"]: json.loads(r["value"])
           for r in I.ingest_chat_requests(spark, odd_dir).collect()}
    want = {}
    for r in read_table(spark, odd_dir, "ingest_requests").collect():
        if not _is_object(r["envelope"]):
            continue
        doc = json.loads(r["envelope"])
        http = doc.get("http")
        if isinstance(http, dict) and http.get("method") == "POST":
            want[r["request_id"]] = {k: v for k, v in doc.items() if k not in ENVELOPE_METADATA}
    assert got == want


def test_listener_ingest_stream_writes_raw_messages(spark, odd_dir):
    got = {r["event_id"]: json.loads(r["value"])
           for r in I.normalize_listener_events(spark, odd_dir).collect()}
    want = {}
    for r in read_table(spark, odd_dir, "chat_events").collect():
        if r["channel"] is None or r["channel"]["name"] not in I.DEFAULT_CHANNELS:
            continue
        author = r["author"].asDict() if r["author"] is not None else {}
        stamp = r["timestamp"].astimezone(timezone.utc).strftime("%d-%m-%Y %H:%M:%S")
        want[r["event_id"]] = {
            "channel": r["channel"]["name"], "timestamp": stamp,
            "chatter_name": author.get("display_name"),
            **{f: author.get(f) for f in ("is_broadcaster", "is_mod", "is_subscriber", "is_vip")},
            "content": r["content"]}
    assert got == want and got


def test_ingest_restart_adds_no_duplicates(spark, mid_dir, tmp_path):
    work = str(tmp_path / "ingest")
    first = I.ingest_chat_requests(spark, mid_dir, work=work).count()
    again = I.ingest_chat_requests(spark, mid_dir, work=work)
    assert again.count() == first == again.select("request_id").distinct().count()
    listener = str(tmp_path / "listener")
    first = I.normalize_listener_events(spark, mid_dir, work=listener).count()
    assert I.normalize_listener_events(spark, mid_dir, work=listener).count() == first
