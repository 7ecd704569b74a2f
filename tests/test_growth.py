"""History and rollups that grow, search export, number text, times and inference tasks."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chatlens.functions.time import format_iso_utc_millis, parse_iso_instant, utc_wall_clock
from chatlens.operators.emote_filter import Dictionary, drop_emote_messages
from chatlens.operators.messages import extract_content
from chatlens.plans import history_jobs as H
from chatlens.sinks.rollup import add_batch, compact, read_rollup
from chatlens.streaming.emote_filter import start_emote_filter


def enriched(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 3, day), bytearray(json.dumps({"timestamp": stamp, "content": "x"}).encode()))
         for i, day, stamp in rows], "record_id long, record_time timestamp, value binary")


def test_history_takes_what_landed_since(spark, tmp_path):
    target = str(tmp_path / "history")
    first = [(1, 2, "2026-03-02T10:00:00Z"), (1, 2, "2026-03-02T10:00:00Z")]
    later = [*first, (2, 3, "2026-03-01T10:00:00Z"), (3, 3, None)]
    for rows, ids in ((first, [1]), (later, [1, 2, 3]), (later, [1, 2, 3]), ([], [1, 2, 3])):
        found = H.add_to_history(spark, enriched(spark, rows), target)
        assert sorted(r.message_id for r in found.collect()) == ids


def test_history_of_no_records_is_empty(spark, tmp_path):
    assert H.add_to_history(spark, enriched(spark, []), str(tmp_path / "history")).count() == 0


def test_batches_that_land_during_compaction_count_once(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "rollup")
    part = spark.createDataFrame([(None, "c", True, "sad", 1, 1, 0.5)],
                                 "bucket_start timestamp, channel string, is_subscriber boolean, emotion string, "
                                 "messages long, scored long, sentiment_sum double")
    add_batch(part, target, 0)
    from chatlens.sinks import rollup
    read = rollup.read_rollup

    def land_first(*args):
        add_batch(part, target, 1)
        return read(*args)

    monkeypatch.setattr(rollup, "read_rollup", land_first)
    compact(spark, target)
    monkeypatch.undo()
    assert read_rollup(spark, target).first().messages == 2
    compact(spark, target)
    assert read_rollup(spark, target).first().messages == 2


def test_search_documents_are_whole(spark, odd_dir, tmp_path):
    target = str(tmp_path / "export")
    rows = H.export_search_documents(spark, odd_dir, target)
    found = {r.doc_id: json.loads(r.document) for r in rows.collect()}
    again = H.export_search_documents(spark, odd_dir, target)
    assert again.count() == len(found) == H.dedupe_enriched_replays(spark, odd_dir).count()
    assert all(v is not None for d in found.values() for v in d.values())
    assert all(isinstance(d.get("timestamp", 0), int) for d in found.values())
    lines = [json.loads(r.value) for r in spark.read.text(f"{target}/bulk").collect()]
    assert len(lines) == 2 * len(found)
    json.loads((tmp_path / "export" / "mapping.json").read_text())


def test_repeated_keys_in_a_session_made_elsewhere(spark, tmp_path):
    from chatlens.plans.chat_reports import parse_messages

    value = bytearray(b'{"channel": "a", "channel": "b", "content": "x"}')
    spark.createDataFrame([(1, dt.datetime(2026, 3, 2), value)], "record_id long, record_time timestamp, value binary") \
        .write.parquet(str(tmp_path / "chat_records.parquet"))
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    row = parse_messages(spark, str(tmp_path)).first()
    assert (row.channel, row.malformed) == ("b", False)


def test_iso_times_of_every_length(spark):
    texts = ["2026-03-02T10:00Z", "2026-03-02T10:00:00.1234567Z", "2026-03-02T10:00:00+00:00", "2026-03-02T10:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(F.unix_millis(parse_iso_instant(F.col("t")))).collect()]
    start = 1772445600000
    assert found == [start, start + 123, start, None]


def test_clock_change_does_not_move_times(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2026-11-01T05:30:00Z",), ("2026-11-01T06:30:00Z",), (None,)], "t string")
        stamp = parse_iso_instant(F.col("t"))
        found = rows.select(format_iso_utc_millis(stamp), utc_wall_clock(stamp).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in found] == [("2026-11-01T05:30:00.000Z", "2026-11-01 05:30:00"),
                                         ("2026-11-01T06:30:00.000Z", "2026-11-01 06:30:00"), (None, None)]


def test_stream_filter_takes_a_dictionary_of_any_size(spark, mid_dir, tmp_path):
    from chatlens.plans.chat_reports import flat_dictionary_from_files, records
    from chatlens.sources.tables import stream_table

    names = Dictionary(flat_dictionary_from_files(spark, mid_dir).names)
    start_emote_filter(stream_table(spark, mid_dir, "chat_records"), names, str(tmp_path / "out"),
                       str(tmp_path / "cp"), {"availableNow": True}, set_lookup_limit=1).awaitTermination()
    found = spark.read.parquet(str(tmp_path / "out")).drop("batch_id")
    expected = drop_emote_messages(records(spark, mid_dir), names)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
