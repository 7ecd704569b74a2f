"""Late records, failed writes and hostile names."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chatlens.functions.json import parse_object
from chatlens.operators.emote_filter import (Dictionary, drop_emote_messages, emote_usage_counts,
                                             matched_emotes)
from chatlens.session import write_marker
from chatlens.sinks import write_once
from chatlens.streaming.emote_filter import start_emote_filter


def chat(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 2, hour), bytearray(json.dumps({"channel": "c", "chatter_name": "n",
                                                                  "content": text}).encode()))
         for i, hour, text in rows], "record_id long, record_time timestamp, value binary")


def test_late_records_reach_the_sink_once(spark, tmp_path):
    landed, sink = str(tmp_path / "in"), str(tmp_path / "out")
    names = Dictionary(spark.createDataFrame([("gg",)], "emote string"))
    for rows in ([(1, 12, "hello"), (2, 12, "gg")], [(3, 8, "two batches late"), (1, 12, "hello")]):
        chat(spark, rows).write.mode("append").parquet(landed)
        stream = spark.readStream.schema(chat(spark, rows).schema).parquet(landed)
        start_emote_filter(stream, names, sink, str(tmp_path / "cp"), {"availableNow": True}).awaitTermination()
    assert sorted(r.record_id for r in spark.read.parquet(sink).collect()) == [1, 3]


def test_failed_write_does_not_block_the_next(spark, tmp_path):
    folder = str(tmp_path / "history" / "batch_id=0")
    with pytest.raises(Exception, match="made to fail"):
        write_once(spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made to fail")))
                                         .otherwise("x").alias("v")), folder)
    assert write_once(spark.range(4), folder)
    assert not write_once(spark.range(9), folder)
    assert spark.read.parquet(str(tmp_path / "history")).count() == 4


def test_interrupted_move_is_finished_later(spark, tmp_path, monkeypatch):
    """As on storage that moves a folder file by file."""
    from chatlens import session, sinks

    folder, rows = str(tmp_path / "table" / "batch_id=0"), spark.range(40).withColumn("day", F.col("id") % 4)

    def part_way(spark, source, target):
        for name in session.list_dir(spark, source)[:2]:
            session.move(spark, f"{source}/{name}", f"{target}/{name}")
        raise OSError("made to fail")

    monkeypatch.setattr(sinks, "move_files", part_way)
    with pytest.raises(OSError):
        write_once(rows, folder, partition_by=("day",))
    assert not session.path_exists(spark, f"{folder}/_SUCCESS") and 0 < spark.read.parquet(folder).count() < 40
    monkeypatch.undo()
    assert write_once(rows, folder, partition_by=("day",)) and not write_once(rows, folder, partition_by=("day",))
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "table")).collect()) == list(range(40))


def test_markers_are_never_replaced(spark, tmp_path):
    write_marker(spark, str(tmp_path / "m" / "1"), "7")
    with pytest.raises(FileExistsError):
        write_marker(spark, str(tmp_path / "m" / "1"), "8")


def test_emote_names_are_plain_text(spark):
    names = Dictionary(spark.createDataFrame([("${env:HOME}",), ("$1",)], "emote string"))
    kept = drop_emote_messages(chat(spark, [(1, 1, "a ${env:HOME}"), (2, 1, "$1"), (3, 1, "/root")]), names)
    assert [r.record_id for r in kept.collect()] == [3]


def test_reports_are_the_same_for_dictionaries_of_any_size(spark):
    names = Dictionary(spark.createDataFrame([("gg",), ("Kappa",), ("x",)], "emote string"))
    records = chat(spark, [(1, 1, "gg gg Kappa"), (1, 1, "gg gg Kappa"), (2, 2, "no"), (3, 1, "gg")])
    for report in (matched_emotes, emote_usage_counts):
        small, large = report(records, names), report(records, names, limit=1)
        assert sorted(small.collect()) == sorted(large.select(small.columns).collect())


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":1} \n', True), ('{"a":1} trailing', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1', False), ("", False), ("null", False), (None, False)])
def test_text_after_json_is_malformed(spark, text, valid):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(parse_object(F.col("t")).isNotNull()).first()[0] is valid
