"""Streams whose state outlives a run: one model answer per text, and a search index.

Chat rows below are made up for the tests.
"""

import datetime as dt
import json

import pytest

from chatlens.models.lexicon import reply_for
from chatlens.operators.emote_filter import Dictionary
from chatlens.plans import history_jobs, stream_jobs
from chatlens.sources.seen_offsets import once_by_offset
from chatlens.streaming import score_once
from chatlens.streaming.search_index import read_index, start_search_index

from .compare import normalize, spark_rows
from .test_streaming import DRAIN, land, stream_of


class CountingBackend:
    """Notes each text that it is asked for in a folder; answers all but the word 'mute'."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        def client(texts):
            import os
            import uuid

            import pandas as pd

            for text in texts:
                with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as out:
                    out.write(text)
            return pd.Series([None if t == "mute" else reply_for(0.5, "happy") for t in texts], dtype="object")

        return client


def asked(folder):
    return sorted(p.read_text() for p in folder.iterdir())


def test_each_text_is_asked_once(spark, tmp_path, monkeypatch):
    src, calls = str(tmp_path / "in"), tmp_path / "calls"
    calls.mkdir()
    store, sink = str(tmp_path / "scores"), str(tmp_path / "sink")
    score_once.seed_scores(spark.createDataFrame([("known", -0.5, "sad")], "content string, sentiment double, emotion string"),
                           store)

    def run():
        score_once.start_scoring_once(spark, stream_of(spark, src), Dictionary(spark.createDataFrame([("gg",)], "emote string")),
                                      CountingBackend(str(calls)), store, sink, str(tmp_path / "cp"), DRAIN).awaitTermination()

    land(spark, src, [(1, "2026-03-02 10:00:00", "new"), (2, "2026-03-02 10:00:01", "new"), (3, "2026-03-02 10:00:02", "known"),
                      (4, "2026-03-02 10:00:03", " "), (5, "2026-03-02 10:00:04", "gg"), (6, "2026-03-02 10:00:05", "mute")])
    land(spark, src, [(7, "2026-03-02 10:01:00", "new"), (8, "2026-03-02 10:01:01", "New")])
    run()
    assert asked(calls) == ["New", "mute", "new"]

    # The next batch fails after its answers were saved; the restart must not ask again.
    land(spark, src, [(9, "2026-03-02 10:02:00", "later"), (10, "2026-03-02 10:02:01", "new"), (1, "2026-03-02 10:00:00", "new")])
    write = score_once.write_once

    def failing(df, folder, **more):
        if folder.startswith(sink):
            raise OSError("made to fail")
        return write(df, folder, **more)

    monkeypatch.setattr(score_once, "write_once", failing)
    with pytest.raises(Exception, match="made to fail"):
        run()
    monkeypatch.undo()
    run()
    run()
    assert asked(calls) == ["New", "later", "mute", "new"]
    found = {r.message_id: (r.sentiment, r.emotion, r.scored_by) for r in spark.read.parquet(sink).collect()}
    good = (0.5, "happy", "model")
    assert found == {1: good, 2: good, 3: (-0.5, "sad", "cache"), 4: (0.0, "neutral", "blank"), 6: (None, None, "model"),
                     7: good, 8: good, 9: good, 10: good}
    assert spark.read.parquet(sink).count() == len(found)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_index_holds_each_message_once(spark, request, which, tmp_path):
    tables, work = request.getfixturevalue(which), str(tmp_path / "work")

    def documents(df):
        return sorted(json.dumps(json.loads(r.document), sort_keys=True) for r in df.collect())

    found = stream_jobs.search_index_stream(spark, tables, work)
    exported = history_jobs.export_search_documents(spark, tables)
    assert documents(found) == documents(exported)
    assert found.select("doc_id").distinct().count() == found.where("doc_id is not null").count() == found.count()
    # The whole stream delivered a second time, in other batches, changes nothing.
    before, landed = spark_rows(found), spark.read.parquet(f"{tables}/enriched_records.parquet")
    landed.repartition(3).write.parquet(str(tmp_path / "again"))
    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "again"))
    start_search_index(spark, stream, str(tmp_path / "index"), str(tmp_path / "cp"), DRAIN).awaitTermination()
    assert spark_rows(read_index(spark, str(tmp_path / "index"))) == before
    mapping = json.loads((tmp_path / "index" / "mapping.json").read_text())
    assert mapping["mappings"]["properties"]["timestamp"] == {"type": "date", "format": "epoch_millis"}


def test_offsets_tell_copies_apart(spark, tmp_path):
    schema = "id long, at timestamp, value binary, note string, kafka_partition int, kafka_offset long"
    src, sink = str(tmp_path / "in"), str(tmp_path / "out")

    def row(offset, part=0, note="n"):
        at = dt.datetime(2026, 3, 2, 10, 0, 0, 123456)
        return (None if offset == 3 else offset or 0, at, bytearray([part or 0, 255]), note, part, offset)

    def run():
        stream = once_by_offset(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src), block=4)
        stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", str(tmp_path / "cp")) \
            .trigger(availableNow=True).start().awaitTermination()

    landed = [[row(i) for i in (0, 1, 3, 3, 9)] + [row(0, 1)], [row(i) for i in (1, 2, 9)] + [row(None)],
              [row(i) for i in (0, 1, 2, 3, 8)] + [row(0, 1), row(None), row(0, None)]]
    for rows in landed:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        run()
    expected = [row(i) for i in (0, 1, 2, 3, 8, 9)] + [row(0, 1), row(None), row(None), row(0, None)]
    assert spark_rows(spark.read.parquet(sink)) == normalize(expected)
