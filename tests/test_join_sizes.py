"""Chat never goes to every task as a whole, however small its compressed files are."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from chatlens.models.lexicon import LexiconBackend
from chatlens.operators.broadcasts import scoring_cost
from chatlens.operators.emote_filter import Dictionary, drop_emote_messages, kept_messages
from chatlens.operators.messages import parse_messages
from chatlens.operators.stale_filter import stale_decisions
from chatlens.plans.chat_reports import model_call_estimate
from chatlens.sources import records
from chatlens.streaming.enrich import enrich_messages


@pytest.fixture
def chat(spark, tmp_path):
    """Made-up messages, in files of more than the size up to which a side is broadcast here."""
    rows = [(i, dt.datetime(2026, 3, 2), bytearray(json.dumps({"channel": "x", "content": f"text {i * i}"}).encode()))
            for i in range(20_000)]
    spark.createDataFrame(rows, "record_id long, record_time timestamp, value binary") \
        .write.parquet(str(tmp_path / "chat_records.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    yield spark.read.parquet(str(tmp_path / "chat_records.parquet"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def planned(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_parsed_chat_is_not_broadcast(chat, capsys):
    texts = parse_messages(chat).select("message_id", "content")
    plan = planned(texts.join(texts.groupBy("content").count(), "content"), capsys)
    assert "Join" in plan and "Broadcast" not in plan


def scored(chat, names, replies):
    return enrich_messages(kept_messages(chat, names), LexiconBackend())


def filtered_by_built_names(chat, names, replies):
    return drop_emote_messages(chat, names, "lower", ("record_id", "channel", "value"), 0)


def filtered_by_channel(chat, names, replies):
    return drop_emote_messages(chat, names, "exact", ("record_id", "value"), 0)


def cost(chat, names, replies):
    return scoring_cost(parse_messages(chat), replies)


def stale(chat, names, replies):
    files = "file_id long, channel string, version long, written_at timestamp, body string"
    return stale_decisions(chat, chat.sparkSession.createDataFrame([], files))


FILES = "file_id long, channel string, version long, written_at timestamp, body string"


def stale_by_files(chat, names, replies):
    row = (1, "x", 1, dt.datetime(2026, 3, 1), '["gg"]')
    return stale_decisions(chat, chat.sparkSession.createDataFrame([row], FILES))


def test_names_of_a_large_dictionary_stay_out_of_the_plan(spark, chat, capsys):
    names = spark.range(20_000).select(F.concat(F.lit("emote"), "id").alias("emote"))
    plan = planned(kept_messages(chat, Dictionary(names)), capsys)
    assert "Join" in plan and "emote19999" not in plan and " IN (emote" not in plan and "INSET emote" not in plan


@pytest.mark.parametrize("limit", [0, None])
def test_kept_records_stay_dealt_by_id(spark, chat, limit):
    """All shuffle tasks share the removal of copies, and it moves the kept rows no more."""
    names = spark.createDataFrame([("gg",)], "emote string")
    rows = parse_messages(drop_emote_messages(chat.union(chat), Dictionary(names), set_lookup_limit=limit))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows.rdd.getNumPartitions() == tasks
    found = rows.select("message_id", F.spark_partition_id().alias("task")).toPandas()
    dealt = spark.range(20_000).repartition(tasks, "id").select("id", F.spark_partition_id().alias("task")).toPandas()
    assert dict(zip(found.message_id, found.task)) == dict(zip(dealt.id, dealt.task)) and len(found) == 20_000


def test_more_records_are_dealt_to_more_tasks(chat, monkeypatch):
    monkeypatch.setattr(records, "TASK_RECORDS", 1000)
    assert records.by_record(chat).rdd.getNumPartitions() == 20


def held(plan: str) -> set[str]:
    """The columns by which rows are grouped, copies included."""
    return {name for keys in re.findall(r"keys=\[(.*?)\]", plan) for name in re.findall(r"(\w+)#", keys)}


def test_call_estimate_holds_only_what_it_counts(spark, small_dir, capsys):
    found = held(planned(model_call_estimate(spark, small_dir), capsys))
    assert {"channel", "content"} <= found and not found & {"value", "record_time", "timestamp", "chatter_name"}
