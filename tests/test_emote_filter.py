"""Emote filter rules on records built here (chat text made up for the tests)."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.operators.emote_filter import Dictionary, drop_emote_messages, matched_emotes


def records(spark, contents, channel="chan"):
    rows = []
    for i, content in enumerate(contents):
        if isinstance(content, bytes) or content is None:
            value = content
        elif isinstance(content, str) and content.startswith("RAW:"):
            value = content[4:].encode()
        else:
            value = json.dumps({"channel": channel, "content": content}).encode()
        rows.append((i, None, value))
    return spark.createDataFrame(rows, "record_id long, record_time timestamp, value binary")


def flat(spark, names):
    return Dictionary(spark.createDataFrame([(n,) for n in names], "emote string"))


def kept_ids(df):
    return sorted(r["record_id"] for r in df.collect())


CASES = ["hello chat", "Kappa", "nice Kappa play", "ok :)", "kappa", "Kappa!", "KappaKappa",
         "ok:)", "a\tKappa", "a\nKappa", "a Kappa", "\U0001F525", "", "   ", None,
         "RAW:{}", "RAW:not json", 42, "RAW:[]", "RAW:null"]
DROPPED = {1, 2, 3, 8, 9}


def test_flat_filter_table(spark):
    df = records(spark, CASES)
    kept = drop_emote_messages(df, flat(spark, ["Kappa", ":)"]))
    assert kept_ids(kept) == [i for i in range(len(CASES)) if i not in DROPPED]


def test_join_plan_agrees_with_set_lookup(spark):
    df = records(spark, CASES)
    names = ["Kappa", ":)", ".*", "gg"]
    small = drop_emote_messages(df, flat(spark, names))
    joined = drop_emote_messages(df, flat(spark, names), set_lookup_limit=1)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
    assert kept_ids(joined) == kept_ids(small)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_dictionary_entries_are_data_not_patterns(spark):
    df = records(spark, ["a.b", "axb", ".*"])
    assert kept_ids(drop_emote_messages(df, flat(spark, [".*", "a.b"]))) == [1]


def test_names_with_quotes_and_escapes(spark):
    names = ["it's", "a\\b", "x\ny", "\u00e9t\u00e9", "\U0001F525", "%_", "\\'"]
    df = records(spark, ["it's fine", "a\\b", "ete", "\u00e9t\u00e9", "hot \U0001F525", "%_", "ab",
                         "\\'"])
    assert kept_ids(drop_emote_messages(df, flat(spark, names))) == [2, 6]


def test_empty_dictionary_keeps_everything(spark):
    df = records(spark, CASES)
    assert kept_ids(drop_emote_messages(df, flat(spark, []))) == list(range(len(CASES)))


def test_matched_emotes_partition_the_input(spark):
    df = records(spark, CASES + ["Kappa Kappa :)"])
    names = ["Kappa", ":)"]
    kept = set(kept_ids(drop_emote_messages(df, flat(spark, names))))
    matched = {r["record_id"]: (r["emotes"], r["hits"])
               for r in matched_emotes(df, flat(spark, names)).collect()}
    assert kept.isdisjoint(matched) and kept | set(matched) == set(range(len(CASES) + 1))
    assert matched[len(CASES)] == ([":)", "Kappa"], 3)


def test_per_channel_join_plan_agrees(spark):
    rows = [(i, None, json.dumps({"channel": ch, "content": c}).encode())
            for i, (ch, c) in enumerate([("a", "hi aHype"), ("b", "hi aHype"), ("b", "gg"),
                                         (None, "gg aHype"), ("a", "x")])]
    df = spark.createDataFrame(rows, "record_id long, record_time timestamp, value binary")
    scoped = Dictionary(spark.createDataFrame([("a", "aHype"), (None, "gg")],
                                              "channel string, emote string"))
    small = drop_emote_messages(df, scoped, channel_rule="exact")
    joined = drop_emote_messages(df, scoped, channel_rule="exact", set_lookup_limit=0)
    assert kept_ids(small) == kept_ids(joined) == [1, 4]


def test_per_channel_scope(spark):
    rows = [(0, None, json.dumps({"channel": "a", "content": "hi aHype"}).encode()),
            (1, None, json.dumps({"channel": "b", "content": "hi aHype"}).encode()),
            (2, None, json.dumps({"channel": "b", "content": "gg"}).encode()),
            (3, None, json.dumps({"content": "gg aHype"}).encode())]
    df = spark.createDataFrame(rows, "record_id long, record_time timestamp, value binary")
    scoped = spark.createDataFrame([("a", "aHype"), (None, "gg")], "channel string, emote string")
    kept = drop_emote_messages(df, Dictionary(scoped), channel_rule="exact")
    assert kept_ids(kept) == [1]


words = st.sampled_from(["Kappa", "kappa", ":)", "gg", "hi", "x", "Kappa!", " "])


@settings(max_examples=15, deadline=None)
@given(texts=st.lists(st.lists(words, max_size=4).map(" ".join), min_size=1, max_size=8),
       names=st.sets(st.sampled_from(["Kappa", ":)", "gg", "hi"]), max_size=3),
       extra=st.sampled_from(["Kappa", ":)", "gg", "hi"]))
def test_larger_dictionary_never_keeps_more(spark, texts, names, extra):
    df = records(spark, texts)
    small = set(kept_ids(drop_emote_messages(df, flat(spark, sorted(names)))))
    large = set(kept_ids(drop_emote_messages(df, flat(spark, sorted(names | {extra})))))
    assert large <= small
    for i, text in enumerate(texts):
        assert (i in small) == (not any(t in names for t in text.split(" ")))


def test_landed_copies_count_once(spark):
    df = records(spark, ["hello", "Kappa"])
    doubled = df.unionByName(df)
    assert kept_ids(drop_emote_messages(doubled, flat(spark, ["Kappa"]))) == [0]
    assert doubled.where(F.col("record_id") == 0).count() == 2
