"""Stale filter decisions, broadcasts, audiences and late data, against reference SQL and
against loops over small made-up rows."""

import datetime as dt
import json
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chatlens.operators.audience import audience_overlap
from chatlens.operators.broadcasts import broadcast_summary, with_broadcast
from chatlens.operators.stale_filter import stale_decisions
from chatlens.plans import chat_reports as C
from chatlens.plans import community_jobs as J
from chatlens.plans import enriched_reports as R

from .compare import assert_same, duck

CASES = [
    (C.stale_filter_decisions, C.STALE_FILTER_DECISIONS_SQL),
    (J.broadcast_summary, J.BROADCAST_SUMMARY_SQL),
    (J.channel_audience_overlap, J.CHANNEL_AUDIENCE_OVERLAP_SQL),
    (J.returning_chatters, J.RETURNING_CHATTERS_SQL),
    (J.scoring_cost_by_channel, J.SCORING_COST_BY_CHANNEL_SQL),
    (R.late_data_corrections, R.LATE_DATA_CORRECTIONS_SQL),
]
START = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_stale_decisions_equal_a_loop(spark):
    rng, names = random.Random(4), ["gg", "Kappa", "a.b", "hi"]
    files = [(i, rng.choice("xy"), rng.randrange(5), START + dt.timedelta(hours=rng.randrange(96)),
              rng.choice(["[", json.dumps(rng.sample(names, rng.randrange(4)) + [7, None])])) for i in range(30)]
    records = []
    for i in range(300):
        value = {"channel": rng.choice(["x", "y", "z", None]), "content": " ".join(rng.choices([*names, "word"], k=2))}
        records.append((i, START + dt.timedelta(minutes=rng.randrange(100 * 60)), bytearray(json.dumps(value).encode())))
    expected = set()
    for i, at, value in records:
        message = json.loads(bytes(value))
        own = [(v, f, t, {n for n in json.loads(b) if isinstance(n, str)})
               for f, c, v, t, b in files if c == message["channel"] and b != "["]
        now, then = max(own, default=None), max((f for f in own if f[2] <= at), default=None)
        drops = [bool(f and f[3] & set(message["content"].split())) for f in (then, now)]
        if drops[0] != drops[1]:
            expected.add((i, message["channel"], then and then[0], now[0], "drop" if drops[1] else "restore"))
    found = stale_decisions(
        spark.createDataFrame(records + records[:50], "record_id long, record_time timestamp, value binary"),
        spark.createDataFrame(files, "file_id long, channel string, version long, written_at timestamp, body string"))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 20


def test_broadcasts_equal_a_walk_through_time(spark):
    rng, at, expected = random.Random(5), START, []
    for _ in range(400):  # pauses around the gap of 10 minutes, and broadcasts over many slices
        pause = rng.choice([1, 30, 300, 599, 600, 601, 5000])
        at += dt.timedelta(seconds=pause)
        if pause > 600 or not expected:
            expected.append([])
        expected[-1].append(at)
    rows = spark.createDataFrame([("c", t) for own in expected for t in own] + [("c", None), (None, START)],
                                 "channel string, timestamp timestamp")
    found = with_broadcast(rows, "10 minutes").groupBy("started_at", "ended_at").count().orderBy("started_at").collect()
    assert [tuple(r) for r in found] == [(own[0], own[-1], len(own)) for own in expected]


def test_summary_of_no_messages(spark):
    none = spark.createDataFrame([], "channel string, timestamp timestamp, chatter_name string, is_subscriber boolean, "
                                     "sentiment double, emotion string")
    assert broadcast_summary(none).count() == 0


@pytest.mark.parametrize("block", [2, 256])
def test_overlap_equals_brute_force(spark, block):
    rng = random.Random(6)
    rows = [(rng.choice("abcdefgh"), f"p{rng.randrange(20)}") for _ in range(120)] + [("a", None), (None, "p1")]
    people = {c: {p for d, p in rows if d == c and p} for c in "abcdefgh"}
    expected = {(a, b, len(people[a]), len(people[b]), len(people[a] & people[b]))
                for a, b in combinations("abcdefgh", 2) if people[a] & people[b]}
    found = audience_overlap(spark.createDataFrame(rows, "channel string, chatter_name string"), block)
    assert {tuple(r)[:5] for r in found.collect()} == expected
    assert found.where((F.col("overlap") <= 0) | (F.col("overlap") > 1)).count() == 0


def test_corrected_figures_are_those_of_the_trend(spark, mid_dir):
    late = R.late_data_corrections(spark, mid_dir)
    trend = R.sentiment_over_time(spark, mid_dir)
    assert late.join(trend, ["bucket_start", "messages"]).where(
        F.abs(late.avg_sentiment - trend.avg_sentiment) > 1e-9).isEmpty()
    assert late.join(trend, ["bucket_start", "messages"]).count() == late.count() > 0


def test_pairs_of_channels_are_made_in_all_tasks(spark, capsys):
    visits = spark.createDataFrame([("a", "x"), ("b", "x")], "channel string, chatter_name string")
    audience_overlap(visits).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
