"""Column rules on small rows built here (all text below is made up for the tests)."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.functions.display import emotion_icon, sentiment_color
from chatlens.functions.text import is_blank, tokens
from chatlens.functions.time import (bucket_start, format_clock, format_day_first_utc,
                                     format_iso_utc_millis, parse_day_first_utc,
                                     parse_iso_instant)


def one_col(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))


def test_tokens_split_only_on_ascii_whitespace(spark):
    texts = ["hello chat", "a\tb\nc\x0bd\x0ce\rf", "a Kappa", "  padded  ", "", None, "x　y"]
    got = [r[0] for r in one_col(spark, texts).select(tokens(F.col("x"))).collect()]
    assert got == [["hello", "chat"], list("abcdef"), ["a Kappa"], ["padded"], [], [],
                   ["x　y"]]


def test_blank_follows_unicode_whitespace(spark):
    cases = {"": True, "   ": True, "\t\n": True, " 　 ": True, "\x1c\x1f": True,
             "​": False, " a ": False, None: True, "\u0085": True}
    df = one_col(spark, list(cases)).select("x", is_blank(F.col("x")).alias("b"))
    assert {r["x"]: r["b"] for r in df.collect()} == cases


def test_colors_match_the_feed_table(spark):
    scores = [-1.0, -0.5, 0.0, 0.1, 0.5, 0.9, 1.0, 3.0, None]
    df = one_col(spark, scores, T.DoubleType()).select(sentiment_color(F.col("x")).alias("c"))
    assert [r["c"] for r in df.collect()] == [
        "rgb(255,0,0)", "rgb(255,128,0)", "rgb(255,255,0)", "rgb(230,255,0)", "rgb(128,255,0)",
        "rgb(25,255,0)", "rgb(0,255,0)", "rgb(-510,255,0)", None]


def test_icon_is_uri_component_encoded(spark):
    df = one_col(spark, ["happy", "very sad", "a+b", "(ok)!", None]).select(emotion_icon(F.col("x")))
    assert [r[0] for r in df.collect()] == [
        "/static/images/happy.png", "/static/images/very%20sad.png", "/static/images/a%2Bb.png",
        "/static/images/(ok)!.png", None]


def test_time_rules_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["02-03-2026 00:11:41", "31-02-2026 10:00:00", "2026-03-02T00:00:00Z", ""])
        got = df.select(F.unix_micros(parse_day_first_utc(F.col("x")))).collect()
        assert [r[0] for r in got] == [1772410301000000, None, None, None]
        iso = one_col(spark, ["2026-03-02T10:00:01.123Z", "2026-03-02T10:00:01.123+01:00",
                              "2026-03-02T10:00:01.123"])
        parsed = iso.select(parse_iso_instant(F.col("x")).alias("t"))
        out = parsed.select(F.unix_millis("t"), format_iso_utc_millis(F.col("t")),
                            format_day_first_utc(F.col("t"))).collect()
        assert [tuple(r) for r in out] == [
            (1772445601123, "2026-03-02T10:00:01.123Z", "02-03-2026 10:00:01"),
            (1772442001123, "2026-03-02T09:00:01.123Z", "02-03-2026 09:00:01"),
            (None, None, None)]
        # 02:30 UTC on 8 March 2026 is a wall-clock time that New York skips.
        gap = iso.sparkSession.createDataFrame([("2026-03-08T02:30:05.250Z",)], "x string").select(
            parse_iso_instant(F.col("x")).alias("t"))
        row = gap.select(format_iso_utc_millis(F.col("t")), format_day_first_utc(F.col("t")),
                         format_clock(F.col("t"), "UTC"), format_clock(F.col("t"), "Asia/Tokyo")).first()
        assert tuple(row) == ("2026-03-08T02:30:05.250Z", "08-03-2026 02:30:05", "02:30:05", "11:30:05")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("bucket,expected", [("30 seconds", 1772445600), ("15 minutes", 1772445600)])
def test_buckets_are_epoch_aligned(spark, bucket, expected):
    ts = datetime(2026, 3, 2, 10, 0, 29, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp").select(
        F.unix_seconds(bucket_start(F.col("t"), bucket)))
    assert df.collect()[0][0] == expected
