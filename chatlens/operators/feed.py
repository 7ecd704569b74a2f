"""The chat feed: one display row per enriched message (columns, never markup)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.display import emotion_icon, sentiment_color
from chatlens.functions.time import format_clock


def chat_feed(enriched: DataFrame, tz: str = "UTC") -> DataFrame:
    """message_id, chatter_name, time (HH:mm:ss in ``tz``), icon, color, content."""
    return enriched.select(
        "message_id", "chatter_name",
        format_clock(F.col("timestamp"), tz).alias("time"),
        emotion_icon(F.col("emotion")).alias("icon"),
        sentiment_color(F.col("sentiment")).alias("color"),
        "content")


def with_sentiment_color(enriched: DataFrame) -> DataFrame:
    """message_id, sentiment, color."""
    return enriched.select("message_id", "sentiment",
                           sentiment_color(F.col("sentiment")).alias("color"))


def recent_feed(enriched: DataFrame, n: int = 50, by: str = "channel") -> DataFrame:
    """The ``n`` newest messages of each channel, rank 1 the newest.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before the
    shuffle, so a channel holding a large share of chat sends at most ``n`` rows
    per map task instead of all of them.
    """
    order = Window.partitionBy(by).orderBy(F.col("timestamp").desc(), F.col("message_id").desc())
    return (enriched.where(F.col("timestamp").isNotNull())
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select(by, F.col("rank").cast("int").alias("rank"), "message_id", "timestamp",
                    "chatter_name", "content", "sentiment", "emotion"))
