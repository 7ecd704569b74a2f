"""Whole broadcasts of a channel, told apart by pauses in its chat, and their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.json import parse_object
from chatlens.functions.time import interval_micros

INTEGERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
DEFAULT_GAP = "60 minutes"


def with_broadcast(messages: DataFrame, gap: str = DEFAULT_GAP) -> DataFrame:
    """Add ``started_at`` and ``ended_at`` of the broadcast that each message belongs to.

    A message more than ``gap`` after the one before it starts a new broadcast; rows
    without a channel or time go.  Time is cut into slices as long as the gap.  No pause
    inside a slice is longer, so a slice belongs to one broadcast whole, and only its
    first and last message decide whether it goes on from the slice before.  No task
    ever sees all messages of a channel, and neither side of the join is broadcast: their
    size is guessed far too low from compressed files.
    """
    width = interval_micros(gap)
    rows = messages.where(F.col("channel").isNotNull() & F.col("timestamp").isNotNull()) \
        .withColumn("_slice", F.floor(F.unix_micros("timestamp") / F.lit(width)))
    slices = rows.groupBy("channel", "_slice").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    in_time = Window.partitionBy("channel").orderBy("_slice")  # one row for each slice with messages
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    number = F.sum(F.coalesce((pause > width).cast("int"), F.lit(1))).over(in_time)
    whole = Window.partitionBy("channel", "_number")
    borders = slices.withColumn("_number", number).select(
        "channel", "_slice", F.min("first").over(whole).alias("started_at"), F.max("last").over(whole).alias("ended_at"))
    return rows.join(borders.hint("merge"), ["channel", "_slice"]).drop("_slice")


def broadcast_summary(messages: DataFrame, gap: str = DEFAULT_GAP) -> DataFrame:
    """One row per broadcast: its time, messages, chatters, sentiment (of all, of
    subscribers, of others), share of messages by subscribers and most frequent emotion
    (of equal ones the first by code point)."""
    keys = ["channel", "started_at", "ended_at"]
    sums = {"messages": F.count("*"), "scored": F.count("sentiment"), "total": F.sum("sentiment")}
    parts = with_broadcast(messages.select("channel", "timestamp", "chatter_name", "is_subscriber", "sentiment",
                                           "emotion"), gap) \
        .groupBy(*keys, "chatter_name", "is_subscriber", "emotion").agg(*[c.alias(n) for n, c in sums.items()])

    def mean(of=None):
        if of is None:
            return F.try_divide(F.sum("total"), F.sum("scored"))
        return F.try_divide(F.sum(F.when(of, F.col("total"))), F.sum(F.when(of, F.col("scored"))))

    subscriber = F.col("is_subscriber")
    figures = parts.groupBy(*keys).agg(
        F.sum("messages").alias("messages"), F.count_distinct("chatter_name").alias("chatters"),
        mean().alias("avg_sentiment"), mean(subscriber).alias("subscriber_sentiment"),
        mean(~subscriber).alias("non_subscriber_sentiment"),
        F.try_divide(F.coalesce(F.sum(F.when(subscriber, F.col("messages"))), F.lit(0)),
                     F.sum(F.when(subscriber.isNotNull(), F.col("messages")))).alias("subscriber_share"))
    emotions = parts.where("emotion is not null").groupBy(*keys, "emotion").agg(F.sum("messages").alias("uses")) \
        .groupBy(*keys).agg(F.min_by("emotion", F.struct(-F.col("uses"), "emotion")).alias("top_emotion"))
    return figures.join(emotions, keys, "left")


def broadcast_hours(messages: DataFrame, gap: str = DEFAULT_GAP) -> DataFrame:
    """channel, hours: the summed length of each channel's broadcasts."""
    each = with_broadcast(messages.select("channel", "timestamp"), gap).select("channel", "started_at", "ended_at").distinct()
    length = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return each.groupBy("channel").agg((F.sum(length) / F.lit(3.6e9)).alias("hours"))


def scoring_cost(messages: DataFrame, replies: DataFrame, gap: str = DEFAULT_GAP) -> DataFrame:
    """Model tokens that the messages of each channel used, in all and per hour of broadcast.

    Every reply to a message counts, retries and failures included; a missing or
    unreadable number of tokens counts 0.
    """
    usage = F.variant_get(parse_object(F.col("body")), "$.usage", "variant")

    def tokens(name: str):
        kind = F.schema_of_variant(F.variant_get(usage, f"$.{name}", "variant"))
        return F.when(kind.isin(*INTEGERS), F.try_variant_get(usage, f"$.{name}", "bigint")).alias(name)

    names = ("prompt_tokens", "completion_tokens")
    of_message = replies.select("message_id", *[tokens(n) for n in names]) \
        .groupBy("message_id").agg(F.count("*").alias("replies"), *[F.sum(n).alias(n) for n in names])
    sums = messages.where("channel is not null").select("message_id", "channel").join(of_message.hint("merge"), "message_id", "left") \
        .groupBy("channel").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("replies", *names)])
    total = F.col(names[0]) + F.col(names[1])
    return broadcast_hours(messages, gap).join(sums.hint("merge"), "channel").select(
        "channel", "hours", "replies", *names, F.try_divide(total, "hours").alias("tokens_per_hour"))
