"""Who writes in which channels: shared audiences and people who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.time import utc_date

BLOCK = 256  # channels of one chatter that are paired at a time


def audience_overlap(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every two channels that share a chatter: channel_a, channel_b, chatters_a,
    chatters_b, shared, and overlap, the shared part of all chatters of both.

    ``messages`` has channel and chatter_name; rows without either go.  Chatters who
    visit the same channels are counted together before pairs are made, and pairs are
    made only of channels that some chatter has in common.  Chatters in very many
    channels are dealt out to tasks by blocks of them.  The short lists grow into many
    pairs, so they go to all ``spark.sql.shuffle.partitions`` tasks and not to a few.
    """
    visits = messages.where("channel is not null and chatter_name is not null") \
        .select("channel", "chatter_name").distinct()
    visited = visits.groupBy("chatter_name").agg(F.array_sort(F.collect_list("channel")).alias("channels")) \
        .where(F.size("channels") > 1).groupBy("channels").agg(F.count("*").alias("chatters"))
    few, many = visited.where(F.size("channels") <= block), visited.where(F.size("channels") > block)
    # A block of channels meets itself and each later block.
    blocks = F.sequence(F.lit(0), F.floor((F.size("channels") - 1) / block).cast("int"))
    dealt = many.withColumn("i", F.explode(blocks)).withColumn("j", F.explode(F.filter(blocks, lambda j: j >= F.col("i")))) \
        .select(F.slice("channels", F.col("i") * block + 1, F.lit(block)).alias("a"),
                F.slice("channels", F.col("j") * block + 1, F.lit(block)).alias("b"), "chatters")
    tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = few.select(F.col("channels").alias("a"), F.col("channels").alias("b"), "chatters").unionByName(dealt) \
        .repartition(tasks, "a", "b")
    pairs = lists.withColumn("channel_a", F.explode("a")) \
        .withColumn("channel_b", F.explode(F.filter("b", lambda b: b > F.col("channel_a")))) \
        .groupBy("channel_a", "channel_b").agg(F.sum("chatters").alias("shared"))
    sizes = visits.groupBy("channel").agg(F.count("*").alias("chatters"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("channel").alias(f"channel_{side}"),
                                        F.col("chatters").alias(f"chatters_{side}")), f"channel_{side}")
    either = F.col("chatters_a") + F.col("chatters_b") - F.col("shared")
    return pairs.select("channel_a", "channel_b", "chatters_a", "chatters_b", "shared",
                        (F.col("shared") / either).alias("overlap"))


def returning_chatters(messages: DataFrame) -> DataFrame:
    """How many chatters whose first day in a channel was the same came back, by days later.

    Columns: channel, first_day, days_later (0: the first day itself), newcomers (all
    with that first day), chatters (those who wrote on the later day) and share.
    """
    days = messages.where("channel is not null and chatter_name is not null") \
        .select("channel", "chatter_name", utc_date(F.col("timestamp")).alias("day")).distinct() \
        .groupBy("channel", "chatter_name").agg(F.collect_list("day").alias("days"))
    counts = days.select("channel", F.array_min("days").alias("first_day"), F.explode("days").alias("day")) \
        .groupBy("channel", "first_day", F.date_diff("day", "first_day").cast("long").alias("days_later")) \
        .agg(F.count("*").alias("chatters"))
    newcomers = F.max("chatters").over(Window.partitionBy("channel", "first_day"))  # one row for each day
    return counts.select("channel", "first_day", "days_later", newcomers.alias("newcomers"), "chatters",
                         (F.col("chatters") / newcomers).alias("share"))
