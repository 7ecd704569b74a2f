"""Audience metrics over enriched chat.

Every metric takes the typed enriched rows (see ``chatlens.sources.enriched``)
and optional extra keys ``by`` such as ``("channel",)``.  Buckets are tumbling,
aligned to the Unix epoch, over the message time; empty buckets are absent and
NULL times are left out.  Aggregations are plain ``groupBy`` so Spark combines
partial aggregates on the map side before the shuffle, which keeps a channel
holding a third of all chat from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.time import bucket_start, interval_micros, utc_date

DEFAULT_BUCKET = "30 seconds"
DEFAULT_SPAN = "15 minutes"


def with_bucket(df: DataFrame, bucket: str = DEFAULT_BUCKET,
                time_col: str = "timestamp") -> DataFrame:
    """Add bucket_start and drop rows without a time."""
    return (df.where(F.col(time_col).isNotNull())
              .withColumn("bucket_start", bucket_start(F.col(time_col), bucket)))


def sentiment_over_time(df: DataFrame, bucket: str = DEFAULT_BUCKET,
                        by: Sequence[str] = (), time_col: str = "timestamp") -> DataFrame:
    """Mean of non-NULL sentiment (NULL if none) and row count per bucket."""
    keys = [*by, "bucket_start"]
    return (with_bucket(df, bucket, time_col).groupBy(*keys)
            .agg(F.avg("sentiment").alias("avg_sentiment"),
                 F.count(F.lit(1)).alias("messages")))


def subscriber_sentiment(df: DataFrame, bucket: str = DEFAULT_BUCKET,
                         by: Sequence[str] = (), time_col: str = "timestamp") -> DataFrame:
    """The sentiment trend of subscribers (is_subscriber true)."""
    return sentiment_over_time(df.where(F.col("is_subscriber")), bucket, by, time_col)


def non_subscriber_sentiment(df: DataFrame, bucket: str = DEFAULT_BUCKET,
                             by: Sequence[str] = (), time_col: str = "timestamp") -> DataFrame:
    """The trend of non-subscribers; a NULL flag is in neither trend."""
    return sentiment_over_time(df.where(~F.col("is_subscriber")), bucket, by, time_col)


def chat_activity(df: DataFrame, bucket: str = DEFAULT_BUCKET,
                  by: Sequence[str] = (), time_col: str = "timestamp") -> DataFrame:
    """Message volume per bucket (the input is already emote-free)."""
    return (with_bucket(df, bucket, time_col).groupBy(*by, "bucket_start")
            .agg(F.count(F.lit(1)).alias("messages")))


def _shares(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add share = messages / total messages of the row's ``by`` group.

    With keys, the denominator is a window over the already aggregated counts
    (a handful of rows per group).  Without keys it is a scalar subquery over
    those counts: Spark computes the one number once and uses it as a value,
    with no join and no single-partition window.
    """
    if by:
        total = F.sum("messages").over(Window.partitionBy(*by))
    else:
        total = counts.agg(F.sum("messages")).scalar()
    return counts.withColumn("share", F.col("messages") / total)


def emotion_share(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of each emotion label (exact text) among rows with an emotion."""
    counts = (df.where(F.col("emotion").isNotNull())
                .groupBy(*by, "emotion").agg(F.count(F.lit(1)).alias("messages")))
    return _shares(counts, by)


def subscriber_share(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of messages (not people) sent by subscribers and non-subscribers."""
    counts = (df.where(F.col("is_subscriber").isNotNull())
                .groupBy(*by, "is_subscriber").agg(F.count(F.lit(1)).alias("messages")))
    return _shares(counts, by)


def distinct_chatters_by_subscriber(df: DataFrame, by: Sequence[str] = ("channel",)) -> DataFrame:
    """Distinct chatters (exact) and messages per group and subscriber flag."""
    return (df.where(F.col("is_subscriber").isNotNull() & F.col("chatter_name").isNotNull())
              .groupBy(*by, "is_subscriber")
              .agg(F.count_distinct("chatter_name").alias("chatters"),
                   F.count(F.lit(1)).alias("messages")))


def approx_distinct_chatters(df: DataFrame, by: Sequence[str] = ("channel",),
                             rsd: float = 0.01) -> DataFrame:
    """Audience size estimated with HyperLogLog++ (mergeable, order independent).

    The estimate is kept within [1, messages], which the exact count always is.
    """
    return (df.where(F.col("chatter_name").isNotNull())
              .groupBy(*by)
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.approx_count_distinct("chatter_name", rsd).alias("_estimate"))
              .withColumn("chatters_estimate",
                          F.least(F.greatest(F.col("_estimate").cast("double"), F.lit(1.0)),
                                  F.col("messages").cast("double")))
              .drop("_estimate"))


def approx_median_sentiment(df: DataFrame, bucket: str = DEFAULT_BUCKET,
                            by: Sequence[str] = (), accuracy: int = 10000,
                            time_col: str = "timestamp") -> DataFrame:
    """Approximate median score per bucket; the value is a score present in the
    bucket with rank error at most scored/accuracy."""
    return (with_bucket(df.where(F.col("sentiment").isNotNull()), bucket, time_col)
            .groupBy(*by, "bucket_start")
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.percentile_approx("sentiment", 0.5, accuracy).alias("median_sentiment")))


def _as_instant(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, datetime):
        if as_of.tzinfo is None:
            raise ValueError("as_of must carry a time zone")
        return F.timestamp_micros(F.lit(int(as_of.timestamp() * 1_000_000)))
    return F.lit(str(as_of)).cast("timestamp")


def trailing_range(df: DataFrame, as_of, span: str = DEFAULT_SPAN,
                   time_col: str = "timestamp") -> DataFrame:
    """Rows with as_of - span <= time < as_of.  Depends only on ``as_of``.

    On a date-partitioned history table the matching ``date`` partitions are
    also selected so that the scan prunes the rest.
    """
    end = _as_instant(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(interval_micros(span)))
    cond = (F.col(time_col) >= start) & (F.col(time_col) < end)
    if "date" in df.columns:
        cond = cond & F.col("date").between(utc_date(start), utc_date(end))
    return df.where(cond)


def rollup(df: DataFrame, bucket: str = DEFAULT_BUCKET,
           keys: Sequence[str] = ("channel", "is_subscriber", "emotion"),
           time_col: str = "timestamp") -> DataFrame:
    """Mergeable rollup: messages, scored and sentiment_sum per bucket and keys.

    Every dashboard metric follows from it (mean = sentiment_sum / scored), and
    two rollups merge by adding their columns.
    """
    return (with_bucket(df, bucket, time_col).groupBy("bucket_start", *keys)
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("sentiment").alias("scored"),
                 F.sum("sentiment").alias("sentiment_sum")))


def metrics_from_rollup(rolled: DataFrame) -> DataFrame:
    """The six dashboard metrics as one long table, from a rollup.

    Columns: metric, bucket_start, group_value, messages, value.  Each row of the
    rollup goes to the metrics it counts for, and one aggregation sums them all, so
    the rollup is read once.
    """
    no_bucket, no_group = F.lit(None).cast("timestamp"), F.lit(None).cast("string")

    def entry(name: str, bucket: Column, group: Column, counts: Column) -> Column:
        return F.when(counts, F.struct(F.lit(name).alias("metric"), bucket.alias("bucket_start"),
                                       group.alias("group_value")))

    bucket, subscriber, emotion = F.col("bucket_start"), F.col("is_subscriber"), F.col("emotion")
    entries = F.array(
        entry("sentiment", bucket, no_group, F.lit(True)),
        entry("subscriber_sentiment", bucket, no_group, subscriber),
        entry("non_subscriber_sentiment", bucket, no_group, ~subscriber),
        entry("activity", bucket, no_group, F.lit(True)),
        entry("emotion_share", no_bucket, emotion, emotion.isNotNull()),
        entry("subscriber_share", no_bucket, subscriber.cast("string"), subscriber.isNotNull()))
    sums = (rolled.select(F.explode(F.array_compact(entries)).alias("entry"), "messages", "scored", "sentiment_sum")
                  .groupBy("entry.metric", "entry.bucket_start", "entry.group_value")
                  .agg(F.sum("messages").alias("messages"), F.sum("scored").alias("scored"),
                       F.sum("sentiment_sum").alias("sentiment_sum")))
    # Shares have no bucket, so their rows, one for each group, meet in one window;
    # every row of a series is alone in its own.
    total = F.sum("messages").over(Window.partitionBy("metric", "bucket_start"))
    value = (F.when(F.col("metric").endswith("_share"), F.col("messages") / total)
              .when(F.col("metric") != "activity", F.try_divide("sentiment_sum", "scored")))
    return sums.select("metric", "bucket_start", "group_value", "messages", value.alias("value"))


def dashboard_metrics(df: DataFrame, bucket: str = DEFAULT_BUCKET,
                      time_col: str = "timestamp") -> DataFrame:
    """The six dashboard metrics of enriched rows (see ``metrics_from_rollup``)."""
    return metrics_from_rollup(rollup(df, bucket, ("is_subscriber", "emotion"), time_col))


def dashboard_snapshot(df: DataFrame, as_of, span: str = DEFAULT_SPAN,
                       bucket: str = DEFAULT_BUCKET, time_col: str = "timestamp") -> DataFrame:
    """The six metrics over the trailing span before ``as_of``."""
    return dashboard_metrics(trailing_range(df, as_of, span, time_col), bucket, time_col)


def top_chatters(df: DataFrame, n: int = 10, by: Sequence[str] = ("channel",)) -> DataFrame:
    """The ``n`` most active chatters of each group: rank, chatter_name, messages.

    Ties go to the smaller name.  Counts are combined map-side first and the
    per-group limit runs before the shuffle, so a channel with a large share of
    chat and many chatters never sends all of them to one task.
    """
    counts = (df.where(F.col("chatter_name").isNotNull())
                .groupBy(*by, "chatter_name").agg(F.count(F.lit(1)).alias("messages")))
    order = Window.partitionBy(*by).orderBy(F.col("messages").desc(), F.col("chatter_name"))
    return (counts.withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= n)
                  .select(*by, F.col("rank").cast("int").alias("rank"), "chatter_name", "messages"))


def arrival_lag(df: DataFrame, late_after_seconds: int = 900, by: Sequence[str] = ("channel",),
                arrived: str = "record_time", sent: str = "timestamp") -> DataFrame:
    """Per group: records, timed (with a message time), late (arrived more than
    ``late_after_seconds`` after it) and the largest lag in seconds."""
    lag = (F.unix_micros(arrived) - F.unix_micros(sent)) / F.lit(1_000_000.0)
    return (df.withColumn("_lag", lag).groupBy(*by)
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count(sent).alias("timed"),
                   F.count(F.when(F.col("_lag") > late_after_seconds, True)).alias("late"),
                   F.max("_lag").alias("max_lag_seconds")))


def late_corrections(df: DataFrame, bucket: str = DEFAULT_BUCKET, delay: str = DEFAULT_SPAN) -> DataFrame:
    """Buckets whose live figures missed records, with both figures.

    The live ones count what had arrived (``record_time``) by ``delay`` after the end of
    the bucket, the others all rows; one pass over the rows gives both.
    """
    closed = F.unix_micros("bucket_start") + F.lit(interval_micros(bucket) + interval_micros(delay))
    in_time = F.unix_micros("record_time") <= closed
    both = (with_bucket(df, bucket).groupBy("bucket_start")
            .agg(F.count_if(in_time).alias("live_messages"), F.count("*").alias("messages"),
                 F.avg(F.when(in_time, F.col("sentiment"))).alias("live_sentiment"),
                 F.avg("sentiment").alias("avg_sentiment")))
    return both.where(F.col("live_messages") < F.col("messages"))
