"""Reports over the landed enriched topic (feed, metrics, audience)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import feed, metrics
from chatlens.sinks.history import read_history
from chatlens.sources.enriched import read_enriched
from chatlens.sources.tables import read_table

# The dashboard instant used when none is given: the reports must not depend
# on the wall clock, so a fixed instant inside the landed week is the default.
DEFAULT_AS_OF = "2026-03-05T12:00:00Z"


def enriched(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Typed enriched rows, each distinct record_id once (only ``columns``)."""
    return read_enriched(read_table(spark, tables_dir, "enriched_records"), columns)


SERIES = ("timestamp", "sentiment")


def sentiment_over_time(spark: SparkSession, tables_dir: str,
                        bucket: str = metrics.DEFAULT_BUCKET) -> DataFrame:
    return metrics.sentiment_over_time(enriched(spark, tables_dir, SERIES), bucket)


def sentiment_over_time_by_channel(spark: SparkSession, tables_dir: str,
                                   bucket: str = metrics.DEFAULT_BUCKET) -> DataFrame:
    return metrics.sentiment_over_time(
        enriched(spark, tables_dir, ("channel", *SERIES)), bucket, by=("channel",))


def subscriber_sentiment(spark: SparkSession, tables_dir: str,
                         bucket: str = metrics.DEFAULT_BUCKET) -> DataFrame:
    return metrics.subscriber_sentiment(
        enriched(spark, tables_dir, ("is_subscriber", *SERIES)), bucket)


def non_subscriber_sentiment(spark: SparkSession, tables_dir: str,
                             bucket: str = metrics.DEFAULT_BUCKET) -> DataFrame:
    return metrics.non_subscriber_sentiment(
        enriched(spark, tables_dir, ("is_subscriber", *SERIES)), bucket)


def chat_activity(spark: SparkSession, tables_dir: str,
                  bucket: str = metrics.DEFAULT_BUCKET) -> DataFrame:
    return metrics.chat_activity(enriched(spark, tables_dir, ("timestamp",)), bucket)


def chat_activity_by_channel(spark: SparkSession, tables_dir: str,
                             bucket: str = metrics.DEFAULT_BUCKET) -> DataFrame:
    return metrics.chat_activity(
        enriched(spark, tables_dir, ("channel", "timestamp")), bucket, by=("channel",))


def emotion_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.emotion_share(enriched(spark, tables_dir, ("emotion",)))


def emotion_share_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.emotion_share(
        enriched(spark, tables_dir, ("channel", "emotion")), by=("channel",))


def subscriber_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.subscriber_share(enriched(spark, tables_dir, ("is_subscriber",)))


def subscriber_share_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.subscriber_share(
        enriched(spark, tables_dir, ("channel", "is_subscriber")), by=("channel",))


def distinct_chatters_by_subscriber(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.distinct_chatters_by_subscriber(
        enriched(spark, tables_dir, ("channel", "is_subscriber", "chatter_name")))


def approx_distinct_chatters_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_distinct_chatters(
        enriched(spark, tables_dir, ("channel", "chatter_name")))


def approx_median_sentiment_over_time(spark: SparkSession, tables_dir: str,
                                      bucket: str = metrics.DEFAULT_BUCKET) -> DataFrame:
    return metrics.approx_median_sentiment(enriched(spark, tables_dir, SERIES), bucket)


def recent(spark: SparkSession, tables_dir: str, history: str | None, columns=None) -> DataFrame:
    """Enriched rows from the history table at ``history``, where a time range reads
    its own dates only, or else from the landed topic, which is parsed whole."""
    if history is None:
        return enriched(spark, tables_dir, columns)
    return read_history(spark, history)


def trailing_range(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   span: str = metrics.DEFAULT_SPAN, history: str | None = None) -> DataFrame:
    rows = metrics.trailing_range(recent(spark, tables_dir, history), as_of, span)
    return rows.drop("epoch_ms", "date", "batch_id")  # columns of the history table alone


def dashboard_snapshot(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       span: str = metrics.DEFAULT_SPAN, bucket: str = metrics.DEFAULT_BUCKET,
                       history: str | None = None) -> DataFrame:
    """The six dashboard metrics over the ``span`` before ``as_of``."""
    rows = recent(spark, tables_dir, history, ("is_subscriber", "emotion", *SERIES))
    return metrics.dashboard_snapshot(rows, as_of, span, bucket)


def sentiment_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.with_sentiment_color(enriched(spark, tables_dir, ("sentiment",)))


def recent_feed_per_channel(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return feed.recent_feed(enriched(
        spark, tables_dir,
        ("channel", "timestamp", "chatter_name", "content", "sentiment", "emotion")), n)


def chat_feed(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return feed.chat_feed(enriched(
        spark, tables_dir, ("chatter_name", "timestamp", "emotion", "sentiment", "content")), tz)


def read_enriched_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched(spark, tables_dir)


# Reference SQL (DuckDB dialect) for the reports above, over a view named
# enriched_records.  Tests run both sides and compare the rows.
def _over_enriched(body: str) -> str:
    from chatlens.sources.enriched import ENRICHED_ROWS_SQL
    return f"WITH e AS ({ENRICHED_ROWS_SQL})\n{body}"


_BUCKET_30S = "to_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 30000000)) / 1000000)"

SENTIMENT_OVER_TIME_SQL = _over_enriched(f"""
SELECT {_BUCKET_30S} AS bucket_start, avg(sentiment) AS avg_sentiment, count(*) AS messages
FROM e WHERE timestamp IS NOT NULL GROUP BY 1""")

SENTIMENT_OVER_TIME_BY_CHANNEL_SQL = _over_enriched(f"""
SELECT channel, {_BUCKET_30S} AS bucket_start, avg(sentiment) AS avg_sentiment, count(*) AS messages
FROM e WHERE timestamp IS NOT NULL GROUP BY 1, 2""")

SUBSCRIBER_SENTIMENT_SQL = _over_enriched(f"""
SELECT {_BUCKET_30S} AS bucket_start, avg(sentiment) AS avg_sentiment, count(*) AS messages
FROM e WHERE timestamp IS NOT NULL AND is_subscriber GROUP BY 1""")

NON_SUBSCRIBER_SENTIMENT_SQL = _over_enriched(f"""
SELECT {_BUCKET_30S} AS bucket_start, avg(sentiment) AS avg_sentiment, count(*) AS messages
FROM e WHERE timestamp IS NOT NULL AND NOT is_subscriber GROUP BY 1""")

CHAT_ACTIVITY_SQL = _over_enriched(f"""
SELECT {_BUCKET_30S} AS bucket_start, count(*) AS messages
FROM e WHERE timestamp IS NOT NULL GROUP BY 1""")

CHAT_ACTIVITY_BY_CHANNEL_SQL = _over_enriched(f"""
SELECT channel, {_BUCKET_30S} AS bucket_start, count(*) AS messages
FROM e WHERE timestamp IS NOT NULL GROUP BY 1, 2""")

EMOTION_SHARE_SQL = _over_enriched("""
SELECT emotion, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share
FROM e WHERE emotion IS NOT NULL GROUP BY 1""")

EMOTION_SHARE_BY_CHANNEL_SQL = _over_enriched("""
SELECT channel, emotion, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM e WHERE emotion IS NOT NULL GROUP BY 1, 2""")

SUBSCRIBER_SHARE_SQL = _over_enriched("""
SELECT is_subscriber, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share
FROM e WHERE is_subscriber IS NOT NULL GROUP BY 1""")

SUBSCRIBER_SHARE_BY_CHANNEL_SQL = _over_enriched("""
SELECT channel, is_subscriber, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM e WHERE is_subscriber IS NOT NULL GROUP BY 1, 2""")

DISTINCT_CHATTERS_BY_SUBSCRIBER_SQL = _over_enriched("""
SELECT channel, is_subscriber, count(DISTINCT chatter_name) AS chatters, count(*) AS messages
FROM e WHERE is_subscriber IS NOT NULL AND chatter_name IS NOT NULL GROUP BY 1, 2""")

TRAILING_RANGE_SQL = _over_enriched(f"""
SELECT * FROM e
WHERE timestamp >= TIMESTAMPTZ '{DEFAULT_AS_OF}' - INTERVAL 15 MINUTE
  AND timestamp < TIMESTAMPTZ '{DEFAULT_AS_OF}'""")

SENTIMENT_COLOR_SQL = _over_enriched("""
SELECT message_id, sentiment,
  CASE WHEN sentiment < 0 THEN 'rgb(255,' || floor(255.0 * (sentiment + 1) + 0.5)::BIGINT || ',0)'
       WHEN sentiment >= 0 THEN 'rgb(' || floor(255.0 * (1 - sentiment) + 0.5)::BIGINT || ',255,0)' END AS color
FROM e""")

RECENT_FEED_PER_CHANNEL_SQL = _over_enriched("""
SELECT channel, rank::INTEGER AS rank, message_id, timestamp, chatter_name, content, sentiment, emotion
FROM (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY timestamp DESC, message_id DESC) AS rank
      FROM e WHERE timestamp IS NOT NULL)
WHERE rank <= 50""")

DASHBOARD_SNAPSHOT_SQL = _over_enriched(f"""
, r AS (SELECT * FROM e WHERE timestamp >= TIMESTAMPTZ '{DEFAULT_AS_OF}' - INTERVAL 15 MINUTE
                          AND timestamp < TIMESTAMPTZ '{DEFAULT_AS_OF}')
SELECT 'sentiment' AS metric, {_BUCKET_30S} AS bucket_start, NULL::VARCHAR AS group_value,
       count(*) AS messages, avg(sentiment) AS value FROM r GROUP BY 2
UNION ALL
SELECT 'subscriber_sentiment', {_BUCKET_30S}, NULL, count(*), avg(sentiment) FROM r WHERE is_subscriber GROUP BY 2
UNION ALL
SELECT 'non_subscriber_sentiment', {_BUCKET_30S}, NULL, count(*), avg(sentiment) FROM r WHERE NOT is_subscriber GROUP BY 2
UNION ALL
SELECT 'activity', {_BUCKET_30S}, NULL, count(*), NULL FROM r GROUP BY 2
UNION ALL
SELECT 'emotion_share', NULL, emotion, count(*), count(*) / sum(count(*)) OVER ()
FROM r WHERE emotion IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'subscriber_share', NULL, CAST(is_subscriber AS VARCHAR), count(*), count(*) / sum(count(*)) OVER ()
FROM r WHERE is_subscriber IS NOT NULL GROUP BY is_subscriber""")

READ_ENRICHED_SQL = _over_enriched("SELECT * FROM e")


def top_chatters_by_channel(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten most active chatters of each channel (ties: smaller name)."""
    return metrics.top_chatters(enriched(spark, tables_dir, ("channel", "chatter_name")), n)


def enriched_arrival_lag_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late enriched records reach the topic after their message time, per
    channel; sizes the live-metrics watermark (late means over 15 minutes)."""
    return metrics.arrival_lag(enriched(spark, tables_dir, ("channel", "timestamp", "record_time")))


TOP_CHATTERS_BY_CHANNEL_SQL = _over_enriched("""
SELECT channel, rank::INTEGER AS rank, chatter_name, messages FROM (
  SELECT channel, chatter_name, count(*) AS messages,
         row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, chatter_name) AS rank
  FROM e WHERE chatter_name IS NOT NULL GROUP BY channel, chatter_name)
WHERE rank <= 10""")

ENRICHED_ARRIVAL_LAG_BY_CHANNEL_SQL = _over_enriched("""
SELECT channel, count(*) AS records, count(timestamp) AS timed,
       count(*) FILTER (WHERE epoch(record_time) - epoch(timestamp) > 900) AS late,
       max(epoch(record_time) - epoch(timestamp)) AS max_lag_seconds
FROM e GROUP BY channel""")


def late_data_corrections(spark: SparkSession, tables_dir: str, bucket: str = metrics.DEFAULT_BUCKET,
                          delay: str = metrics.DEFAULT_SPAN) -> DataFrame:
    """Buckets whose live dashboard figures missed records that came more than ``delay``
    late, with the live and the corrected figures."""
    return metrics.late_corrections(enriched(spark, tables_dir, ("record_time", *SERIES)), bucket, delay)


LATE_DATA_CORRECTIONS_SQL = _over_enriched(f"""
, b AS (SELECT {_BUCKET_30S} AS bucket_start, sentiment, record_time FROM e WHERE timestamp IS NOT NULL),
l AS (SELECT *, epoch_us(record_time) - epoch_us(bucket_start) > 930000000 AS late FROM b)
SELECT bucket_start, count(*) FILTER (WHERE NOT late) AS live_messages, count(*) AS messages,
       avg(sentiment) FILTER (WHERE NOT late) AS live_sentiment, avg(sentiment) AS avg_sentiment
FROM l GROUP BY bucket_start HAVING bool_or(late)""")
