"""Reports for creators and communities: broadcasts, shared audiences, returning chatters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import audience, broadcasts
from chatlens.operators.history import dedupe_replays
from chatlens.plans.chat_reports import PARSED_MESSAGES_SQL, parse_messages
from chatlens.sources.enriched import TYPED_ENRICHED_SQL, parse_enriched
from chatlens.sources.tables import read_table


def broadcast_summary(spark: SparkSession, tables_dir: str, gap: str = broadcasts.DEFAULT_GAP) -> DataFrame:
    """The dashboard's metrics for each whole broadcast of each channel."""
    return broadcasts.broadcast_summary(dedupe_replays(read_table(spark, tables_dir, "enriched_records")), gap)


def channel_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which channels share chatters, and how strongly, to find partners for joint streams."""
    return audience.audience_overlap(parse_enriched(read_table(spark, tables_dir, "enriched_records")))


def returning_chatters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the people who first wrote in a channel on a day came back later."""
    return audience.returning_chatters(parse_messages(spark, tables_dir))


def scoring_cost_by_channel(spark: SparkSession, tables_dir: str, gap: str = broadcasts.DEFAULT_GAP) -> DataFrame:
    """Model tokens that the chat of each channel used, per hour of its broadcasts."""
    return broadcasts.scoring_cost(parse_messages(spark, tables_dir), read_table(spark, tables_dir, "model_replies"), gap)


# Reference SQL (DuckDB dialect) over views named after the landed tables.

_BROADCASTS = """
SELECT *, sum(starts) OVER (PARTITION BY channel ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS broadcast
FROM (SELECT *, CASE WHEN epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY channel ORDER BY timestamp))
                          <= 3600000000 THEN 0 ELSE 1 END AS starts
      FROM ({0}) WHERE channel IS NOT NULL AND timestamp IS NOT NULL)
"""

_WITHOUT_REPLAYS = TYPED_ENRICHED_SQL.format(source="""
SELECT min(record_id) AS record_id, min(record_time) AS record_time, value
FROM (SELECT DISTINCT record_id, record_time, value FROM enriched_records) GROUP BY value""")

BROADCAST_SUMMARY_SQL = f"""
WITH b AS ({_BROADCASTS.format(_WITHOUT_REPLAYS)}),
e AS (SELECT channel, broadcast, arg_min(emotion, (-n, emotion)) AS top_emotion
      FROM (SELECT channel, broadcast, emotion, count(*) AS n FROM b WHERE emotion IS NOT NULL GROUP BY ALL)
      GROUP BY channel, broadcast)
SELECT channel, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS messages,
       count(DISTINCT chatter_name) AS chatters, avg(sentiment) AS avg_sentiment,
       avg(sentiment) FILTER (WHERE is_subscriber) AS subscriber_sentiment,
       avg(sentiment) FILTER (WHERE NOT is_subscriber) AS non_subscriber_sentiment,
       count(*) FILTER (WHERE is_subscriber) / nullif(count(is_subscriber), 0) AS subscriber_share,
       any_value(e.top_emotion) AS top_emotion
FROM b LEFT JOIN e USING (channel, broadcast) GROUP BY channel, broadcast
"""

CHANNEL_AUDIENCE_OVERLAP_SQL = f"""
WITH v AS (SELECT DISTINCT channel, chatter_name
           FROM ({TYPED_ENRICHED_SQL.format(source="SELECT DISTINCT record_id, record_time, value FROM enriched_records")})
           WHERE channel IS NOT NULL AND chatter_name IS NOT NULL),
n AS (SELECT channel, count(*) AS chatters FROM v GROUP BY channel),
p AS (SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared
      FROM v a JOIN v b ON a.chatter_name = b.chatter_name AND a.channel < b.channel GROUP BY ALL)
SELECT channel_a, channel_b, x.chatters AS chatters_a, y.chatters AS chatters_b, shared,
       shared / (x.chatters + y.chatters - shared) AS overlap
FROM p JOIN n x ON x.channel = channel_a JOIN n y ON y.channel = channel_b
"""

RETURNING_CHATTERS_SQL = f"""
WITH d AS (SELECT DISTINCT channel, chatter_name, CAST(timestamp AS DATE) AS day FROM ({PARSED_MESSAGES_SQL})
           WHERE channel IS NOT NULL AND chatter_name IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY channel, chatter_name) AS first_day FROM d),
n AS (SELECT channel, first_day, count(*) AS newcomers FROM f WHERE day = first_day GROUP BY ALL)
SELECT channel, first_day, day - first_day AS days_later, any_value(newcomers) AS newcomers, count(*) AS chatters,
       count(*) / any_value(newcomers) AS share
FROM f JOIN n USING (channel, first_day) GROUP BY channel, first_day, day
"""

SCORING_COST_BY_CHANNEL_SQL = f"""
WITH m AS ({PARSED_MESSAGES_SQL}),
h AS (SELECT channel, sum(length) / 3.6e9 AS hours FROM (
        SELECT channel, broadcast, epoch_us(max(timestamp)) - epoch_us(min(timestamp)) AS length
        FROM ({_BROADCASTS.format('SELECT * FROM m')}) GROUP BY channel, broadcast) GROUP BY channel),
u AS (SELECT message_id, CASE WHEN json_valid(body) THEN body END AS body FROM model_replies),
r AS (SELECT message_id,
             CASE WHEN json_type(body, '$.usage.prompt_tokens') IN ('BIGINT', 'UBIGINT')
                  THEN json_extract(body, '$.usage.prompt_tokens')::BIGINT END AS p,
             CASE WHEN json_type(body, '$.usage.completion_tokens') IN ('BIGINT', 'UBIGINT')
                  THEN json_extract(body, '$.usage.completion_tokens')::BIGINT END AS c FROM u),
s AS (SELECT channel, count(*) AS replies, coalesce(sum(p), 0) AS p, coalesce(sum(c), 0) AS c
      FROM m JOIN r USING (message_id) GROUP BY channel)
SELECT channel, hours, coalesce(replies, 0) AS replies, coalesce(p, 0)::BIGINT AS prompt_tokens,
       coalesce(c, 0)::BIGINT AS completion_tokens,
       CASE WHEN hours > 0 THEN (coalesce(p, 0) + coalesce(c, 0)) / hours END AS tokens_per_hour
FROM h LEFT JOIN s USING (channel)
"""
