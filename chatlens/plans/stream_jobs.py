"""Streaming jobs drained over the landed tables (trigger availableNow).

Each job reads its table as a stream, runs the streaming query until the
landed files are consumed, and returns what the sink holds.  The same
``start_*`` functions run continuously against a live source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.models.lexicon import LexiconBackend
from chatlens.operators import metrics
from chatlens.operators.messages import parse_messages
from chatlens.operators.scoring import classify as classify_messages
from chatlens.plans.chat_reports import emote_filter, flat_dictionary_from_files
from chatlens.operators import dictionary as D
from chatlens.plans.scoring_jobs import build_score_cache
from chatlens.session import new_work_dir, path_exists
from chatlens.sinks import dictionary_store as store
from chatlens.sources.tables import read_table, stream_table
from chatlens.streaming.emote_filter import start_emote_filter, start_filter_with_reload
from chatlens.operators.emote_filter import kept_messages
from chatlens.streaming.enrich import enrich_messages, read_enriched_history, start_enrich_stream
from chatlens.streaming.feed import start_chat_feed
from chatlens.streaming.live_metrics import live_metrics, start_live_metrics
from chatlens.streaming.score_once import seed_scores, start_scoring_once
from chatlens.streaming.search_index import read_index, start_search_index

DRAIN = {"availableNow": True}


def emote_filter_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Raw chat as a stream -> records with no flat-dictionary emote, unchanged."""
    work = work or new_work_dir(spark, "emote-filter")
    query = start_emote_filter(stream_table(spark, tables_dir, "chat_records"),
                               flat_dictionary_from_files(spark, tables_dir),
                               f"{work}/sink", f"{work}/checkpoint", DRAIN)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/sink").select("record_id", "record_time", "value")


def filter_with_dictionary_reload(spark: SparkSession, tables_dir: str,
                                  work: str | None = None) -> DataFrame:
    """Publish the current flat dictionary from the landed files as a version,
    then filter the chat stream, each batch with the newest complete version."""
    work = work or new_work_dir(spark, "filter-reload")
    latest = D.latest_complete_dictionary(read_table(spark, tables_dir, "dictionary_files"))
    store.publish_dictionary(spark, D.flat_names(latest), f"{work}/dictionary")
    query = start_filter_with_reload(spark, stream_table(spark, tables_dir, "chat_records"),
                                     f"{work}/dictionary", f"{work}/sink",
                                     f"{work}/checkpoint", DRAIN)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/sink")


def enrich_chat_stream(spark: SparkSession, tables_dir: str, backend=None,
                       work: str | None = None) -> DataFrame:
    """Raw chat stream -> emote filter -> model scoring -> history and topic.

    The default backend is the deterministic keyword model; pass any backend
    factory (see ``chatlens.models``) to use a real one.
    """
    work = work or new_work_dir(spark, "enrich")
    query = start_enrich_stream(spark, stream_table(spark, tables_dir, "chat_records"),
                                flat_dictionary_from_files(spark, tables_dir),
                                backend or LexiconBackend(), work, f"{work}/history",
                                f"{work}/topic", DRAIN)
    query.awaitTermination()
    return read_enriched_history(spark, f"{work}/history")


def chat_analytics_end_to_end(spark: SparkSession, tables_dir: str,
                              bucket: str = metrics.DEFAULT_BUCKET, backend=None) -> DataFrame:
    """How sentiment moves in emote-free chat: raw records through the emote
    filter and scoring to epoch-aligned buckets of record time.

    The same operators as the enrichment stream, run as one batch plan over
    the landed records: each record is parsed once, emote messages are dropped
    before any model call, each distinct text is scored once.
    """
    kept = kept_messages(read_table(spark, tables_dir, "chat_records"),
                         flat_dictionary_from_files(spark, tables_dir))
    enriched = enrich_messages(kept, backend or LexiconBackend())
    return metrics.sentiment_over_time(enriched, bucket)


def classify(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """message_id, content, reply: raw model replies for the emote-free,
    non-blank messages (each distinct text sent once)."""
    messages = parse_messages(emote_filter(spark, tables_dir)).select("message_id", "content")
    replied = classify_messages(messages, backend or LexiconBackend())
    return replied.where(F.col("reply").isNotNull()).select("message_id", "content", "reply")


def score_each_text_once_stream(spark: SparkSession, tables_dir: str, backend=None,
                                work: str | None = None) -> DataFrame:
    """Score the emote-free chat stream with one model answer per text, starting from the
    answers already landed.

    With ``work``, later runs go on with the stream and the scores saved there.
    """
    work = work or new_work_dir(spark, "score-once")
    store = f"{work}/scores"
    if not path_exists(spark, store):
        seed_scores(build_score_cache(spark, tables_dir, f"{work}/landed"), store)
    query = start_scoring_once(spark, stream_table(spark, tables_dir, "chat_records"),
                               flat_dictionary_from_files(spark, tables_dir), backend or LexiconBackend(),
                               store, f"{work}/sink", f"{work}/checkpoint", DRAIN)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/sink").drop("batch_id")


def search_index_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Deliver the enriched stream to a search index and return what the index then holds."""
    work = work or new_work_dir(spark, "search-index")
    query = start_search_index(spark, stream_table(spark, tables_dir, "enriched_records"), f"{work}/index",
                               f"{work}/checkpoint", DRAIN)
    query.awaitTermination()
    return read_index(spark, f"{work}/index")


def chat_feed_stream(spark: SparkSession, tables_dir: str, tz: str = "UTC",
                     work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "feed")
    query = start_chat_feed(stream_table(spark, tables_dir, "enriched_records"),
                            f"{work}/sink", f"{work}/checkpoint", tz, DRAIN)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/sink")


def live_metrics_stream(spark: SparkSession, tables_dir: str,
                        work: str | None = None) -> DataFrame:
    """The six dashboard metrics kept current from the enriched stream.

    Records that land more than 15 minutes behind the newest one seen are left to
    the batch reports, so that the state stays small.
    """
    work = work or new_work_dir(spark, "live-metrics")
    query = start_live_metrics(spark, stream_table(spark, tables_dir, "enriched_records"),
                               f"{work}/rollup", f"{work}/checkpoint", watermark="15 minutes",
                               trigger=DRAIN)
    query.awaitTermination()
    return live_metrics(spark, f"{work}/rollup")


# Reference SQL (DuckDB dialect) for the enrichment with the default keyword
# model: the first cue of its list among the tokens decides, blanks score 0.

def _keyword_enrichment_sql() -> str:
    from chatlens.models.lexicon import DEFAULT_CUES, NO_CUE
    from chatlens.plans.chat_reports import _BLANK, _TOKENS, EMOTE_FILTER_SQL, PARSED_MESSAGES_SQL
    score = " ".join(f"WHEN list_contains(tok, '{w}') THEN {s}" for w, s, _ in DEFAULT_CUES)
    label = " ".join(f"WHEN list_contains(tok, '{w}') THEN '{e}'" for w, _, e in DEFAULT_CUES)
    return f"""
WITH kept AS ({EMOTE_FILTER_SQL}),
pm AS (SELECT p.*, {_TOKENS.format('p.content')} AS tok
       FROM ({PARSED_MESSAGES_SQL}) p JOIN kept ON p.message_id = kept.record_id)
SELECT message_id, channel, content, chatter_name, is_subscriber, is_mod, is_vip, is_broadcaster,
       timestamp, sent_at,
       CASE WHEN {_BLANK} THEN 0.0 ELSE CASE {score} ELSE {NO_CUE[0]} END END::DOUBLE AS sentiment,
       CASE WHEN {_BLANK} THEN 'neutral' ELSE CASE {label} ELSE '{NO_CUE[1]}' END END AS emotion,
       NULL::VARCHAR AS classify_error
FROM pm
"""


ENRICH_CHAT_STREAM_SQL = _keyword_enrichment_sql()

CHAT_ANALYTICS_END_TO_END_SQL = f"""
SELECT to_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 30000000)) / 1000000) AS bucket_start,
       avg(sentiment) AS avg_sentiment, count(*) AS messages
FROM ({ENRICH_CHAT_STREAM_SQL}) GROUP BY 1
"""


def _feed_sql() -> str:
    from chatlens.sources.enriched import ENRICHED_ROWS_SQL
    return f"""
SELECT message_id, chatter_name, strftime(timestamp, '%H:%M:%S') AS time,
       '/static/images/' || url_encode(emotion) || '.png' AS icon,
       CASE WHEN sentiment < 0 THEN 'rgb(255,' || floor(255.0 * (sentiment + 1) + 0.5)::BIGINT || ',0)'
            WHEN sentiment >= 0 THEN 'rgb(' || floor(255.0 * (1 - sentiment) + 0.5)::BIGINT || ',255,0)' END AS color,
       content
FROM ({ENRICHED_ROWS_SQL})
"""


CHAT_FEED_STREAM_SQL = _feed_sql()
