"""Scoring a chat stream with one model answer per text over the stream's whole life.

Scores are a table that grows by one folder for each micro-batch.  Texts are looked up
there first, and only those that no earlier batch, run or landed reply has answered go to
the model.  The answers are saved before any row is written, so a batch that is repeated
after a failure finds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.functions.text import is_blank
from chatlens.operators.emote_filter import Dictionary, kept_messages
from chatlens.operators.scoring import classify_texts, join_by_text, score_replies
from chatlens.session import path_exists
from chatlens.sinks import write_once
from chatlens.sources.seen_offsets import stream_records
from chatlens.streaming import apply_trigger

SCORES = "content string, sentiment double, emotion string, batch_id long"
LANDED = -1  # the batch of scores that were known before the stream began


def seed_scores(scores: DataFrame, store: str) -> bool:
    """Put scores that are known already (content, sentiment, emotion; each text once) into
    a new store.  A store that has some is left as it is."""
    return write_once(scores.select("content", "sentiment", "emotion"), f"{store}/batch_id={LANDED}")


def score_batch(spark: SparkSession, messages: DataFrame, backend, store: str, batch_id: int) -> DataFrame:
    """message_id, content, sentiment, emotion, scored_by (blank, cache or model) of a batch.

    Adds the usable answers to new texts to the store.  A text without one has NULL
    scores and is asked for again when it recurs.
    """
    texts = messages.where(~is_blank(F.col("content"))).select("content").distinct()
    stored = spark.read.schema(SCORES).parquet(store).where(F.col("batch_id") < batch_id)
    # The batch is the small side, so the store is read but not shuffled.
    known = stored.join(texts, "content").persist()
    try:
        answers = f"{store}/batch_id={batch_id}"
        if not path_exists(spark, f"{answers}/_SUCCESS"):
            replies = classify_texts(texts.join(known, "content", "left_anti"), backend)
            write_once(score_replies(replies).where("sentiment is not null").select("content", "sentiment", "emotion"),
                       answers)
    finally:
        known.unpersist()
    new = spark.read.schema("content string, sentiment double, emotion string").parquet(answers)
    scores = known.unionByName(new.withColumn("batch_id", F.lit(batch_id).cast("long"))).select(
        "content", F.struct("sentiment", "emotion", "batch_id").alias("found"))
    blank, found = is_blank(F.col("content")), F.col("found")
    return join_by_text(messages.select("message_id", "content"), scores, "content").select(
        "message_id", "content", F.when(blank, 0.0).otherwise(found.sentiment).alias("sentiment"),
        F.when(blank, "neutral").otherwise(found.emotion).alias("emotion"),
        F.when(blank, "blank").when(found.batch_id == LANDED, "cache").otherwise("model").alias("scored_by"))


def start_scoring_once(spark: SparkSession, records: DataFrame, dictionary: Dictionary, backend, store: str,
                       sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Raw chat stream -> emote filter -> scores, each text answered once.

    ``store`` may be seeded with ``seed_scores``; one stream at a time may use it.  Each
    micro-batch has a folder of its own in ``sink``, written once, so a restart neither
    loses nor repeats rows.
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, f"{sink}/batch_id={batch_id}/_SUCCESS"):
            return
        kept = kept_messages(batch, dictionary, columns=("message_id", "content")).persist()
        try:
            write_once(score_batch(spark, kept, backend, store, batch_id), f"{sink}/batch_id={batch_id}")
        finally:
            kept.unpersist()

    writer = stream_records(records, "record_id", "record_time", "value").writeStream \
        .foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()
