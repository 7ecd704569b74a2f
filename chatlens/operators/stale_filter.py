"""Decisions of the emote filter that dictionary updates have made stale.

A message was filtered with the dictionary version of its channel that was valid when
it arrived.  Later versions may add or remove names, so that the filter would decide
differently today.  Only messages that arrived under another version than today's are
looked at, and only their tokens that some version holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators.as_of import as_of_join
from chatlens.operators.dictionary import parse_array, string_elements
from chatlens.operators.emote_filter import prepare

FIRST_TIME = "timestamp_micros(-62135596800000000)"  # the year 1: before any message


def versions_over_time(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dictionary of each channel through time, and when it held each name.

    First: channel, step, version, since, until, last_step, version_now.  The highest
    version written so far is valid, of equal ones the larger file_id; step 0 is the
    time before any file.  Second: channel, emote, spans (arrays of the first and last
    step that a name was held without a break).  Files that are no JSON array are
    skipped.
    """
    readable = files.select("channel", "written_at", "version", "file_id", parse_array(F.col("body")).alias("doc")) \
        .where(F.col("doc").isNotNull())
    in_time = Window.partitionBy("channel").orderBy("written_at")  # one row for each time files were published
    best = F.max("best").over(in_time)
    steps = readable.groupBy("channel", "written_at").agg(F.max(F.struct("version", "file_id")).alias("best")) \
        .select("channel", "written_at", best.alias("best")) \
        .withColumn("before", F.lag("best").over(in_time)) \
        .where(F.col("before").isNull() | (F.col("best") != F.col("before"))) \
        .select("channel", F.col("written_at").alias("since"), F.lead("written_at").over(in_time).alias("until"),
                F.row_number().over(in_time).alias("step"), "best.version", "best.file_id")
    first = steps.where("step = 1").select(
        "channel", F.expr(FIRST_TIME).alias("since"), F.col("since").alias("until"), F.lit(0).alias("step"),
        F.lit(None).cast("long").alias("version"))
    last = steps.where("until is null").select("channel", F.col("step").alias("last_step"),
                                               F.col("version").alias("version_now"))
    timeline = steps.drop("file_id").unionByName(first).join(last, "channel")

    names = steps.select("channel", "step", "file_id").join(readable.select("channel", "file_id", "doc"),
                                                            ["channel", "file_id"]) \
        .select("channel", "step", F.explode(string_elements(F.col("doc"))).alias("emote")).distinct()
    unbroken = F.col("step") - F.row_number().over(Window.partitionBy("channel", "emote").orderBy("step"))
    spans = names.withColumn("run", unbroken).groupBy("channel", "emote", "run") \
        .agg(F.struct(F.min("step").alias("first"), F.max("step").alias("last")).alias("span")) \
        .groupBy("channel", "emote").agg(F.collect_list("span").alias("spans"))
    return timeline, spans


def stale_decisions(records: DataFrame, files: DataFrame) -> DataFrame:
    """record_id, channel, version_then, version_now, change for every message that the
    filter would decide differently now: ``drop`` it, or ``restore`` it.

    Copies of a record give one row.  Messages without a channel, or of one without a
    readable dictionary, never change.
    """
    # Names are many times the size of their compressed files, so they are not broadcast.
    timeline, spans = versions_over_time(files)
    rows = prepare(records, "exact").select("record_id", "record_time", F.col("_channel").alias("channel"), "_tokens")
    placed = as_of_join(rows, timeline, ["channel"], "record_time").where("step <> last_step")
    used = placed.withColumn("emote", F.explode(F.array_distinct("_tokens"))).drop("_tokens") \
        .join(spans.hint("shuffle_hash"), ["channel", "emote"])

    def held_at(step: str):
        return F.bool_or(F.exists("spans", lambda s: F.col(step).between(s.first, s.last)))

    decided = used.groupBy("record_id", "channel", F.col("version").alias("version_then"), "version_now") \
        .agg(held_at("step").alias("then"), held_at("last_step").alias("now"))
    return decided.where(F.col("then") != F.col("now")).select(
        "record_id", "channel", "version_then", "version_now",
        F.when(F.col("now"), "drop").otherwise("restore").alias("change"))
