"""From landed documents to packed training sequences.

Each stage takes the documents that the one before it kept and passes them on as
written tables: low-quality documents go, of near duplicates one stays, personal
data is replaced, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import jobs, pseudonyms, shingle_join
from chatlens.llm.frames import landed, materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = jobs.score_quality(docs, landed(spark, sf_dir, "documents"),
                                landed(spark, sf_dir, "labels"))
    return scored.where(F.col("score") >= jobs.GOOD_ENOUGH).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat both id and text, one stays.  Rows without an id all stay.
    """
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 and doc_id is not null")
    if repeated.isEmpty():
        groups = shingle_join.near_duplicates(docs.select("doc_id", "text"), "doc_id")
        copies = groups.where("component_id <> doc_id").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # Where an id has several texts, one may be a copy and another not: rows get keys of their own.
    row = F.monotonically_increasing_id().alias("row_key")
    rows = materialize(docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).select(row, "*"), "corpus-rows")
    groups = shingle_join.near_duplicates(rows.select("row_key", "text"), "row_key").select("row_key", "component_id")
    first = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id") \
        .agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    return rows.join(first, "row_key", "left_semi").select(docs.columns) \
        .unionByName(docs.where("doc_id is null"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    hidden = pseudonyms.pseudonymize(docs, jobs.PSEUDONYM_KEY).withColumn("n_chars", F.length("text").cast("long"))
    return hidden.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return jobs.pack_table(docs.select("doc_id", "text"))


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each),
          ("personal_data", hide_personal_data), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = landed(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
