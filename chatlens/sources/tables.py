"""Locating and reading the landed tables, as batch or as stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.session import allow_repeated_keys, path_is_dir

RAW_TABLES = ("chat_records", "chat_events", "ingest_requests", "channel_lookups",
              "emote_payloads", "dictionary_files", "model_replies", "enriched_records")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry JSON text: parsing them is the main CPU cost.
TEXT_TABLES = ("chat_records", "enriched_records", "model_replies", "ingest_requests")


# Session setting: how many tasks the rows of a text table are dealt out to.
SCAN_TASKS = "spark.chatlens.scanTasks"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan, batch or stream, out to ``SCAN_TASKS`` tasks.

    A file with a single row group is parsed by one task however many cores there
    are; set the number for such inputs.  Without it no row is moved.
    """
    tasks = df.sparkSession.conf.get(SCAN_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one landed table (Parquet file or folder of files)."""
    allow_repeated_keys(spark)
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if name in TEXT_TABLES else df


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The file source wants a directory or a glob; a single landed file is turned
    into a glob that matches only itself.
    """
    if path_is_dir(spark, path) or any(ch in path for ch in "*?[{"):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of newly arriving files."""
    allow_repeated_keys(spark)
    path = table_path(root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(spark, path))
    return spread(stream) if name in TEXT_TABLES else stream
