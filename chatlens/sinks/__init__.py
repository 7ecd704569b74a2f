"""Writers: versioned dictionary store, history table, topic folders, rollups.

Every writer is write-once per output folder: a folder that already holds a
complete write (Spark's ``_SUCCESS`` marker) is left as it is, so re-running a
job or replaying a micro-batch is a no-op instead of a second copy, and no
writer ever deletes or replaces files it did not create in the same run.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from chatlens.session import list_dir, move_files, path_exists, read_marker, write_marker


def write_once(df: DataFrame, folder: str, fmt: str = "parquet", partition_by=(),
               options: dict | None = None) -> bool:
    """Write ``df`` to ``folder`` unless a complete write is already there.

    Returns True when it wrote.  Each attempt has a folder of its own, which readers
    skip, and takes its final name when it is complete.  A write that failed part-way
    therefore never stands in the way of the next one.  The marker ``_SUCCESS`` comes
    last of all.  Where storage moves a folder file by file and that is interrupted, the
    next call moves the rest of the same attempt, so no row is lost or written twice.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return False
    parent, _, name = folder.rstrip("/").rpartition("/")
    ready = f"{parent}/_attempts/{name}.ready"  # names the attempt that is being moved
    attempt = read_marker(spark, ready)
    if attempt is None:
        writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        attempt = f"{parent}/_attempts/{uuid.uuid4().hex}/{name}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").save(attempt)
        write_marker(spark, ready, attempt)
    if path_exists(spark, attempt):
        move_files(spark, attempt, folder)
    write_marker(spark, f"{folder}/_SUCCESS")
    return True


def _versions(spark: SparkSession, target: str) -> list[int]:
    return [int(m[1]) for name in list_dir(spark, target) if (m := re.fullmatch(r"version=(\d+)", name))]


def newest_version(spark: SparkSession, target: str) -> str:
    """Folder of the newest complete version of the table at ``target``."""
    for version in sorted(_versions(spark, target), reverse=True):
        if path_exists(spark, f"{target}/version={version}/_SUCCESS"):
            return f"{target}/version={version}"
    raise FileNotFoundError(f"no complete version under {target}")


def write_version(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``target`` and read it back.

    A later run over more input thus returns new rows, while readers of an earlier
    version keep theirs.
    """
    spark = df.sparkSession
    folder = f"{target}/version={max(_versions(spark, target), default=0) + 1}"
    write_once(df, folder)
    return spark.read.schema(df.schema).parquet(folder)
