"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.session import new_work_dir


def landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One landed table (a Parquet file or a folder of them)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: later steps, and tasks run again after an executor
    was lost, see the very same rows.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_results(df: DataFrame, results: Column, names: list[str]) -> DataFrame:
    """Add the named fields of the struct column ``results`` to ``df``.

    A column of ``df`` that already has one of these names is replaced.
    """
    held = f"_{uuid.uuid4().hex}"
    taken = {name.lower() for name in names}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.withColumn(held, results).select(*kept, *[F.col(held)[n].alias(n) for n in names])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
