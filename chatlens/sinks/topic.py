"""Topic sinks: JSON values appended to a message topic.

``fmt="kafka"`` writes to a broker (at-least-once; the connector must be on
the classpath).  The file form keeps one write-once folder per micro-batch,
so a restart never leaves two copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatlens.sinks import write_once


def write_topic(values: DataFrame, target: str, batch_id: int | None = None,
                fmt: str = "parquet", options: dict | None = None) -> None:
    """Write rows holding a ``value`` column (and an id column) to a topic."""
    if fmt == "kafka":
        (values.selectExpr("CAST(value AS STRING) AS value")
               .write.format("kafka").options(**(options or {})).option("topic", target).save())
        return
    folder = target if batch_id is None else f"{target}/batch_id={batch_id}"
    write_once(values, folder, fmt=fmt, options=options)


def read_topic(spark, target: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(target)
