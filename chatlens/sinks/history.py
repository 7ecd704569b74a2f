"""The date-partitioned history table of enriched messages.

A load adds the records that the table lacks as one more batch; a stream writes each micro-batch into its
own ``batch_id=N`` folder, partitioned by ``date`` below it.  Reading the
table folder discovers both partition columns, so filters on ``date`` still
prune.  Writes are write-once (see ``chatlens.sinks.write_once``): a replayed
batch or a rerun adds nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from chatlens.session import list_dir
from chatlens.sinks import write_once


def write_history(rows: DataFrame, target: str, batch_id: int | None = None) -> bool:
    """Write history rows (with a ``date`` column) into ``target``."""
    folder = target if batch_id is None else f"{target}/batch_id={batch_id}"
    return write_once(rows, folder, partition_by=("date",))


def read_history(spark, target: str, schema=None) -> DataFrame:
    """The whole table; with ``schema``, one that has no rows yet can be read too."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(target)


def next_batch(spark, target: str) -> int:
    """The number after those of all batches in the table."""
    found = [int(m[1]) for name in list_dir(spark, target) if (m := re.fullmatch(r"batch_id=(\d+)", name))]
    return max(found, default=-1) + 1
