"""Each record of a topic stream once, with little state however long the stream runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chatlens.session import shipped_by_value
from chatlens.sources.records import distinct_records

BLOCK = 1 << 16  # offsets that share one bitmap


def _plain(name: str, kind: T.DataType) -> Column:
    """A column in a form that pandas keeps as it is, NULL included."""
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(name).cast("string")
    return F.col(name) if isinstance(kind, T.BinaryType) else F.col(name).cast("string")


def _typed(name: str, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampType):
        return F.timestamp_micros(F.col(name).cast("long"))
    return F.col(name).cast(kind)


def once_by_offset(records: DataFrame, partition: str = "kafka_partition", offset: str = "kafka_offset",
                   block: int = BLOCK) -> DataFrame:
    """The first copy of every record of a stream, told apart by its place in the topic.

    What was seen is one bit for each offset, kept by topic partition and block of
    offsets; of a block that is complete only the fact remains.  No record is ever too
    late, and the state does not grow by a row for each one.  Rows without a place cannot
    be told apart and all stay.  Columns are numbers, text, booleans, binary or times.
    """
    fields = [(f"_{i}", f.name, f.dataType) for i, f in enumerate(records.schema)]
    kept = [held for held, *_ in fields]
    plain = records.select(
        F.col(partition).cast("long").alias("part"), F.floor(F.col(offset) / block).cast("long").alias("block"),
        F.pmod(F.col(offset), F.lit(block)).cast("long").alias("place"),
        *[_plain(name, kind).alias(held) for held, name, kind in fields])

    def first_copies(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = state.get[0] if state.exists else None
        if pd.isna(key[0]) or pd.isna(key[1]):
            yield from (batch[kept] for batch in batches)
            return
        seen = np.ones(block, dtype=bool) if held == b"" else np.zeros(block, dtype=bool) if held is None \
            else np.unpackbits(np.frombuffer(held, np.uint8), count=block).astype(bool)
        for batch in batches:
            place = batch["place"].to_numpy().astype(np.int64)
            new = ~seen[place] & ~batch["place"].duplicated().to_numpy()
            seen[place] = True
            yield batch.loc[new, kept]
        state.update((b"" if seen.all() else np.packbits(seen).tobytes(),))

    types = ", ".join(f"{held} {'binary' if isinstance(kind, T.BinaryType) else 'string'}" for held, _, kind in fields)
    with shipped_by_value():
        first = plain.groupBy("part", "block").applyInPandasWithState(
            first_copies, types, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return first.select(*[_typed(held, kind).alias(name) for held, name, kind in fields])


def stream_records(records: DataFrame, *columns: str, partition: str = "kafka_partition",
                   offset: str = "kafka_offset") -> DataFrame:
    """``columns`` of each record of a stream once: told apart by place in the topic where
    the stream has it, else by the first column, whose values are then kept as state."""
    if {partition, offset} <= set(records.columns):
        return once_by_offset(records.select(*columns, partition, offset), partition, offset).select(*columns)
    return distinct_records(records.select(*columns), columns[0])
