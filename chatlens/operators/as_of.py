"""Join rows with the state that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.time import interval_micros


def as_of_join(rows: DataFrame, states: DataFrame, keys: list[str], time: str, width: str = "1 day") -> DataFrame:
    """Add to each row the columns of the state of its keys that holds at ``time``.

    ``states`` has the keys, ``since`` and ``until`` (NULL: still valid; not included
    itself); states of one key do not overlap.  Rows without a state go.  Time is cut
    into slices of ``width``, and a row meets only the states of its own slice: those
    that changed in it and the one before.  A key with very many rows is therefore
    spread over its slices.  States grow with their slices and are never broadcast.
    """
    micros = interval_micros(width)

    def slice_of(at):
        return F.floor(F.unix_micros(at) / F.lit(micros))

    ends = rows.agg(F.min(time).alias("low"), F.max(time).alias("high"))
    low, high = ends.select("low").scalar(), ends.select("high").scalar()
    held = states.withColumns({"_from": slice_of(F.greatest(F.col("since"), low)),
                               "_to": slice_of(F.least(F.col("until"), high))})
    held = held.where(F.col("_from") <= F.col("_to")) \
        .withColumn("_slice", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")
    within = (F.col(time) >= F.col("since")) & (F.col("until").isNull() | (F.col(time) < F.col("until")))
    return rows.withColumn("_slice", slice_of(F.col(time))).join(held.hint("shuffle_hash"), [*keys, "_slice"]).where(within) \
        .drop("_slice", "since", "until")
