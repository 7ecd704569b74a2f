"""Pack token sequences of documents into training sequences of one length.

Documents of at least the sequence length give full sequences of their own.
What remains of each is packed whole: a cutting-stock linear program over the
histogram of lengths says which lengths share a sequence, and documents take
these places by their rank among those of about the same length.  Documents left
over by rounding, a number that depends on the histogram and not on the data,
are laid end to end and cut where a sequence is full; the last rest is cut into
powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.cutting_stock import solve
from chatlens.llm.frames import materialize

WIDTH_STEP = 8  # lengths are rounded up to multiples of this for the histogram
RANK_SALTS = 256  # parts that documents of one width are ranked in


def _places(patterns: np.ndarray, uses: np.ndarray) -> tuple[dict[int, tuple], int]:
    """For each width's index: where runs of ranks begin, and their patterns' places.

    A run of ``uses * pieces`` ranks fills the ``pieces`` places that a pattern
    has for this width, in each of its sequences.
    """
    first = np.concatenate([[0], np.cumsum(uses)])
    before = np.cumsum(patterns, axis=1) - patterns
    places = {}
    for k in range(patterns.shape[1]):
        used = np.flatnonzero((patterns[:, k] > 0) & (uses > 0))
        pieces = patterns[used, k]
        ends = np.cumsum(pieces * uses[used])
        places[k] = (ends, pieces, first[used], before[used, k])
    return places, int(first[-1])


def pack(tokens: DataFrame, length: int = 4096) -> DataFrame:
    """Where each piece of each document goes.

    ``tokens`` has ``row`` (a unique long that stays the same when read again)
    and ``n_tokens``; rows without tokens have no piece.  Returns ``row, start,
    length, sequence_id, offset``: the piece's place in its document and in its
    sequence.  Pieces of a sequence leave no gap.
    """
    step = max(1, min(WIDTH_STEP, length // 64))
    capacity = length // step
    rest = F.col("n_tokens") % length
    # Full sequences are numbered, and widths ranked, in parts that together
    # cover a width, so that no width has to pass through one task.
    rows = tokens.where("n_tokens > 0").select(
        "row", rest.alias("rest"), F.floor(F.col("n_tokens") / length).alias("full"),
        F.ceil(rest / step).alias("width"),
        F.pmod(F.xxhash64("row"), F.lit(RANK_SALTS)).alias("part"))
    sizes = rows.groupBy("width", "part").agg(F.count("*").alias("rows"),
                                              F.sum("full").alias("fulls"))
    so_far = Window.partitionBy("width").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = materialize(sizes.withColumns({
        "rows_before": F.coalesce(F.sum("rows").over(so_far), F.lit(0)),
        "fulls_before": F.coalesce(F.sum("fulls").over(so_far), F.lit(0))}), "pack-sizes")
    widths = sizes.groupBy("width").agg(F.sum("rows").alias("rows"), F.sum("fulls").alias("fulls")) \
        .orderBy("width").collect()  # one row for each width at most
    wanted = [w for w in widths if w.width > 0]
    patterns, uses = solve(np.array([w.width for w in wanted], dtype=np.int64),
                           np.array([w.rows for w in wanted], dtype=float), capacity)
    patterns, uses = patterns.astype(np.int64), np.floor(uses + 1e-6).astype(np.int64)
    places, packed = _places(patterns, uses)
    index = {w.width: k for k, w in enumerate(wanted)}
    full_first = dict(zip((w.width for w in widths),
                          np.cumsum([0, *(w.fulls for w in widths)]).tolist(), strict=False))

    @F.arrow_udf("sequence long, place long")
    def placed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for width, rank in batches:
            width, rank = width.to_numpy(), rank.to_numpy()
            sequence, place = np.full(len(rank), -1), np.full(len(rank), -1)
            for w in np.unique(width):
                if w not in index:
                    continue
                ends, pieces, first, before = places[index[w]]
                of = np.flatnonzero((width == w) & (rank < (ends[-1] if len(ends) else 0)))
                run = np.searchsorted(ends, rank[of], side="right")
                local = rank[of] - np.concatenate([[0], ends])[run]
                sequence[of] = first[run] + local // pieces[run]
                place[of] = before[run] + local % pieces[run]
            yield pa.StructArray.from_arrays([pa.array(sequence), pa.array(place)],
                                             ["sequence", "place"])

    within = Window.partitionBy("width", "part").orderBy("row")
    first_full = F.element_at(F.create_map(*[F.lit(x) for pair in (full_first or {0: 0}).items()
                                             for x in pair]), F.col("width"))
    ranked = (rows.withColumns({
        "rank": F.row_number().over(within) - 1,
        "fulls_so_far": F.sum("full").over(within.rowsBetween(Window.unboundedPreceding, 0))})
        .join(sizes.select("width", "part", "rows_before", "fulls_before"), ["width", "part"])
        .select("row", "rest", "full", placed("width", F.col("rank") + F.col("rows_before")).alias("at"),
                (first_full + F.col("fulls_before") + F.col("fulls_so_far") - F.col("full"))
                .alias("first_full")))
    ranked = materialize(ranked.select("row", "rest", "full", "first_full", "at.*"), "pack-ranks")
    start = F.col("full") * length

    shared = Window.partitionBy("sequence").orderBy("place") \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = ranked.where("sequence >= 0").select(
        "row", start.alias("start"), F.col("rest").alias("length"),
        F.col("sequence").alias("sequence_id"),
        F.coalesce(F.sum("rest").over(shared), F.lit(0)).alias("offset"))

    left = ranked.where("sequence < 0 and rest > 0")
    total = left.agg(F.sum("rest")).first()[0] or 0
    cuts = [*range(0, total - total % length + 1, length)]
    for bit in reversed(range(length.bit_length())):
        if (total % length) >> bit & 1:
            cuts.append(cuts[-1] + (1 << bit))
    cut_at = F.array(*[F.lit(c).cast("long") for c in cuts[len(cuts) - 1 - bin(total % length).count("1"):]])
    last_full = total - total % length
    # Bounded by the histogram: at most one sequence for each width.
    end = F.sum("rest").over(Window.orderBy("row"))
    inner = F.concat(
        F.when(F.col("b") > 0, F.transform(
            F.sequence(F.floor(F.col("a") / length), F.floor((F.col("b") - 1) / length)),
            lambda k: k * length)),
        F.filter(cut_at, lambda c: (c > last_full) & (c < F.col("b"))))
    laid = left.select("row", start.alias("start"), end.alias("b"), (end - F.col("rest")).alias("a"))
    laid = laid.withColumn("from", F.explode(F.array_distinct(F.transform(
        inner, lambda c: F.greatest(c, F.col("a"))))))
    next_cut = F.array_min(F.concat(
        F.array(F.col("b"), (F.floor(F.col("from") / length) + 1) * length),
        F.filter(cut_at, lambda c: c > F.col("from"))))
    sequence_start = F.greatest(F.floor(F.col("from") / length) * length,
                                F.array_max(F.concat(F.array(F.lit(0).cast("long")),
                                                     F.filter(cut_at, lambda c: c <= F.col("from")))))
    tail = F.size(F.filter(cut_at, lambda c: (c > last_full) & (c <= F.col("from"))))
    rests = laid.select(
        "row", (F.col("start") + F.col("from") - F.col("a")).alias("start"),
        (next_cut - F.col("from")).alias("length"),
        (F.floor(F.col("from") / length) + tail + packed).alias("sequence_id"),
        (F.col("from") - sequence_start).alias("offset"))

    after = packed + len(cuts)
    fulls = ranked.where("full > 0").withColumn("k", F.explode(F.sequence(F.lit(0), F.col("full") - 1))) \
        .select("row", (F.col("k") * length).alias("start"), F.lit(length).alias("length"),
                (F.col("first_full") + F.col("k") + after).alias("sequence_id"),
                F.lit(0).alias("offset"))
    columns = ["row"] + [F.col(c).cast("long") for c in ("start", "length", "sequence_id", "offset")]
    return whole.select(columns).unionByName(rests.select(columns)).unionByName(fulls.select(columns))


def packed_pieces(tokens: DataFrame, length: int = 4096) -> DataFrame:
    """Each piece of ``tokens`` with its ids and its place in a training sequence.

    ``tokens`` has ``token_ids`` (binary, 4 bytes an id), ``n_tokens`` and any
    other columns, which stay.  Adds ``start``, ``length``, ``piece_ids``,
    ``sequence_id`` and ``offset``.
    """
    added = ("row", "start", "length", "sequence_id", "offset", "piece_ids")
    kept = [c for c in tokens.columns if c.lower() not in added]
    stored = materialize(tokens.select(F.monotonically_increasing_id().alias("row"), *kept), "pack-tokens")
    pieces = stored.join(pack(stored.select("row", "n_tokens"), length), "row")
    ids = F.substring("token_ids", F.col("start") * 4 + 1, F.col("length") * 4)
    return pieces.withColumn("piece_ids", ids).drop("token_ids", "row")
