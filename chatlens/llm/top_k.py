"""Exact top-k inner-product search by histogram selection.

Every candidate is scored against every query, but scores never leave their
task.  Tasks report histograms of the highest scores; summed over all tasks they
show in which bin a query's k-th best score lies, and the next round looks only
into that bin, until it is one score wide.  Then the candidates at or above it
are fetched, ties going to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import materialize

BINS = 1024
QUERY_GROUP = 8192  # queries broadcast at a time
SCORES_AT_ONCE = 1 << 21
SINGLE, DOUBLE = 1 << 24, 1 << 53  # whole numbers up to these are exact in single and double precision
FARTHEST = 1 << 61  # larger scores count as this


def whole_vectors(df: DataFrame, scale: int, vector: str) -> DataFrame:
    """Turn each component x into floor(scale * x); drop vectors with a null,
    non-finite or missing component.  Scores of whole numbers are exact."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(F.col(vector).isNotNull()).where(finite) \
        .withColumn(vector, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column; shorter ones are filled with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


class _Queries:
    """A group of queries with the range in which each k-th score is known to lie."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.ids, self.vectors, self.low, self.high = ids, vectors, low, high

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Blocks of scores: (queries, candidate ids, scores); a query's own row is lowest."""
        ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), self.vectors.shape[1])
        reach = np.abs(vectors).sum(axis=1, dtype=float).max(initial=0) * np.abs(self.vectors).max(initial=0)
        exact = np.float32 if reach < SINGLE else np.float64 if reach < DOUBLE / 2 else np.int64
        lowest = np.iinfo(np.int64).min if exact == np.int64 else -np.inf
        vectors = np.ascontiguousarray(vectors.T, dtype=exact)
        step = max(1, SCORES_AT_ONCE // max(len(ids), 1))
        for start in range(0, len(self.ids), step):
            part = slice(start, start + step)
            scores = self.vectors[part].astype(exact) @ vectors
            if exact == np.int64:  # what does not fit is cut off, not wrapped around
                near = self.vectors[part].astype(float) @ vectors.astype(float)
                scores = np.where(np.abs(near) < FARTHEST, scores, np.sign(near).astype(np.int64) * FARTHEST)
            if len(ids):
                order = np.argsort(self.ids[part])
                own = np.searchsorted(self.ids[part][order], ids)
                own[own == len(order)] = 0
                same = np.flatnonzero(self.ids[part][order][own] == ids)
                scores[order[own[same]], same] = lowest
            yield part, ids, scores


def _histograms(queries: _Queries, k: int):
    """Counts of scores by bin, highest first, as far down as a task's own k-th."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.maximum(1, -(-(queries.high - queries.low + 1) // BINS))
        counts = np.zeros((len(queries.ids), BINS + 1), dtype=np.int64)
        for batch in batches:
            for part, _, scores in queries.scores(batch):
                rows, columns = np.nonzero(scores >= queries.low[part, None])
                found = scores[rows, columns].astype(np.int64)
                bins = np.minimum((found - queries.low[part][rows]) // width[part][rows], BINS)
                size = scores.shape[0] * (BINS + 1)
                counts[part] += np.bincount(rows * (BINS + 1) + bins, minlength=size) \
                    .reshape(-1, BINS + 1)
        # Scores below a task's own k-th cannot be the k-th of all.
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        rows, bins = np.nonzero((counts > 0) & (above < k))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(bins), pa.array(counts[rows, bins])], ["query", "bin", "rows"])
    return run


def _best(queries: _Queries, k: int):
    """Candidates at or above the k-th score; of ties, only the k smallest ids of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, scores in queries.scores(batch):
                rows, columns = np.nonzero(scores >= queries.low[part, None])
                found = scores[rows, columns].astype(np.int64)
                order = np.lexsort((ids[columns], -found, rows))
                rows, found, columns = rows[order], found[order], columns[order]
                place = np.arange(len(rows)) - np.searchsorted(rows, rows)
                keep = place < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries.ids[part][rows[keep]]), pa.array(ids[columns[keep]]),
                     pa.array(found[keep])], ["query_id", "candidate_id", "score"])
    return run


def search(queries: DataFrame, candidates: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables hold a unique long ``key`` and an array of whole numbers, as
    ``whole_vectors`` makes them; a missing component counts as 0.  A candidate
    with the query's own key is left out.  Ties go to the smaller key; with fewer
    than ``k`` candidates all are returned.  Scores are exact up to 2^61, and larger ones count as
    that.  Returns ``query_id, rank, candidate_id,
    score``.
    """
    spark = queries.sparkSession
    candidates = materialize(candidates.select(F.col(key).cast("long").alias("id"),
                                               F.col(vector).alias("v")), "search-candidates")
    queries = materialize(queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")),
                          "search-queries")
    bounds = candidates.agg(F.max(F.size("v")), F.max(F.expr(
        "aggregate(v, 0D, (s, x) -> s + abs(x))"))).first()
    total = queries.count()
    groups = max(1, -(-total // QUERY_GROUP))
    found = None
    for group in range(groups):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        if not rows.num_rows or bounds[0] is None:
            continue
        rows = rows.sort_by("id").combine_chunks()
        vectors = rows.column("v").chunk(0)
        width = max(bounds[0], int(np.diff(vectors.offsets.to_numpy()).max()))
        matrix = _matrix(vectors, width).astype(np.int64)
        reach = np.abs(matrix).max(axis=1, initial=0) * bounds[1] * (1 + 1e-9)  # rounded up
        reach = np.minimum(np.ceil(reach), FARTHEST).astype(np.int64)
        at = _Queries(rows.column("id").to_numpy(), matrix, -reach, reach)
        while (at.low < at.high).any():
            _narrow(at, candidates.mapInArrow(_histograms(at, k), "query long, bin long, rows long"), k)
        part = candidates.mapInArrow(_best(at, k), "query_id long, candidate_id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, candidate_id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"),
                                                        "candidate_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")) \
        .select("query_id", F.posexplode("best").alias("rank", "b")) \
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("b.candidate_id").alias("candidate_id"),
                (-F.col("b.down")).alias("score"))


def _narrow(at: _Queries, histograms: DataFrame, k: int) -> None:
    """Move each query's range to the bin that holds its k-th score."""
    bins = histograms.groupBy("query", "bin").agg(F.sum("rows").alias("rows")) \
        .groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("bin")).alias("down"), "rows")))
                              .alias("bins"))
    # The highest bin at which the rows seen so far reach k, for each query.
    reached = F.expr(f"""aggregate(bins, named_struct('seen', 0L, 'bin', -1L),
        (s, b) -> if(s.seen >= {k}, s, named_struct('seen', s.seen + b.rows, 'bin', -b.down)))""")
    width = np.maximum(1, -(-(at.high - at.low + 1) // BINS))
    chosen = bins.select("query", reached.alias("r")).select("query", "r.*").toArrow()
    query, seen, bin_ = (chosen.column(i).to_numpy() for i in range(3))
    low, high = at.low.copy(), at.low.copy()  # fewer than k candidates: all of them
    enough = seen >= k
    query, bin_ = query[enough], bin_[enough]
    low[query] = at.low[query] + bin_ * width[query]
    high[query] = np.minimum(low[query] + width[query] - 1, at.high[query])
    at.low, at.high = low, high
