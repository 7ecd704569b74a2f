"""Ranked lexical search by scanning the documents, without an index of them.

The terms of all items form one Aho-Corasick automaton.  Each text runs through it
once and gives the number of times that every term occurs; each term points to the
items that it belongs to, and so the scores of a document add up for all items at a
time.  Two scans are made: one for the statistics of the corpus and one for scores.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with
only A-Z lower-cased.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import materialize

# Bytes of UTF-8 text as parts of terms: capitals become small, separators spaces.
FOLDED = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
               for b in range(256))
# Items searched in one scan, and characters of them, so that what is broadcast stays small.
ITEMS_AT_ONCE, CHARACTERS_AT_ONCE = 20_000, 8_000_000
SCORES_AT_ONCE = 1 << 21


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(FOLDED).split()


class TermScan:
    """Counts the terms of a set of items in texts."""

    def __init__(self, terms: list[bytes]):
        self.automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            # A space on both sides guards the borders of a term.
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        if terms:
            self.automaton.make_automaton()
        self.size = len(terms)

    def count(self, text: str | None) -> tuple[int, Counter]:
        """Number of all terms of a text, and how often each searched one occurs."""
        folded = b" %b " % (text or "").encode("utf-8").translate(FOLDED)
        found = self.automaton.iter(folded.decode("latin-1")) if self.size else ()
        return len(folded.split()), Counter([i for _, i in found])


def corpus_statistics(documents: DataFrame, terms: list[bytes], text: str) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each of ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, seen = TermScan(terms), np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                length, found = scan.count(value.as_py())
                seen[list(found)] += 1
                seen[-2:] += (length > 0, length)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["at", "seen"])

    totals = documents.select(text).mapInArrow(run, "at long, seen long").groupBy("at").agg(F.sum("seen"))
    counts = np.zeros(len(terms) + 2, dtype=np.int64)
    for at, seen in totals.collect():  # one row for each term of the items
        counts[at] = seen
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _best(documents: DataFrame, items: list[tuple[int, set[bytes]]], k: int, key: str, text: str) -> DataFrame:
    """The ``k`` best documents of each task for each item: item (its place), key, score."""
    terms = sorted(set().union(*(own for _, own in items)))
    place = {term: i for i, term in enumerate(terms)}
    having, total, holding = corpus_statistics(documents, terms, text)
    weights = np.array([math.floor(1000 * math.log((2 * having + 2) / (2 * df + 1))) for df in holding.tolist()],
                       dtype=np.int64)
    of_term: list[list[int]] = [[] for _ in terms]
    for item, (_, own) in enumerate(items):
        for term in own:
            of_term[place[term]].append(item)
    of_term = [np.array(own, dtype=np.int64) for own in of_term]
    sizes = np.array([len(own) for own in of_term], dtype=np.int64)
    names = np.array([i for i, _ in items], dtype=np.int64)

    def scores(scan: TermScan, value: str | None) -> np.ndarray:
        length, found = scan.count(value)
        if not found:
            return np.zeros(len(items), dtype=np.int64)
        at = np.fromiter(found, np.int64, len(found))
        tf = np.fromiter(found.values(), np.int64, len(found))
        m = 50 + 50 * length * having // total
        parts = weights[at] * (1_000_000_000 * tf // (1000 * tf + 20 * m))
        # Whole numbers far below 2^53, so sums in doubles are exact.
        return np.bincount(np.concatenate([of_term[i] for i in at]), np.repeat(parts, sizes[at]),
                           len(items)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, step = TermScan(terms), max(1, SCORES_AT_ONCE // len(items))
        best = [np.zeros(0, dtype=np.int64)] * 3  # item, document, score
        least = np.ones(len(items), dtype=np.int64)  # lower scores are not among the best

        def merged(rows: list[np.ndarray]) -> list[np.ndarray]:
            item, document, score = (np.concatenate(pair) for pair in zip(best, rows, strict=True))
            order = np.lexsort((document, -score, item))
            item = item[order]
            kept = np.arange(len(item)) - np.searchsorted(item, item) < k
            return [item[kept], document[order][kept], score[order][kept]]

        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1)
            for start in range(0, len(ids), step):
                found = np.stack([scores(scan, t.as_py()) for t in texts[start:start + step]])
                row, item = np.nonzero(found >= least)
                best = merged([item, ids[start + row], found[row, item]])
                ends = np.searchsorted(best[0], np.arange(len(items)), side="right")
                full = np.diff(ends, prepend=0) == k
                least[full] = best[2][ends[full] - 1]
        yield pa.RecordBatch.from_arrays([pa.array(names[best[0]]), *map(pa.array, best[1:])],
                                         ["item", "document", "score"])

    return documents.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull()) \
        .mapInArrow(run, "item long, document long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", item_key: str = "item_id",
           text: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best: ``item_key, rank, key, score``.

    Every term of an item counts once.  Scores are whole numbers: rare terms weigh
    more, repeats in a document add less and less, and long documents need more of
    them.  Documents that share no weighty term with an item (score 0) are left out;
    of equal scores the smaller key comes first.  Both keys are whole numbers.  A
    document without a key is not returned, though its terms count in the statistics,
    and items without a key or a term find nothing.  Items that repeat a key count as
    one with the terms of all.
    """
    spark = documents.sparkSession
    count, characters = items.agg(F.count("*"), F.coalesce(F.sum(F.length(text)), F.lit(0))).first()
    groups = max(1, -(-count // ITEMS_AT_ONCE), -(-characters // CHARACTERS_AT_ONCE))
    found = spark.createDataFrame([], "item long, document long, score long")
    for group in range(groups):
        own: dict[int, set[bytes]] = {}
        part = items.where(F.col(item_key).isNotNull() & (F.pmod(F.xxhash64(item_key), F.lit(groups)) == group))
        for item, content in part.select(F.col(item_key).cast("long"), text).toLocalIterator():
            own.setdefault(item, set()).update(terms_of(content))
        own = {item: terms for item, terms in own.items() if terms}
        if own:
            best = _best(documents, sorted(own.items()), k, key, text)
            # With several groups, each one's few rows are written, so the plan stays small.
            found = found.unionByName(best if groups == 1 else materialize(best, "lexical-search"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "document")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_key), "rank", F.col("document").alias(key), "score")
