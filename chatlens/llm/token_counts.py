"""Token counts of whole texts without keeping the tokens.

Texts repeat the same pre-tokens over and over, so their token counts are looked
up rather than computed: first in a broadcast table of frequent pre-tokens, then
in the cache of the Python worker, which encodes what neither holds.  Nothing is
shuffled by pre-token.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatlens.llm.frames import with_results

# A pre-token here is white space with the run of other characters after it.
# Byte-level pre-tokenizers always start a new match at white space that follows
# another character, so these parts encode independently of their neighbours.
SPACE = r"\t-\r \x85\xa0  -     　"
PRE_TOKEN = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
ONE_SPACE = re.compile(f" [^{SPACE}]+")

FREQUENT = 50_000
SAMPLE_ROWS = 20_000
CACHE_LIMIT = 400_000
JOINED = 512


class PreTokenCounts:
    """Token counts by pre-token: the frequent ones for good, others until full."""

    def __init__(self, path: str, frequent: dict[str, int], limit: int = CACHE_LIMIT):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent, self.limit = frequent, limit
        self.known = dict(frequent)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.starts = np.zeros(size, dtype=bool)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.starts[i] = token.startswith("Ġ")  # a byte-level token's leading space

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, missing: set[str]) -> None:
        """Encode pre-tokens that no table holds.

        Those with one leading space are encoded many at a time: only their first
        token starts with a space, which tells them apart again.
        """
        if len(self.known) + len(missing) > self.limit:
            self.known = dict(self.frequent)
        plain = [p for p in missing if ONE_SPACE.fullmatch(p)]
        groups = [plain[i:i + JOINED] for i in range(0, len(plain), JOINED)]
        for group, ids in zip(groups, self._encode(["".join(g) for g in groups]), strict=True):
            first = np.flatnonzero(self.starts[ids])
            self.known.update(zip(group, np.diff(first, append=len(ids)).tolist(), strict=True))
        odd = list(missing.difference(plain))
        self.known.update((p, len(ids)) for p, ids in zip(odd, self._encode(odd), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        totals = []
        for start in range(0, len(texts), 64):
            parts = [PRE_TOKEN.findall(t) for t in texts[start:start + 64]]
            known = self.known
            missing = {p for found in parts for p in found if p not in known}
            if missing:
                wanted = missing if len(known) + len(missing) <= self.limit else set().union(*parts)
                self.learn(wanted.difference(self.frequent))
            get = self.known.__getitem__
            totals += [sum(map(get, found)) for found in parts]
        return totals


# One table per Python worker, kept between its tasks.
_in_worker: dict[str, PreTokenCounts] = {}


def _worker_counts(job: str, path: str, frequent: Broadcast) -> PreTokenCounts:
    if job not in _in_worker:
        _in_worker.clear()
        _in_worker[job] = PreTokenCounts(path, frequent.value)
    return _in_worker[job]


def frequent_pre_tokens(df: DataFrame, tokenizer: str, text: str = "text",
                        size: int = FREQUENT, sample_rows: int = SAMPLE_ROWS) -> dict[str, int]:
    """Token counts of the ``size`` most frequent pre-tokens of a random sample.

    The sample (about ``sample_rows`` rows) only decides which pre-tokens are
    looked up faster; every count is exact whatever it holds.
    """
    rows = df.count()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(PRE_TOKEN.findall(value.as_py() or ""))
        top = seen.most_common(size)
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())],
                                         ["pre_token", "hits"])

    top = (df.select(text).sample(fraction=min(1.0, sample_rows / max(rows, 1)), seed=7)
           .mapInArrow(tally, "pre_token string, hits long")
           .groupBy("pre_token").agg(F.sum("hits").alias("hits"))
           .orderBy(F.desc("hits"), "pre_token").limit(size))
    counts = PreTokenCounts(tokenizer, {}, limit=2 * size + 1)
    counts.learn({row.pre_token for row in top.collect()})
    return counts.known


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` (long) and ``over_limit`` for the whole text.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library.  No special
    tokens are added; their strings inside a text count as the library treats
    them.  A null text counts as empty: 0 bytes, 0 tokens.
    """
    frequent = df.sparkSession.sparkContext.broadcast(frequent_pre_tokens(df, tokenizer, text))

    job = uuid.uuid4().hex

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = _worker_counts(job, tokenizer, frequent)
        for texts in batches:
            yield pa.array(counts.count([t or "" for t in texts.to_pylist()]), pa.int64())

    content = F.coalesce(F.col(text), F.lit(""))
    counted = with_results(df, F.struct(F.octet_length(content).cast("long").alias("n_bytes"),
                                        run(content).alias("n_tokens")), ["n_bytes", "n_tokens"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
