"""Near-duplicate documents by an exact Jaccard join of their word shingles.

A linked pair must share a certain number T of shingles.  Each document searches
the inverted lists of its own shingles for others that occur in T of them.  The
lists are divided as in DivideSkip: the short ones are merged, which finds every
document that can still reach T, and the long ones are only probed for those.

Most documents drop out before: shingles that occur once in all texts are found
first, and a document can only be linked if enough of its shingles are shared.
The others are split into families that share rare shingles, and each family is
searched on its own, a large one by pairs of blocks.  Equal sets are searched once and count
as many links as they have rows, so a group of many copies costs no more than its
size.  Every pair of different sets that can be linked is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.components import components
from chatlens.llm.frames import materialize, with_results
from chatlens.llm.shingles import shingle_sets

SHARD_SHINGLES = 4_000_000  # shingles whose occurrences one task counts
SLICE = 2500  # documents whose shingles a task holds at a time
BLOCK = 4096  # documents that one search holds
REST_BYTES = 5  # of a shingle's hash beside its shard


def profile(df: DataFrame, text: str, words: int) -> DataFrame:
    """Add ``n_shingles`` and ``set_key``, equal for equal sets and null for empty ones."""
    @F.arrow_udf("n_shingles long, set_key long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [(len(s), _set_key(s)) for part in range(0, len(texts), SLICE)
                     for s in shingle_sets(texts.slice(part, SLICE).to_pylist(), words)]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.int64())],
                ["n_shingles", "set_key"])

    return with_results(df, run(F.col(text)), ["n_shingles", "set_key"])


def _set_key(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _packed(rows: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(rows, pa.schema(
        [(n, pa.int64() if n in ("shard", "bucket") else pa.binary()) for n in rows]))


def _by_shard(words: int, shards: int):
    """Deal the shingles of a batch of documents out by shard, a row for each shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}  # of equal sets in a partition, one is dealt out
        for texts in (b.column(0).slice(part, SLICE) for b in batches for part in range(0, len(b), SLICE)):
            new = {key: s for s in shingle_sets(texts.to_pylist(), words) if (key := _set_key(s)) not in seen}
            if not new:
                continue
            seen.update(new)
            sets = list(new.values())
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            keys = np.array(list(new), dtype=np.int64)
            hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            shard = (hashes % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            hashes, owner = hashes[order], owner[order]
            rest = (hashes >> np.uint64(64 - 8 * REST_BYTES)).view(np.uint8).reshape(-1, 8)[:, :REST_BYTES]
            ends = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = {"shard": [], "keys": [], "counts": [], "sizes": [], "shingles": []}
            for k in np.flatnonzero(np.diff(ends)):
                part = slice(ends[k], ends[k + 1])
                docs, counts = np.unique(owner[part], return_counts=True)
                rows["shard"].append(int(k))
                rows["keys"].append(keys[docs].tobytes())
                rows["counts"].append(_planes(counts))
                rows["sizes"].append(_planes(sizes[docs]))
                rows["shingles"].append(rest[part].tobytes())
            yield _packed(rows)
    return run


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _planes(numbers: np.ndarray) -> bytes:
    """Small numbers byte by byte, all lowest bytes first: the zeros compress to nothing."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(table: pa.Table, name: str) -> np.ndarray:
    rows = [np.frombuffer(b, np.uint8).reshape(4, -1).T for b in table.column(name).to_pylist()]
    return np.ascontiguousarray(np.concatenate(rows)).view("<u4").ravel().astype(np.int64)


def _shared(buckets: int):
    """Of a shard, keep the shingles that several sets have, dealt out by document."""
    def run(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        keys, counts = _joined(table, "keys", np.int64), _from_planes(table, "counts")
        sizes = _from_planes(table, "sizes")
        rest = np.zeros((int(counts.sum()), 8), dtype=np.uint8)
        rest[:, :REST_BYTES] = _joined(table, "shingles", np.uint8).reshape(-1, REST_BYTES)
        shingles = rest.view(np.uint64).ravel()
        # Copies come with the same key; one of them stands for all.
        first = np.zeros(len(keys), dtype=bool)
        first[np.unique(keys, return_index=True)[1]] = True
        shingles, owner = shingles[np.repeat(first, counts)], np.repeat(np.flatnonzero(first), counts[first])
        order = np.argsort(shingles, kind="stable")
        sorted_ = shingles[order]
        starts = np.flatnonzero(np.concatenate([[True], sorted_[1:] != sorted_[:-1]]))
        uses = np.repeat(np.diff(starts, append=len(sorted_)), np.diff(starts, append=len(sorted_)))
        shared = uses > 1
        owner, uses = owner[order][shared], uses[shared]
        ids = sorted_[shared] | np.uint64(shard % (1 << 24)) << np.uint64(8 * REST_BYTES)
        bucket = keys[owner] % buckets
        order = np.lexsort((owner, bucket))
        owner, uses, ids, bucket = owner[order], uses[order], ids[order], bucket[order]
        ends = np.searchsorted(bucket, np.arange(buckets + 1))
        rows = {"bucket": [], "keys": [], "counts": [], "sizes": [], "shingles": [], "uses": []}
        for k in np.flatnonzero(np.diff(ends)):
            part = slice(ends[k], ends[k + 1])
            docs, counted = np.unique(owner[part], return_counts=True)
            rows["bucket"].append(int(k))
            rows["keys"].append(keys[docs].tobytes())
            rows["counts"].append(_planes(counted))
            rows["sizes"].append(_planes(sizes[docs]))
            rows["shingles"].append(ids[part].tobytes())
            rows["uses"].append(_planes(uses[part]))
        return pa.Table.from_batches([_packed(rows)])
    return run


def _candidates(percent: int):
    """Sets that share enough shingles to be linked, with those, the rarest first.

    ``short`` says how many of the shortest lists must be merged: a linked set is
    in one of them at least.
    """
    schema = pa.schema([("doc", pa.int64()), ("size", pa.int64()), ("shingles", pa.binary()),
                        ("short", pa.int64()), ("rare", pa.list_(pa.int64()))])

    def run(table: pa.Table) -> pa.Table:
        counts = _from_planes(table, "counts")
        key = np.repeat(_joined(table, "keys", np.int64), counts)
        size = np.repeat(_from_planes(table, "sizes"), counts)
        ids, uses = _joined(table, "shingles", np.uint64), _from_planes(table, "uses")
        order = np.lexsort((ids, uses, key))
        key, size, ids = key[order], size[order], ids[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
        ends = np.append(starts[1:], len(key))
        least = -(-percent * size[starts] // 100)
        rows = []
        for at in np.flatnonzero(ends - starts >= least):
            own = ids[starts[at]:ends[at]]
            short = int(len(own) - least[at] + 1)
            rows.append((int(key[starts[at]]), int(size[starts[at]]), own.tobytes(), short,
                         own[:short].view(np.int64)))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        return pa.Table.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)],
                                    schema=schema)
    return run


class _Lists:
    """Inverted lists: the positions of the sets that hold a shingle, ascending."""

    def __init__(self, sets: list[np.ndarray]):
        ids = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(ids, kind="stable")
        self.owner, ids = owner[order], ids[order]
        self.starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else np.zeros(0, int)
        self.ids, self.ends = ids[self.starts], np.append(self.starts[1:], len(ids))

    def of(self, shingles: np.ndarray) -> list[np.ndarray]:
        if not len(self.ids):
            return []
        at = np.minimum(np.searchsorted(self.ids, shingles), len(self.ids) - 1)
        at = at[self.ids[at] == shingles]
        return [self.owner[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist(), strict=True)]


def search_links(sets: list[np.ndarray], sizes: np.ndarray, short: np.ndarray, rows: np.ndarray,
                 percent: int, asks: np.ndarray | None = None) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect whatever is linked, as pairs of positions, and for each
    set the number of ``rows`` that all sets linked with it have.

    Without ``asks`` every set searches those before it; with it, the marked ones
    search the others.
    """
    linked, connecting = np.zeros(len(sets), dtype=np.int64), []
    held = [s if asks is None or not asks[i] else s[:0] for i, s in enumerate(sets)]
    rare = _Lists([s[:k] for s, k in zip(held, short, strict=True)])
    lists = _Lists(held)
    group = np.arange(len(sets))  # sets known to be connected have the same number
    for x in range(len(sets)) if asks is None else np.flatnonzero(asks).tolist():
        merged = [found[:np.searchsorted(found, x)] if asks is None else found
                  for found in rare.of(sets[x][:short[x]])]
        if not merged:
            continue
        # Sorting joins the ascending runs, as a heap would, and counts each set.
        near, shared = np.unique(np.concatenate(merged), return_counts=True)
        needed = -(-percent * (sizes[x] + sizes[near]) // (100 + percent))
        open_ = (np.minimum(sizes[x], sizes[near]) >= needed)
        near, needed = near[open_], needed[open_]
        if not len(near):
            continue
        # The merged lists hold only sets for which the shingle is rare as well.
        probes = lists.of(sets[x])
        if sum(map(len, probes)) <= 16 * len(near) * len(probes):  # counting all is faster than probing
            shared = np.bincount(np.concatenate(probes), minlength=len(sets))[near] if probes else 0 * near
        else:
            shared = np.zeros(len(near), dtype=np.int64)
            for left, found in zip(range(len(probes) - 1, -1, -1), probes, strict=True):
                at = np.searchsorted(found, near)
                shared += found[np.minimum(at, len(found) - 1)] == near
                if left % 16 == 0:
                    possible = shared + left >= needed
                    if not possible.all():
                        near, needed, shared = near[possible], needed[possible], shared[possible]
                        if not len(near):
                            break
        near = near[shared >= needed]
        linked[x] += rows[near].sum()
        linked[near] += rows[x]
        for y in near[group[near] != group[x]].tolist():
            if group[y] != group[x]:
                connecting.append((x, y))
                group[group == group[y]] = group[x]
    return connecting, linked


def _search(percent: int):
    def run(table: pa.Table) -> pa.Table:
        docs = table.column("doc").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        found, linked = search_links(sets, table.column("size").to_numpy(), table.column("short").to_numpy(),
                                     table.column("rows").to_numpy(), percent, asks if asks.any() else None)
        own = np.flatnonzero(linked)
        return pa.table({"a": pa.array([docs[x] for x, _ in found] + docs[own].tolist(), pa.int64()),
                         "b": pa.array([docs[y] for _, y in found] + docs[own].tolist(), pa.int64()),
                         "n_links": pa.array([0] * len(found) + linked[own].tolist(), pa.int64())})
    return run


def _dealt(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Deal the members of large families out to searches of at most two blocks.

    A block holds sets of similar size.  Each block meets itself and every other
    whose sizes allow a link; ``search`` names the pair, and one of the two asks.
    """
    # Linked sets are of the same or neighbouring classes of size.
    members = members.withColumn("class", F.floor(F.log("size") / F.log(F.lit(100.1 / percent))))
    counts = members.groupBy("family", "class").agg(F.ceil(F.count("*") / block).alias("blocks"))
    members = members.join(counts, ["family", "class"]) \
        .withColumn("block", F.pmod(F.xxhash64("doc"), "blocks")).drop("blocks")
    cells = counts.select("family", "class", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    low, high = F.struct("low.class", "low.block"), F.struct("high.class", "high.block")
    pairs = cells.alias("low").join(cells.alias("high"), F.expr(
        "low.family = high.family and high.class between low.class and low.class + 1")).where(low <= high) \
        .select("low.family", low.alias("one"), high.alias("other"))
    search = F.xxhash64("family", "one", "other").alias("search")
    sides = pairs.select("family", "one.*", search, (F.col("one") != F.col("other")).alias("asks")).unionByName(
        pairs.where("one <> other").select("family", "other.*", search, F.lit(False).alias("asks")))
    return members.join(sides, ["family", "class", "block"]).drop("class", "block")


def _link_families(sets: DataFrame, copies: DataFrame, percent: int, block: int) -> DataFrame:
    """Search each family of sets that share rare shingles.

    Returns links ``a, b`` that connect whatever is linked, and rows with ``a = b``
    whose ``n_links`` add up to the links of ``a`` with rows of other sets.
    """
    lists = sets.select("doc", F.explode("rare").alias("shingle"))
    heads = lists.groupBy("shingle").agg(F.min("doc").alias("head"), F.count("*").alias("docs")).where("docs > 1")
    family = components(lists.join(heads, "shingle").select(F.col("doc").alias("a"), F.col("head").alias("b"))
                        .distinct(), "families").withColumnsRenamed({"node": "doc", "component": "family"})
    counts = family.groupBy("family").agg((F.count("*") > block).alias("large"))
    family = family.join(counts, "family").join(copies.withColumnRenamed("set_key", "doc"), "doc", "left") \
        .withColumn("rows", F.coalesce("rows", F.lit(1).cast("long")))
    members = materialize(sets.drop("rare").join(family, "doc"), "family-members")
    groups = max(1, -(-sets.count() * 4 // block))
    # Small families share a search.
    small = members.where("not large").withColumns({
        "search": F.pmod(F.xxhash64("family"), F.lit(groups)), "asks": F.lit(False)})
    searches = small.unionByName(_dealt(members.where("large"), percent, block))
    return materialize(searches.groupBy("large", "search").applyInArrow(
        _search(percent), "a long, b long, n_links long"), "links")


def near_duplicates(df: DataFrame, key: str, text: str = "text", words: int = 5, percent: int = 75,
                    block: int = BLOCK) -> DataFrame:
    """``key, n_shingles, component_id, n_links`` for every row.

    Two texts are linked when their sets of distinct shingles of ``words`` words
    have a Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is
    the smallest ``key`` (long) that a row reaches over links, itself included;
    ``n_links`` counts the other rows that it is linked with directly.
    A text with fewer words has one shingle of them all; an empty or null one has
    none and is linked with nothing.
    """
    spark = df.sparkSession
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    known = materialize(profile(texts, "text", words).drop("text"), "shingle-profile")
    total = known.agg(F.sum("n_shingles")).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_SHINGLES))
    parts = "keys binary, counts binary, sizes binary, shingles binary"
    sets = materialize(
        texts.select("text").mapInArrow(_by_shard(words, shards), f"shard long, {parts}")
        .groupBy("shard").applyInArrow(_shared(shards), f"bucket long, {parts}, uses binary")
        .groupBy("bucket").applyInArrow(_candidates(percent), "doc long, size long, shingles binary, "
                                        "short long, rare array<long>"), "shingle-sets")
    copies = known.where("set_key is not null").groupBy("set_key").agg(F.count("*").alias("rows")).where("rows > 1")
    links = _link_families(sets, copies, percent, block)
    linked = links.where("a = b").groupBy(F.col("a").alias("set_key")).agg(F.sum("n_links").alias("others")) \
        .join(components(links.select("a", "b")).withColumnRenamed("node", "set_key"), "set_key") \
        .join(copies, "set_key", "outer")
    parts = known.where("set_key is not null").join(linked, "set_key", "left") \
        .withColumn("part", F.coalesce("component", "set_key")) \
        .withColumn("n_links", F.coalesce("others", F.lit(0)) + F.coalesce("rows", F.lit(1)) - 1).drop("rows")
    # Only parts of several rows need to look their smallest key up.
    several = parts.groupBy("part").agg(F.min("id").alias("least"), F.count("*").alias("rows")).where("rows > 1")
    found = parts.join(several, "part", "left").select(
        "id", "n_shingles", F.coalesce("least", "id").alias("component_id"), "n_links")
    empty = known.where("set_key is null").select(
        "id", "n_shingles", F.col("id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return found.unionByName(empty).withColumnRenamed("id", key)
