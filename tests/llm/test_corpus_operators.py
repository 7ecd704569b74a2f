"""Joins, search and packing against brute-force versions on small made-up tables."""

import random

import numpy as np
import pytest

from chatlens.llm import cutting_stock, packing, shingle_join, top_k


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_components(rows):
    sets, part = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i], links[i]) for i in sets}


@pytest.mark.parametrize("block", [20, 4096])
def test_near_duplicates_equal_brute_force(spark, block):
    rng, base, rows = random.Random(3), [str(i) for i in range(60)], []
    for i in range(120):
        words = list(base) if i % 3 else [str(rng.randrange(500)) for _ in range(30)]
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = str(rng.randrange(9999))
        rows.append((i, " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, "a b"), (1003, "A  b")]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", block=block)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found.collect()} == brute_components(rows)


def test_searches_of_a_large_family_hold_two_blocks(spark):
    members = spark.range(2000).selectExpr("id as doc", "7L as family", "100 + id % 300 as size")
    dealt = shingle_join._dealt(members, 75, 100)
    assert dealt.groupBy("search").count().agg({"count": "max"}).first()[0] < 2.8 * 100
    sizes = {r.doc: r.size for r in members.collect()}
    held = {}
    for r in dealt.collect():
        held.setdefault(r.search, ([], []))[r.asks].append(r.doc)
    met = [(min(a, b), max(a, b)) for rest, asking in held.values()
           for a in (asking or rest) for b in rest if asking or a < b]
    assert len(met) == len(set(met))
    assert {(a, b) for a in sizes for b in range(a + 1, 2000)
            if 4 * min(sizes[a], sizes[b]) >= 3 * max(sizes[a], sizes[b])} <= set(met)


def test_near_duplicates_of_nothing(spark):
    assert shingle_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), "doc_id").count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 8]) for i in range(200)]  # many ties
    rows += [(500, None), (501, [0.1, None, 0.2, 0.3]), (502, [float("nan")] * 4), (503, [0.5])]
    vectors = top_k.whole_vectors(spark.createDataFrame(rows, "id long, v array<double>"), 64, "v")
    found = top_k.search(vectors.where("id % 20 = 0"), vectors, "id", "v", 7)
    whole = {i: np.floor(64 * np.array(v + [0.0] * (4 - len(v)))) for i, v in rows[:200] + rows[-1:]}
    expected = set()
    for q in range(0, 200, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_search_returns_all_of_few(spark):
    vectors = spark.createDataFrame([(0, [1]), (1, [2])], "id long, v array<int>")
    assert [tuple(r) for r in top_k.search(vectors.where("id = 0"), vectors, "id", "v", 20).collect()] == [(0, 1, 1, 2)]
    assert top_k.search(vectors.where("id > 5"), vectors, "id", "v", 20).count() == 0


def test_search_with_large_values_is_exact(spark):
    rows = [(0, [5e4, 3.0]), (1, [5e7, -1.0]), (2, [5e7, 1.0]), (3, [-5e7, 1.0]), (4, [1.0, 2e12])]
    vectors = top_k.whole_vectors(spark.createDataFrame(rows, "id long, v array<double>"), 64, "v")
    whole = {i: [int(64 * x) for x in v] for i, v in rows}
    best = sorted((-sum(a * b for a, b in zip(whole[0], v)), i) for i, v in whole.items() if i)[:3]
    found = top_k.search(vectors.where("id = 0"), vectors, "id", "v", 3).orderBy("rank").collect()
    assert [(-r.score, r.candidate_id) for r in found] == best
    far = top_k.search(vectors.where("id = 1"), vectors, "id", "v", 4).orderBy("rank").collect()
    assert [(r.candidate_id, r.score) for r in far][::3] == [(2, 1 << 61), (3, -1 << 61)]


@pytest.mark.parametrize("count", [0, 3, 3000])
def test_packing_places_every_token_once(spark, count):
    rng = np.random.default_rng(count)
    sizes = [int(n) for n in rng.gamma(1.5, 30, count)] + [0] * (count > 0)
    tokens = spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "row long, n_tokens long")
    pieces = packing.pack(tokens, length=128).toPandas()
    assert pieces.length.sum() == sum(sizes)
    for row, own in pieces.sort_values("start").groupby("row"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == sizes[row]
    lengths = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        lengths.append(own.length.sum())
    assert max(lengths, default=0) <= 128
    padding = sum(128 - n for n in lengths if n & (n - 1))
    assert padding <= 0.05 * sum(sizes)


def test_cutting_stock_meets_the_demand():
    widths, demand = np.array([3, 5, 7]), np.array([40.0, 30.0, 20.0])
    patterns, uses = cutting_stock.solve(widths, demand, 10)
    assert (patterns @ widths <= 10).all() and np.allclose(uses @ patterns, demand)
    assert uses.sum() == pytest.approx(42.5, rel=1e-3) or uses.sum() < 45
