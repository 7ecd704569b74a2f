"""Sentence pieces, lexical search and resampling against the library and plain versions.

All texts are made up.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from chatlens.llm import lexical, resampling, sentence_pieces
from chatlens.llm.frames import tokenizer_file

BITS = ["the", "The", "of", "river", "a1", "é", "日本", "it's", "x-y", "\x85", "\n", "\t", " ", "  ", ".", "3.14",
        "🎉", "▁", "Ünder", "\x00"]
ODD = [None, "", " ", "...", "a" * 3000, " " * 3000 + "x", "<s> a </s> <unk> <0x41>", "x" * 70 + "é" * 70]


def texts(count, seed=1):
    rng = random.Random(seed)
    return ODD + [" ".join(rng.choice(BITS) for _ in range(rng.randrange(60))) for _ in range(count)]


def table(spark, rows, key="doc_id"):
    """Rows with columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "old", 0) for i, t in rows],
                                 f"{key} long, text string, n_tokens string, score int")


def test_sentence_pieces_equal_the_library(spark):
    model, rows = tokenizer_file("piece_bpe_32k.model"), list(enumerate(texts(300)))
    library = SentencePieceProcessor(model_file=model)
    found = sentence_pieces.decode(sentence_pieces.encode(table(spark, rows), model), model).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(rows[row.doc_id][1] or "")
        assert row.piece_ids == ids and row.n_tokens == len(ids) and row.decoded == library.decode(ids)
    assert sentence_pieces.encode(table(spark, []), model).count() == 0
    some = spark.createDataFrame([([1, 2],), (None,), ([],), (ids,)], "piece_ids array<int>")
    assert [r.decoded for r in sentence_pieces.decode(some, model).collect()] == ["", "", "", library.decode(ids)]


@pytest.mark.parametrize("cached,by_word", [(5, True), (1000, True), (1000, False)])
def test_words_merge_alike_however_they_are_kept(cached, by_word):
    encoder = sentence_pieces.PieceEncoder(tokenizer_file("piece_bpe_32k.model"), cached)
    encoder.by_word &= by_word
    rows = [t or "" for t in texts(50)]
    expected = [b"".join(i.to_bytes(4, "little") for i in ids) for ids in encoder.library.encode(rows)]
    assert encoder.encode(rows) == expected == encoder.encode(rows)


def test_other_ids_than_those_of_the_library_are_refused():
    encoder = sentence_pieces.PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
    with pytest.raises(ValueError):
        encoder.check([" the"], [b"\x00\x00\x00\x00"])


def plain_search(documents, items, k):
    def terms(text):
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)

    counts = [(i, Counter(terms(t))) for i, t in documents]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding, found = Counter(t for _, c in counts for t in c), set()
    for item, text in items:
        scores = []
        for doc, own in counts:
            score = 0
            for term in set(terms(text)) & set(own):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                m = 100 - 50 + 50 * own.total() * n_docs // total
                score += w * (1_000_000_000 * own[term] // (1000 * own[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("characters", [10, 10_000])
def test_lexical_search_equals_a_plain_one(spark, monkeypatch, characters):
    monkeypatch.setattr(lexical, "CHARACTERS_AT_ONCE", characters)
    monkeypatch.setattr(lexical, "SCORES_AT_ONCE", 30)
    documents = list(enumerate(texts(120)))
    documents += [(900 + i, documents[20][1]) for i in range(5)]  # ties
    items = [(0, "the River of a1"), (1, "nothing here"), (2, None), (3, "é 日本 日本 3"), (4, "it"), (7, "s-x the")]
    found = lexical.search(table(spark, documents).repartition(5), table(spark, items, "item_id"), 7)
    assert {tuple(r) for r in found.collect()} == plain_search(documents, items, 7)


def test_lexical_search_without_documents_or_items(spark):
    none, some = table(spark, []), table(spark, [(1, "the river")])
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical.search(none, items).count() == lexical.search(some, items.where("false")).count() == 0
    assert lexical.search(table(spark, [(None, "the river")]), items).count() == 0


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(documents, target):
    own = {i: plain_features(t) for i, t in documents}
    s, t = Counter(b for f in own.values() for b in f), Counter(b for _, x in target for b in plain_features(x))
    out = {}
    for i, found in own.items():
        gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
                for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-v[2], i) for i, v in out.items() if v[0] >= 39)
    for rank, (_, i) in enumerate(able[:25 * len(able) // 100]):
        out[i][3] = rank + 1
    return {(i, *v) for i, v in out.items()}


def test_resampling_equals_a_plain_one(spark):
    documents, target = list(enumerate(texts(400))), [(1, "the river of a1"), (2, None), (3, "The 日本 the")]
    found = resampling.resample(table(spark, documents).repartition(6), table(spark, target))
    assert {tuple(r) for r in found.collect()} == plain_resample(documents, target)


def test_resampling_of_few_rows(spark):
    none, text = table(spark, []), "word " * 20
    assert resampling.resample(none, none).count() == 0
    found = resampling.resample(table(spark, [(1, text)] * 8 + [(None, text), (2, "short")]), none).collect()
    assert len(found) == 10 and sorted(r.rank for r in found if r.rank) == [1, 2]
    assert all(r.rank is None for r in found if r.doc_id != 1)


@pytest.mark.parametrize("values", [1, 5, 10**6])
def test_nth_place_by_medians(spark, values):
    rng = random.Random(values)
    rows = [(rng.randrange(values), rng.randrange(3 if values < 9 else 10**6)) for _ in range(2000)]
    places = spark.createDataFrame(rows, "down long, key long").repartition(7)
    for n in (1, 2, 700, 1999, 2000):
        assert resampling.nth_place(places, n, last_keys=50) == sorted(rows)[n - 1]
