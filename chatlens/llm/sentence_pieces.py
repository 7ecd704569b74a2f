"""SentencePiece encoding and decoding of whole texts for merge-type vocabularies.

A text is normalized, cut into symbols of one character, and the best-scored pair of
neighbours that forms a piece is merged until no pair does.  The pairs wait in an
agenda ordered by score.  Where no piece of the vocabulary goes on past the end of a
word, words are encoded apart and each Python worker remembers those it has seen.
The words that an Arrow batch adds are checked against the sentencepiece library.

The model file must lie at the same path on every node.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chatlens.llm.frames import with_results

MARK = "▁"  # stands for a space in the library's pieces and normalized texts
WORD = re.compile(" *[^ ]+| +")
PAST_WORD_END = re.compile("[^ ] ")
CACHED_WORDS = 350_000  # about 65 MB
CACHED_LENGTH = 64  # longer words are not remembered, so the cache stays small
NO_PIECE = float("inf")
AT_ONCE = 64  # texts


def merge_in_heap(symbols: list[str], scores: dict[str, float]) -> list[str]:
    """Merge the pairs of a word of any length; the agenda is a heap."""
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))

    def pair(left: int, right: int) -> Iterator[tuple]:
        joined = symbols[left] + symbols[right]
        if joined in scores:
            yield scores[joined], left, right, joined

    agenda = [p for i in range(len(symbols) - 1) for p in pair(i, i + 1)]
    heapify(agenda)
    while agenda:
        _, left, right, joined = heappop(agenda)
        # A symbol that was merged since is longer or empty: the pair is gone.
        if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != joined:
            continue
        symbols[left], symbols[right] = joined, ""
        after[left] = following = after[right]
        if following < len(symbols):
            before[following] = left
            for new in pair(left, following):
                heappush(agenda, new)
        if before[left] >= 0:
            for new in pair(before[left], left):
                heappush(agenda, new)
    return [s for s in symbols if s]


class PieceEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, model_file: str, cached: int = CACHED_WORDS):
        self.library = library = SentencePieceProcessor(model_file=model_file)
        size = library.get_piece_size()
        self.ids = {library.id_to_piece(i).replace(MARK, " "): i for i in range(size)
                    if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
                            or library.is_unused(i))}
        self.scores = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # Symbols are ids of pieces, or from ``size`` on characters without a piece.
        self.size, self.base = size, size + 0x110000
        self.symbols = np.arange(size, self.base)
        pairs = []
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
            pairs += [(self.ids[piece[:k]] * self.base + self.ids[piece[k:]], self.scores[piece], i)
                      for k in range(1, len(piece)) if piece[:k] in self.ids and piece[k:] in self.ids]
        pairs = sorted(pairs) or [(-1, NO_PIECE, 0)]
        self.pairs, self.pair_scores, self.joined = (np.array(column) for column in zip(*pairs, strict=True))
        self.by_word = not any(PAST_WORD_END.search(piece) for piece in self.ids)
        self.cached, self.known = cached, {}

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each pair of symbols, the lowest being the best, and what it becomes."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_scores[at], NO_PIECE), self.joined[at]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words in a row, and the word that each is of.

        Every step takes the best pair of each word off the agenda, the leftmost of
        equal ones.
        """
        symbol = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        score, joined = self._pair(symbol[:-1], symbol[1:])
        score, joined = np.append(score, NO_PIECE), np.append(joined, 0)
        score[:-1][word[:-1] != word[1:]] = NO_PIECE
        finished = []
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(score, starts), np.diff(starts, append=len(word)))
            done = best == NO_PIECE
            finished.append((word[done], symbol[done]))
            word, symbol, score, joined, best = (a[~done] for a in (word, symbol, score, joined, best))
            left = np.flatnonzero(score == best)
            left = left[np.diff(word[left], prepend=-1) > 0]
            symbol[left] = joined[left]
            kept = np.ones(len(symbol), dtype=bool)
            kept[left + 1] = False
            word, symbol, score, joined = (a[kept] for a in (word, symbol, score, joined))
            left -= np.arange(len(left))  # one symbol fewer for each merge before
            changed = np.concatenate([left, left[left > 0] - 1])
            right = np.minimum(changed + 1, len(symbol) - 1)
            scores, joined[changed] = self._pair(symbol[changed], symbol[right])
            score[changed] = np.where((word[changed] == word[right]) & (changed < right), scores, NO_PIECE)
        word, symbol = (np.concatenate(parts) for parts in zip(*finished, strict=True))
        order = np.argsort(word, kind="stable")
        return symbol[order], word[order]

    def word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word; a character without a piece gives those of its bytes."""
        if not words:
            return []
        long = {i: merge_in_heap(list(w), self.scores) for i, w in enumerate(words) if len(w) > CACHED_LENGTH}
        symbol, word = self.merge_words(["" if i in long else w for i, w in enumerate(words)]) \
            if len(long) < len(words) else (np.zeros(0, int), np.zeros(0, int))
        for i, pieces in long.items():
            own = np.array([self.ids.get(p, self.size + ord(p[0])) for p in pieces])
            at = np.searchsorted(word, i)
            symbol, word = np.insert(symbol, at, own), np.insert(word, at, np.full(len(own), i))
        plain = symbol >= self.size
        encoded = [chr(c).encode("utf-8") for c in (symbol[plain] - self.size).tolist()]
        times = np.ones(len(symbol), dtype=np.int64)
        times[plain] = [len(e) for e in encoded]
        ids, of_bytes = np.repeat(symbol, times), np.repeat(plain, times)
        ids[of_bytes] = self.byte_ids[np.frombuffer(b"".join(encoded), "u1")]
        ends = 4 * np.bincount(word, times, len(words)).cumsum().astype(np.int64)
        data = ids.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def check(self, words: list[str], ids: list[bytes]) -> None:
        """Compare the ids of ``words``, which stand in a row, with those of the library."""
        text = "".join(words)[1:]  # the library adds the first space
        if text and b"".join(ids) != np.array(self.library.encode(text), "<u4").tobytes():
            raise ValueError("the library encodes a text differently: not a merge-type vocabulary")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.  Those of words not met before are checked."""
        normal = [self.library.normalize(t).replace(MARK, " ") for t in texts]
        parts = [WORD.findall(t) if self.by_word else [t] * bool(t) for t in normal]
        new = {w for words in parts for w in words if w not in self.known}
        if len(self.known) + len(new) > self.cached:
            self.known, new = {}, {w for words in parts for w in words}
        words = list(new)
        if self.by_word:  # those of spaces alone would go together with the next
            words.sort(key=lambda w: w[-1] == " ")
        ids = self.word_ids(words)
        alone = next((i for i, w in enumerate(words) if w[-1] == " "), len(words)) if self.by_word else 0
        self.check(words[:alone], ids[:alone])
        for i in range(alone, len(words)):
            self.check(words[i:i + 1], ids[i:i + 1])
        self.known.update(zip(words, ids, strict=True))
        out = [b"".join([self.known[w] for w in words]) for words in parts]
        for word in words:
            if len(word) > CACHED_LENGTH:
                del self.known[word]
        return out


@lru_cache(maxsize=2)
def load_encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` (array of int) and ``n_tokens`` (long) for the whole text.

    No begin or end ids are added.  A null or empty text has no tokens.  Columns of
    ``df`` with these names are replaced.  A model of another type than byte-pair
    merges fails the job, as its ids would differ from those of the library.
    """
    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(model_file)
        for rows in batches:
            encoded = []
            for at in range(0, len(rows), AT_ONCE):
                encoded += encoder.encode([t or "" for t in rows[at:at + AT_ONCE].to_pylist()])
            ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(encoded), "<i4")))

    added = with_results(df, F.struct(run(F.col(text)).alias("piece_ids")), ["piece_ids"])
    return added.withColumn("n_tokens", F.size("piece_ids").cast("long"))


def decode(df: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text that the library gives for an array of ids.

    Null or no ids decode to an empty text.
    """
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = SentencePieceProcessor(model_file=model_file)
        for rows in batches:
            flat, ends = rows.flatten().to_numpy(), np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
            yield pa.array([library.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:], strict=False)],
                           pa.string())

    return with_results(df, F.struct(run(F.col(ids)).alias("decoded")), ["decoded"])
