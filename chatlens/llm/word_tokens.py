"""Token ids of whole texts from a tokenizers file, with a cache of words.

For the common kind of vocabulary that lower-cases text, drops white space and
marks word ends, the ids of a text are those of its words one after another.
Words repeat, so each Python worker keeps the ids of those it has seen.  Texts
with anything unusual, and every text under another kind of vocabulary, go to
the tokenizers library as they are.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chatlens.llm.frames import with_results

WORD_END = "</w>"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Letters and then marks: two matches of the pattern.  An apostrophe may start a
# contraction and an underscore counts as a mark, so words with them are left out.
LETTERS_MARKS = re.compile(r"([^\W\d_]+)([^\w\s']*)")
# Special tokens, the Greek capital whose lower case depends on its place, and
# separators that Python alone takes for white space.
UNUSUAL = ("<|", "Σ", "\x1c", "\x1d", "\x1e", "\x1f")
CACHE_LIMIT = 400_000
JOINED = 64


class _ByteNames(dict):
    """Translation table from a character to the names of its UTF-8 bytes."""

    def __missing__(self, code: int) -> str:
        name = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = "".join(part for part, _ in name)
        return self[code]


class WordTokenizer:
    def __init__(self, path: str, limit: int = CACHE_LIMIT):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.limit, self.known = limit, {}
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.by_word = self._splits_words(spec)
        if self.by_word:
            self.names = _ByteNames({ord(" "): " "})
            spec |= {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
            self.words = Tokenizer.from_str(json.dumps(spec))
            self.ends = np.zeros(self.whole.get_vocab_size(with_added_tokens=True), dtype=bool)
            for token, i in spec["model"]["vocab"].items():
                self.ends[i] = token.endswith(WORD_END)

    @staticmethod
    def _splits_words(spec: dict) -> bool:
        steps = (spec.get("normalizer") or {}).get("normalizers", [])
        parts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        return ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
                and [p["type"] for p in parts] == ["Split", "ByteLevel"]
                and parts[0]["pattern"] == {"Regex": WORD_PATTERN}
                and spec["model"].get("end_of_word_suffix") == WORD_END)

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of words of lower-case letters, many at a time, cut at word ends."""
        groups = [words[i:i + JOINED] for i in range(0, len(words), JOINED)]
        joined = [" ".join(g) for g in groups]
        joined = [j if j.isascii() else j.translate(self.names) for j in joined]
        for group, found in zip(groups, self.words.encode_batch_fast(
                joined, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(group, ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist(),
                                 strict=True):
                yield word, data[start:end]
                start = end

    def learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > self.limit:
            self.known = {}
        split = {w: m.groups() for w in words
                 if (m := LETTERS_MARKS.fullmatch(w)) and m[1].isalpha()}
        known = self.known
        letters = {head for head, _ in split.values() if head not in known}
        known.update(self._encode_letters(list(letters)))
        rest = list(words.difference(split).union(t for _, t in split.values() if t not in known))
        known.update(zip(rest, self._library(rest), strict=True))
        known.update((w, known[head] + known[tail]) for w, (head, tail) in split.items() if tail)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes | None] = [None] * len(texts)
        usual = []
        for i, text in enumerate(texts):
            if (self.by_word and not any(u in text for u in UNUSUAL)
                    and unicodedata.is_normalized("NFC", text)):
                usual.append(i)
            else:
                out[i] = self._library([text])[0]
        for start in range(0, len(usual), 64):
            rows = usual[start:start + 64]
            parts = [texts[i].lower().split() for i in rows]
            known = self.known
            missing = {w for words in parts for w in words if w not in known}
            if missing:
                full = len(known) + len(missing) > self.limit
                self.learn(set().union(*parts) if full else missing)
            get = self.known.__getitem__
            for i, words in zip(rows, parts, strict=True):
                out[i] = b"".join(map(get, words))
        return out


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenize(df: DataFrame, tokenizer: str, text: str = "text",
             end_id: int | None = None) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit) and ``n_tokens``.

    No special tokens are added but ``end_id``, if given, after each text.  A
    null text counts as empty.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_tokenizer(tokenizer)
        for texts in batches:
            ids = encoder.encode([t or "" for t in texts.to_pylist()])
            yield pa.array([i + end for i in ids], pa.binary())

    encoded = with_results(df, F.struct(run(F.col(text)).alias("token_ids")), ["token_ids"])
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
