"""Byte-level BPE encoding and decoding with a local rank file.

Token ids are kept as binary columns of little-endian unsigned 32-bit integers,
the form in which training data is stored.  The rank file must lie at the same
path on every node; each Python worker loads it once.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import with_results

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# White space after any other character always starts a new match of the split
# pattern, and no match looks back, so a text cut there encodes as a whole.
SAFE_CUT = re.compile(r"\S(?=[ \t\n\r])")
LONG_TEXT = 65_536

# The split pattern takes a run of white space in one match, but for its last character
# where another kind of character follows.  The regular expression engine fails on very
# long runs, so these are cut out and encoded as the one piece that they are.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LONG_RUN = re.compile(f"(?<![{WHITE}])[{WHITE}]{{4096,}}")
ONE_PIECE = r"[\s\S]+"


@lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(rank_file, pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens={})


def safe_parts(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a long text into parts of about ``size`` characters that encode independently."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:] if start else text


def encode_text(rank_file: str, pattern: str, text: str | None) -> array:
    encoding = load_encoding(rank_file, pattern)
    text, start, ids = text or "", 0, array("I")
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        for part in safe_parts(text[start:run.start()]):
            ids.extend(encoding.encode_ordinary(part))
        ids.extend(load_encoding(rank_file, ONE_PIECE).encode_ordinary(text[run.start():end]))
        start = end
    for part in safe_parts(text[start:]):
        ids.extend(encoding.encode_ordinary(part))
    return ids


def encode(df: DataFrame, rank_file: str, text: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` (binary) and ``n_tokens`` (long) for the whole text.

    A null or empty text has no tokens.  Strings that look like special tokens
    are ordinary text.
    """
    @F.arrow_udf("token_ids binary, n_tokens long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = [encode_text(rank_file, pattern, value.as_py()) for value in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([i.tobytes() for i in ids], pa.binary()),
                 pa.array([len(i) for i in ids], pa.int64())], ["token_ids", "n_tokens"])

    return with_results(df, run(F.col(text)), ["token_ids", "n_tokens"])


def decode(df: DataFrame, rank_file: str, token_ids: str = "token_ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded`` (binary), the exact bytes that the ids stand for.

    Bytes are returned, not text: a cut sequence may end inside a character.
    Null ids decode to no bytes.
    """
    @F.arrow_udf("decoded binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(rank_file, pattern)
        for rows in batches:
            decoded = [encoding.decode_bytes(memoryview(ids.as_py() or b"").cast("I").tolist())
                       for ids in rows]
            yield pa.StructArray.from_arrays([pa.array(decoded, pa.binary())], ["decoded"])

    return with_results(df, run(F.col(token_ids)), ["decoded"])
