"""Chat turns as training text, with the part that counts for the loss.

Each turn becomes a segment: a header with the role, the text, a footer.  The
segments of a conversation in order are its training text.  Segments are put
together by column: lengths, offsets and scatter indices for a whole batch, then
one copy of headers, texts and footers into one buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import with_results

HEADER, FOOTER = "<s>[INST {}]\n", "\n[/INST]</s>"
# Control strings get a backslash after their first character when a text holds
# them, and so do those that already have some there; taking one away undoes it.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST))"
ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST))"
SEGMENT = re.compile(r"<s>\[INST ([^\]]*)\]\n(.*)\n\[/INST\]</s>", re.DOTALL)
COPIED_AT_ONCE = 4 << 20


def _copy(out: np.ndarray, at: np.ndarray, source: np.ndarray, start: np.ndarray,
          length: np.ndarray) -> None:
    """Scatter ``source[start:start + length]`` of every row to ``out[at:]``."""
    total = np.cumsum(length)
    row = 0
    while row < len(length):  # bounded index arrays, whatever the batch holds
        end = max(row + 1, int(np.searchsorted(total, total[row] - length[row] + COPIED_AT_ONCE)))
        sizes = length[row:end]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(at[row:end], sizes) + within] = source[np.repeat(start[row:end], sizes) + within]
        row = end


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(segments, first byte of each text, byte after it)."""
    texts = pc.replace_substring_regex(texts.cast(pa.large_string()).fill_null(""), CONTROL, r"\1\\\2\3")
    coded = roles.fill_null("").dictionary_encode()
    headers = [HEADER.format(quote(role, safe=" ")).encode() for role in coded.dictionary.to_pylist()]
    code = coded.indices.to_numpy()
    header_length = np.array([len(h) for h in headers], dtype=np.int64)
    header_start = np.cumsum(header_length) - header_length
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    length = np.diff(offsets)
    start = np.concatenate([[0], np.cumsum(header_length[code] + length + len(FOOTER))])
    text_at = start[:-1] + header_length[code]
    out = np.empty(start[-1], dtype=np.uint8)
    _copy(out, start[:-1], np.frombuffer(b"".join(headers), np.uint8), header_start[code], header_length[code])
    _copy(out, text_at, np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets[:-1], length)
    out[(text_at + length)[:, None] + np.arange(len(FOOTER))] = np.frombuffer(FOOTER.encode(), np.uint8)
    segments = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(start), pa.py_buffer(out))
    return segments, text_at - start[:-1], text_at - start[:-1] + length


def format_turns(df: DataFrame, role: str = "role", text: str = "text",
                 learned: str = "assistant") -> DataFrame:
    """Add ``segment``, ``loss_start`` and ``loss_end`` to each turn.

    The loss covers these bytes of the segment: the text of ``learned`` turns,
    nothing (0, 0) of others.  A null role or text counts as empty.
    """
    @F.arrow_udf("segment string, loss_start long, loss_end long")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for roles, texts in batches:
            if not len(roles):
                yield pa.array([], pa.struct([("segment", pa.string()), ("loss_start", pa.int64()),
                                              ("loss_end", pa.int64())]))
                continue
            segments, start, end = assemble(roles, texts)
            loss = pc.equal(roles, learned).fill_null(False).to_numpy(zero_copy_only=False)
            yield pa.StructArray.from_arrays(
                [segments.cast(pa.string()), pa.array(start * loss), pa.array(end * loss)],
                ["segment", "loss_start", "loss_end"])

    return with_results(df, run(F.col(role).cast("string"), F.col(text)),
                        ["segment", "loss_start", "loss_end"])


def unescape(text: str) -> str:
    return re.sub(ESCAPED, r"\1\2", text) if "\\" in text else text


def parse_segment(segment: str) -> tuple[str, str]:
    """(role, text) that a segment was made from."""
    match = SEGMENT.fullmatch(segment)
    if not match:
        raise ValueError(f"not a chat segment: {segment[:60]!r}")
    return unquote(match[1]), unescape(match[2])


def conversation_digests(turns: DataFrame, conversation: str = "conv_id",
                         turn: str = "turn") -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Turns are parsed again from their segments, in order of ``turn`` (repeated
    ones in order of their segment), and hashed as they stream by, so that a
    conversation of any length needs no more memory than a batch.
    """
    def finish(key, seen: dict) -> dict:
        return {"conv_id": key, "n_turns": seen["turns"], "turns_sha256": seen["all"].hexdigest(),
                "loss_chars": seen["loss_chars"], "loss_sha256": seen["loss"].hexdigest(),
                "formatted_chars": seen["chars"]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seen = None, None
        for batch in batches:
            done = []
            for conv, segment, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if seen is None or conv != key:
                    if seen is not None:
                        done.append(finish(key, seen))
                    key, seen = conv, {"turns": 0, "chars": 0, "loss_chars": 0,
                                       "all": hashlib.sha256(), "loss": hashlib.sha256()}
                role, text = parse_segment(segment)
                learned = unescape(segment.encode()[start:end].decode())
                seen["turns"] += 1
                seen["chars"] += len(segment)
                seen["loss_chars"] += len(learned)
                seen["all"].update(f"{role}\n{text}\n".encode())
                seen["loss"].update(learned.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if seen is not None:
            yield pa.RecordBatch.from_pylist([finish(key, seen)], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])
    ordered = turns.select(F.col(conversation).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
                           "segment", "loss_start", "loss_end") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment").drop("turn")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long")
