"""Zstandard-compressed WARC archives: a writer and a reader.

An archive begins with a skippable frame that holds its compression dictionary;
every record after it is a frame of its own.  Payloads that occur more than once
are stored once, as a response; the other records are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ZSTD_FRAME = 0xFD2FB528
# Spark's text writer puts a separator after each record.  An empty skippable
# frame is one that readers of Zstandard pass over.
SEPARATOR = struct.pack("<II", SKIPPABLE[0], 0).decode("latin-1")
DICTIONARY_BYTES = 32_768
SAMPLE_RECORDS = 400

RECORD_ID = "urn:page:{}"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcError(ValueError):
    """An archive or a record that breaks the format."""


def _uri(url: str | None) -> str:
    """The URL with characters that a header line cannot hold percent-encoded."""
    return re.sub(rb"[\x00-\x20\x7f-\xff]", lambda m: b"%%%02X" % m[0][0],
                  (url or "about:blank").encode()).decode()


def build_record(page_id: int, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves the payload out."""
    head = HTTP_HEAD.format(len(payload)).encode()
    block = head if refers_to is not None else head + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID.format(page_id)}>", "WARC-Date": date,
        "WARC-Target-URI": _uri(url), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{RECORD_ID.format(refers_to)}>",
                    "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, first: bytes) -> dict[str, str]:
    start, *lines = data.split(b"\r\n")
    if not start.startswith(first):
        raise WarcError(f"expected {first!r}, found {start[:40]!r}")
    pairs = [line.decode().partition(":") for line in lines]
    if any(not colon for _, colon, _ in pairs):
        raise WarcError("a header line has no colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """Fields of one record, after checks of its headers, lengths and digest."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing or not gap:
        raise WarcError(f"incomplete headers, without {sorted(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise WarcError(f"the block has {len(rest) - 4} bytes, its header says {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    payload_bytes = int(_headers(http, b"HTTP/")["content-length"])
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = headers["warc-type"]
    if kind == "response":
        if len(payload) != payload_bytes:
            raise WarcError(f"the payload has {len(payload)} bytes, its header says {payload_bytes}")
        if digest and digest != sha1_base32(payload):
            raise WarcError("the payload does not match its digest")
    return {"record_id": headers["warc-record-id"].strip("<>"), "record_type": kind,
            "target_uri": headers.get("warc-target-uri"), "payload_bytes": payload_bytes,
            "payload_digest": digest, "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "payload": payload if kind == "response" else None}


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_frames(data: bytes) -> Iterator[bytes]:
    """Decode an archive frame by frame, with the dictionary from its first frame."""
    view, at, dictionary = memoryview(data), 0, None
    reader = zstd.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise WarcError("the archive ends inside a frame header")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if magic == DICTIONARY_FRAME and at == 0:
                dictionary = bytes(view[8:8 + size])
                if dictionary[:4] == struct.pack("<I", ZSTD_FRAME):
                    dictionary = zstd.ZstdDecompressor().decompressobj().decompress(dictionary)
                reader = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        frame, parts, step = reader.decompressobj(), [], 16_384
        while not frame.eof:
            if at >= len(view):
                raise WarcError("the archive ends inside a record")
            given = view[at:at + step]
            parts.append(frame.decompress(given))
            at += len(given) - len(frame.unused_data)
            step *= 2
        yield b"".join(parts)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal ``payload``, the largest ``page_id``.

    It is null for that page itself, for payloads that occur once and for those
    under ``least_bytes``.
    """
    pages = pages.withColumn("payload_key", F.sha2("payload", 256))
    repeated = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("payload_key")
                .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
                .where("copies > 1").drop("copies"))
    return pages.join(repeated, "payload_key", "left") \
        .withColumn("refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept"))) \
        .drop("payload_key", "kept")


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z",
                   least_bytes: int = 0) -> None:
    """Write a record per page (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Null html is an empty payload.  Each task writes one archive of its own, with
    a dictionary trained on its first records; Spark's writer commits it, so a
    task that runs again leaves no second copy.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            ids, urls, payloads, refers = (batch.column(i) for i in range(4))
            records = [build_record(i.as_py(), u.as_py(), p.as_py(), sha1_base32(p.as_py()), r.as_py(), date)
                       for i, u, p, r in zip(ids, urls, payloads, refers, strict=True)]
            frames = []
            if writer is None and records:
                writer = zstd.ZstdCompressor(level=3)
                try:
                    trained = zstd.train_dictionary(DICTIONARY_BYTES, records[:SAMPLE_RECORDS])
                except zstd.ZstdError:  # too few or too small records to learn from
                    trained = None
                if trained is not None:
                    writer = zstd.ZstdCompressor(level=3, dict_data=trained)
                    held = trained.as_bytes()
                    frames.append(struct.pack("<II", DICTIONARY_FRAME, len(held)) + held)
            frames += [writer.compress(record) for record in records]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = mark_revisits(pages.select("page_id", "url", payload.alias("payload")), least_bytes)
    (rows.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "frame binary")
     .select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).option("compression", "none")
     .option("maxRecordsPerFile", 0).text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder``; a broken record fails with ``WarcError``.

    Returns ``record_id, record_type, target_uri, payload_bytes, payload_digest,
    refers_to, payload``.  A revisit has the length and digest of its full payload
    but no payload.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for frame in read_frames(content.as_buffer()):
                    rows.append(parse_record(frame))
                    size += len(frame)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()),
                        ("target_uri", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.string()),
                        ("payload", pa.binary())])
    archives = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return archives.mapInArrow(run, "record_id string, record_type string, target_uri string, "
                               "payload_bytes long, payload_digest string, refers_to string, payload binary")
