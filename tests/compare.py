"""Row-set comparison of a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

TABLES = ("chat_records", "chat_events", "ingest_requests", "channel_lookups",
          "emote_payloads", "dictionary_files", "model_replies", "enriched_records")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df):
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    rows = rel.fetchall()
    names = [c for c in rel.columns]
    idx = [names.index(c) for c in columns]
    return normalize([tuple(r[i] for i in idx) for r in rows])


def assert_same(df, con, sql):
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n spark: {g}\n duck:  {w}"
