"""The enriched topic read back into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.json import (boolean_field, compute_once, number_field, parse_object,
                                     string_field)
from chatlens.functions.time import parse_iso_instant
from chatlens.sources.records import distinct_records

# Wire order of the enriched JSON value.
ENRICHED_FIELDS = ("is_subscriber", "is_mod", "channel", "content", "chatter_name",
                   "is_vip", "is_broadcaster", "timestamp", "sentiment", "emotion")
BOOLEAN_FIELDS = ("is_subscriber", "is_mod", "is_vip", "is_broadcaster")
STRING_FIELDS = ("channel", "content", "chatter_name", "emotion")

ENRICHED_COLUMNS = ("message_id", "record_time") + ENRICHED_FIELDS


def enriched_columns_from(doc):
    """Typed enriched fields from a parsed value, in wire order."""
    columns = []
    for name in ENRICHED_FIELDS:
        if name in BOOLEAN_FIELDS:
            columns.append(boolean_field(doc, name).alias(name))
        elif name in STRING_FIELDS:
            columns.append(string_field(doc, name).alias(name))
        elif name == "sentiment":
            columns.append(number_field(doc, name).alias(name))
        else:
            columns.append(parse_iso_instant(string_field(doc, name)).alias(name))
    return columns


def parse_enriched(records: DataFrame) -> DataFrame:
    """(record_id, record_time, value) -> message_id, record_time, ten typed fields.

    Booleans only from JSON booleans, strings only from JSON strings, the score
    only from a JSON number, the time only from ISO text with a zone.  Absent
    and mistyped members are NULL; out-of-range scores and unknown labels are
    returned as they are.
    """
    ids = records.select(F.col("record_id").alias("message_id"), "record_time", "value")
    docs = compute_once(ids, "_doc", parse_object(F.col("value").cast("string")))
    return docs.select("message_id", "record_time", *enriched_columns_from(F.col("_doc")))


def read_enriched(enriched_records: DataFrame, columns=None) -> DataFrame:
    """Each distinct record_id once, typed.

    ``columns`` limits the parsed fields to those a job needs; the dedupe then
    shuffles only message_id and those fields.  A value repeated under another
    record_id (a replay) is another row; see ``dedupe_enriched_replays``.
    """
    typed = parse_enriched(enriched_records)
    if columns is not None:
        typed = typed.select("message_id", *[c for c in columns if c != "message_id"])
    return distinct_records(typed, "message_id")


# The same rows in SQL over a view named enriched_records (DuckDB dialect).
# JSON member types are checked the same way: strings from strings, booleans
# from booleans, the score from numbers, the time from ISO text with a zone.
TYPED_ENRICHED_SQL = """
SELECT record_id AS message_id, record_time,
  CASE WHEN json_type(v, '$.is_subscriber') = 'BOOLEAN' THEN json_extract(v, '$.is_subscriber')::BOOLEAN END AS is_subscriber,
  CASE WHEN json_type(v, '$.is_mod') = 'BOOLEAN' THEN json_extract(v, '$.is_mod')::BOOLEAN END AS is_mod,
  CASE WHEN json_type(v, '$.channel') = 'VARCHAR' THEN json_extract_string(v, '$.channel') END AS channel,
  CASE WHEN json_type(v, '$.content') = 'VARCHAR' THEN json_extract_string(v, '$.content') END AS content,
  CASE WHEN json_type(v, '$.chatter_name') = 'VARCHAR' THEN json_extract_string(v, '$.chatter_name') END AS chatter_name,
  CASE WHEN json_type(v, '$.is_vip') = 'BOOLEAN' THEN json_extract(v, '$.is_vip')::BOOLEAN END AS is_vip,
  CASE WHEN json_type(v, '$.is_broadcaster') = 'BOOLEAN' THEN json_extract(v, '$.is_broadcaster')::BOOLEAN END AS is_broadcaster,
  CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(replace(json_extract_string(v, '$.timestamp'), 'Z', '+00:00'),
       ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END AS timestamp,
  CASE WHEN json_type(v, '$.sentiment') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.sentiment')::DOUBLE END AS sentiment,
  CASE WHEN json_type(v, '$.emotion') = 'VARCHAR' THEN json_extract_string(v, '$.emotion') END AS emotion
FROM (
  SELECT record_id, record_time,
         CASE WHEN json_valid(decode(value)) THEN CASE WHEN json_type(decode(value)) = 'OBJECT' THEN decode(value) END END AS v
  FROM ({source})
)
"""

ENRICHED_ROWS_SQL = TYPED_ENRICHED_SQL.format(
    source="SELECT DISTINCT record_id, record_time, value FROM enriched_records")
