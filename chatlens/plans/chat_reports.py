"""Jobs over the raw chat topic: decoding, parsing, quarantine, emote filter
reports and model-call sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.text import is_blank
from chatlens.operators import dictionary as D
from chatlens.operators import emote_filter as EF
from chatlens.operators import messages as M
from chatlens.operators import stale_filter
from chatlens.operators.scoring import default_blank as blank_defaults
from chatlens.session import new_work_dir
from chatlens.sinks import write_version
from chatlens.sources.records import decode_records as decode
from chatlens.sources.tables import read_table


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_records")


def flat_dictionary_from_files(spark: SparkSession, tables_dir: str) -> EF.Dictionary:
    """The flat dictionary: every channel's newest readable version, united."""
    latest = D.latest_complete_dictionary(read_table(spark, tables_dir, "dictionary_files"))
    return EF.Dictionary(D.flat_names(latest))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode(records(spark, tables_dir))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.parse_messages(records(spark, tables_dir))


def extract_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.extract_content(records(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.tokenize(records(spark, tables_dir))


def quarantine_malformed_records(spark: SparkSession, tables_dir: str,
                                 target: str | None = None) -> DataFrame:
    """Write the quarantined records to their own table and return it.

    The emote filter and the rest of the pipeline still receive these records;
    this table only sets them aside for inspection.
    """
    target = target or new_work_dir(spark, "quarantine")
    return write_version(M.quarantine_malformed_records(records(spark, tables_dir)), target)


def arrival_lag_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.arrival_lag_by_channel(M.parse_messages(records(spark, tables_dir)))


def default_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blank_defaults(M.parse_messages(records(spark, tables_dir)))


def emote_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_id, record_time, value of records without a flat-dictionary emote."""
    return EF.drop_emote_messages(records(spark, tables_dir),
                                  flat_dictionary_from_files(spark, tables_dir))


def drop_emote_messages_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = D.latest_complete_dictionary(read_table(spark, tables_dir, "dictionary_files"))
    return EF.drop_emote_messages(records(spark, tables_dir), EF.Dictionary(D.scoped_names(latest)),
                                  channel_rule="exact", columns=("record_id", "value"))


def matched_emotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EF.matched_emotes(records(spark, tables_dir), flat_dictionary_from_files(spark, tables_dir))


def emote_filter_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EF.filter_rate_by_channel(records(spark, tables_dir),
                                     flat_dictionary_from_files(spark, tables_dir))


def emote_usage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EF.emote_usage_counts(records(spark, tables_dir),
                                 flat_dictionary_from_files(spark, tables_dir))


def model_call_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: kept records, non-blank ones and distinct non-blank texts,
    the number of model calls when each distinct text is scored once."""
    parsed = EF.kept_messages(records(spark, tables_dir), flat_dictionary_from_files(spark, tables_dir),
                              columns=("message_id", "channel", "content"))
    non_blank = ~is_blank(F.col("content"))
    return (parsed.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("kept"),
                 F.count(F.when(non_blank, True)).alias("non_blank"),
                 F.count_distinct(F.when(non_blank, F.col("content"))).alias("distinct_texts")))


def filter_by_built_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw chat filtered with the dictionary built from landed lookups and
    payloads: global names for every record, channel names for their channel."""
    built = D.build_dictionary(read_table(spark, tables_dir, "channel_lookups"),
                               read_table(spark, tables_dir, "emote_payloads"))
    return EF.drop_emote_messages(records(spark, tables_dir), EF.Dictionary(built),
                                  channel_rule="lower", columns=("record_id", "channel", "value"))


def stale_filter_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that the filter would now drop or restore, as their channel's dictionary
    has changed since they arrived."""
    return stale_filter.stale_decisions(records(spark, tables_dir), read_table(spark, tables_dir, "dictionary_files"))


# Reference SQL (DuckDB dialect) over views named after the landed tables.

CHAT_DOCS_SQL = """
SELECT record_id, record_time, value, txt,
       CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS v
FROM (SELECT DISTINCT record_id, record_time, value, decode(value) AS txt FROM chat_records)
"""

_FILTER_CONTENT = """coalesce(CASE json_type(v, '$.content')
    WHEN 'VARCHAR' THEN json_extract_string(v, '$.content')
    WHEN 'BOOLEAN' THEN json_extract(v, '$.content')::VARCHAR
    WHEN 'BIGINT' THEN json_extract(v, '$.content')::VARCHAR
    WHEN 'UBIGINT' THEN json_extract(v, '$.content')::VARCHAR
    WHEN 'DOUBLE' THEN json_extract(v, '$.content')::VARCHAR END, '')"""

_TOKENS = r"list_filter(regexp_split_to_array({0}, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')"

CHAT_TOKENS_SQL = f"""
SELECT *, {_TOKENS.format(_FILTER_CONTENT)} AS tokens,
       CASE WHEN json_type(v, '$.channel') = 'VARCHAR' THEN json_extract_string(v, '$.channel') END AS channel,
       CASE WHEN json_type(v, '$.chatter_name') = 'VARCHAR' THEN json_extract_string(v, '$.chatter_name') END AS chatter_name
FROM ({CHAT_DOCS_SQL})
"""

_STR = "CASE WHEN json_type(v, '$.{0}') = 'VARCHAR' THEN json_extract_string(v, '$.{0}') END"
_BOOL = "CASE WHEN json_type(v, '$.{0}') = 'BOOLEAN' THEN json_extract(v, '$.{0}')::BOOLEAN END"

PARSED_MESSAGES_SQL = f"""
SELECT record_id AS message_id, {_STR.format('channel')} AS channel,
       {_STR.format('chatter_name')} AS chatter_name,
       {_BOOL.format('is_broadcaster')} AS is_broadcaster, {_BOOL.format('is_mod')} AS is_mod,
       {_BOOL.format('is_subscriber')} AS is_subscriber, {_BOOL.format('is_vip')} AS is_vip,
       {_STR.format('content')} AS content, record_time AS timestamp,
       try_strptime({_STR.format('timestamp')}, '%d-%m-%Y %H:%M:%S')::TIMESTAMPTZ AS sent_at,
       v IS NULL AS malformed
FROM ({CHAT_DOCS_SQL})
"""

_BLANK = (r"(content IS NULL OR regexp_full_match(content, '[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}"
          r"\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))")

DECODE_RECORDS_SQL = """
SELECT DISTINCT record_id AS message_id, decode(value) AS value, record_time AS timestamp FROM chat_records
"""

EXTRACT_CONTENT_SQL = f"SELECT record_id, {_FILTER_CONTENT} AS content FROM ({CHAT_DOCS_SQL})"

TOKENIZE_SQL = f"SELECT record_id, tokens FROM ({CHAT_TOKENS_SQL})"

DEFAULT_BLANK_SQL = f"""
SELECT message_id, {_BLANK} AS blank,
       CASE WHEN {_BLANK} THEN 0.0::DOUBLE END AS sentiment,
       CASE WHEN {_BLANK} THEN 'neutral' END AS emotion
FROM ({PARSED_MESSAGES_SQL})
"""

ARRIVAL_LAG_BY_CHANNEL_SQL = f"""
SELECT channel, count(*) AS records, count(sent_at) AS timed,
       count(*) FILTER (WHERE epoch(timestamp) - epoch(sent_at) > 900) AS late,
       max(epoch(timestamp) - epoch(sent_at)) AS max_lag_seconds
FROM ({PARSED_MESSAGES_SQL}) GROUP BY channel
"""

QUARANTINE_MALFORMED_RECORDS_SQL = f"""
SELECT record_id, reason, value FROM (
  SELECT record_id, txt AS value,
    CASE WHEN txt IS NULL THEN 'null_value'
         WHEN v IS NULL THEN 'not_object'
         WHEN json_type(v, '$.content') IS NULL OR json_type(v, '$.content') = 'NULL' THEN 'no_content'
         WHEN json_type(v, '$.content') <> 'VARCHAR'
              OR coalesce(json_type(v, '$.channel'), 'VARCHAR') <> 'VARCHAR'
              OR coalesce(json_type(v, '$.chatter_name'), 'VARCHAR') <> 'VARCHAR'
              OR coalesce(json_type(v, '$.timestamp'), 'VARCHAR') <> 'VARCHAR'
              OR coalesce(json_type(v, '$.is_broadcaster'), 'BOOLEAN') <> 'BOOLEAN'
              OR coalesce(json_type(v, '$.is_mod'), 'BOOLEAN') <> 'BOOLEAN'
              OR coalesce(json_type(v, '$.is_subscriber'), 'BOOLEAN') <> 'BOOLEAN'
              OR coalesce(json_type(v, '$.is_vip'), 'BOOLEAN') <> 'BOOLEAN' THEN 'bad_type'
         WHEN json_type(v, '$.timestamp') = 'VARCHAR'
              AND try_strptime(json_extract_string(v, '$.timestamp'), '%d-%m-%Y %H:%M:%S') IS NULL THEN 'bad_timestamp'
    END AS reason
  FROM ({CHAT_DOCS_SQL}))
WHERE reason IS NOT NULL
"""


def _with_flat(body: str) -> str:
    from chatlens.plans.dictionary_jobs import LATEST_COMPLETE_DICTIONARY_SQL
    return f"""WITH latest AS ({LATEST_COMPLETE_DICTIONARY_SQL}),
flat AS (SELECT coalesce(list(DISTINCT e), []) AS names FROM (SELECT unnest(emotes) AS e FROM latest)),
t AS ({CHAT_TOKENS_SQL})
{body}"""


EMOTE_FILTER_SQL = _with_flat("""
SELECT record_id, record_time, value FROM t, flat WHERE NOT list_has_any(tokens, names)""")

MATCHED_EMOTES_SQL = _with_flat("""
SELECT record_id, list_sort(list_distinct(m)) AS emotes, len(m)::BIGINT AS hits FROM (
  SELECT record_id, list_filter(tokens, lambda x: list_contains(names, x)) AS m FROM t, flat)
WHERE len(m) > 0""")

EMOTE_FILTER_RATE_BY_CHANNEL_SQL = _with_flat("""
SELECT channel, count(*) AS records, count(*) FILTER (WHERE kept) AS kept,
       count(*) - count(*) FILTER (WHERE kept) AS dropped,
       count(*) FILTER (WHERE kept) / count(*) AS kept_share
FROM (SELECT channel, NOT list_has_any(tokens, names) AS kept FROM t, flat) GROUP BY channel""")

EMOTE_USAGE_COUNTS_SQL = _with_flat("""
SELECT channel, emote, count(*) AS messages, sum(uses)::BIGINT AS uses,
       count(DISTINCT chatter_name) AS chatters FROM (
  SELECT channel, chatter_name, emote, len(list_filter(m, lambda x: x = emote)) AS uses FROM (
    SELECT channel, chatter_name, m, unnest(list_distinct(m)) AS emote FROM (
      SELECT channel, chatter_name, list_filter(tokens, lambda x: list_contains(names, x)) AS m FROM t, flat)))
GROUP BY channel, emote""")

MODEL_CALL_ESTIMATE_SQL = _with_flat(f"""
, kept AS (SELECT record_id FROM t, flat WHERE NOT list_has_any(tokens, names)),
pm AS ({PARSED_MESSAGES_SQL})
SELECT channel, count(*) AS kept, count(*) FILTER (WHERE NOT {_BLANK}) AS non_blank,
       count(DISTINCT CASE WHEN NOT {_BLANK} THEN content END) AS distinct_texts
FROM pm JOIN kept ON pm.message_id = kept.record_id GROUP BY channel""")

DROP_EMOTE_MESSAGES_PER_CHANNEL_SQL = _with_flat("""
SELECT t.record_id, t.value FROM t LEFT JOIN latest ON latest.channel = t.channel
WHERE NOT coalesce(list_has_any(t.tokens, latest.emotes), false)""")


def _filter_by_built_sql() -> str:
    from chatlens.plans.dictionary_jobs import BUILT_DICTIONARY_SQL
    return f"""
WITH b AS ({BUILT_DICTIONARY_SQL}),
g AS (SELECT coalesce(list(emote), []) AS names FROM b WHERE channel IS NULL),
s AS (SELECT channel, list(emote) AS names FROM b WHERE channel IS NOT NULL GROUP BY channel),
t AS ({CHAT_TOKENS_SQL})
SELECT t.record_id, lower(t.channel) AS channel, t.value
FROM t CROSS JOIN g LEFT JOIN s ON s.channel = lower(t.channel)
WHERE NOT list_has_any(t.tokens, g.names) AND NOT coalesce(list_has_any(t.tokens, s.names), false)
"""


FILTER_BY_BUILT_DICTIONARY_SQL = _filter_by_built_sql()


# Every message against every version of its channel.
STALE_FILTER_DECISIONS_SQL = f"""
WITH f AS (
  SELECT channel, version, file_id, written_at,
         list_transform(list_filter(CAST(body AS JSON[]), lambda x: json_type(x) = 'VARCHAR'),
                        lambda x: json_extract_string(x, '$')) AS names
  FROM dictionary_files
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
t AS (SELECT record_id, record_time, channel, tokens FROM ({CHAT_TOKENS_SQL}) WHERE channel IS NOT NULL),
j AS (SELECT record_id, any_value(t.channel) AS channel, any_value(tokens) AS tokens,
             arg_max(version, (version, file_id)) FILTER (WHERE written_at <= record_time) AS version_then,
             arg_max(names, (version, file_id)) FILTER (WHERE written_at <= record_time) AS names_then,
             arg_max(version, (version, file_id)) AS version_now, arg_max(names, (version, file_id)) AS names_now
      FROM t JOIN f ON t.channel = f.channel GROUP BY record_id),
d AS (SELECT *, coalesce(list_has_any(tokens, names_then), false) AS dropped_then,
             coalesce(list_has_any(tokens, names_now), false) AS dropped_now FROM j)
SELECT record_id, channel, version_then, version_now, CASE WHEN dropped_now THEN 'drop' ELSE 'restore' END AS change
FROM d WHERE dropped_then <> dropped_now
"""
