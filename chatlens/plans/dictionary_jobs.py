"""Jobs that build, publish and read emote dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import dictionary as D
from chatlens.session import new_work_dir
from chatlens.sinks import dictionary_store as store
from chatlens.sources.tables import read_table


def _lookups(spark, tables_dir):
    return read_table(spark, tables_dir, "channel_lookups")


def _payloads(spark, tables_dir):
    return read_table(spark, tables_dir, "emote_payloads")


def _files(spark, tables_dir):
    return read_table(spark, tables_dir, "dictionary_files")


def resolve_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.resolve_channels(_lookups(spark, tables_dir))


def channel_emotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.channel_emotes(_payloads(spark, tables_dir), D.resolve_channels(_lookups(spark, tables_dir)))


def global_emotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.global_emotes(_payloads(spark, tables_dir))


def third_party_emotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.third_party_emotes(_payloads(spark, tables_dir),
                                D.resolve_channels(_lookups(spark, tables_dir)))


def built_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.build_dictionary(_lookups(spark, tables_dir), _payloads(spark, tables_dir))


def build_emote_dictionary(spark: SparkSession, tables_dir: str,
                           target: str | None = None) -> DataFrame:
    """Build every looked-up channel's dictionary and publish it as a new
    immutable version; return the published rows (channel, emote)."""
    target = target or new_work_dir(spark, "dictionary")
    store.publish_dictionary(spark, built_dictionary(spark, tables_dir), target)
    return store.read_version(spark, target, store.latest_version(spark, target))


def flat_emote_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.flat_dictionary(built_dictionary(spark, tables_dir))


def publish_dictionary(spark: SparkSession, tables_dir: str,
                       target: str | None = None) -> DataFrame:
    """Publish the flat dictionary as a new version; one row version, emotes, body."""
    target = target or new_work_dir(spark, "dictionary")
    return store.publish_dictionary(spark, flat_emote_dictionary(spark, tables_dir), target)


def read_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_dictionary(_files(spark, tables_dir))


def latest_complete_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_complete_dictionary(_files(spark, tables_dir))


def dictionary_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dictionary_version_changes(_files(spark, tables_dir))


# Reference SQL (DuckDB dialect) over views named after the landed tables.

DICTIONARY_FILE_NAMES_SQL = """
SELECT file_id, channel, version, written_at,
  CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN
    list_distinct(list_transform(list_filter(json_extract(body, '$[*]'), lambda x: json_type(x) = 'VARCHAR'),
                                 lambda x: json_extract_string(x, '$'))) END END AS names
FROM dictionary_files
"""

LATEST_COMPLETE_DICTIONARY_SQL = f"""
WITH f AS ({DICTIONARY_FILE_NAMES_SQL})
SELECT channel, version, written_at, list_sort(names) AS emotes FROM f
WHERE names IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel ORDER BY version DESC, file_id DESC) = 1
"""

READ_DICTIONARY_SQL = f"""
WITH f AS ({DICTIONARY_FILE_NAMES_SQL})
SELECT file_id, channel, version, unnest(names) AS emote, true AS readable FROM f WHERE len(names) > 0
UNION ALL
SELECT file_id, channel, version, NULL, names IS NOT NULL FROM f WHERE names IS NULL OR len(names) = 0
"""

DICTIONARY_VERSION_CHANGES_SQL = f"""
WITH f AS ({DICTIONARY_FILE_NAMES_SQL}),
v AS (SELECT * FROM f WHERE names IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY channel, version ORDER BY file_id DESC) = 1),
p AS (SELECT channel, version, names,
             lag(version) OVER (PARTITION BY channel ORDER BY version) AS previous_version,
             coalesce(lag(names) OVER (PARTITION BY channel ORDER BY version), []) AS prev
      FROM v)
SELECT channel, version, previous_version,
       list_sort(list_filter(names, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(names, x))) AS removed
FROM p
"""

RESOLVE_CHANNELS_SQL = """
WITH lk AS (
  SELECT lower(login) AS channel, token_ok, status, body,
         CASE WHEN json_valid(body) THEN body END AS doc
  FROM channel_lookups
  QUALIFY row_number() OVER (PARTITION BY lower(login)
                             ORDER BY looked_up_at DESC, (status = 200) DESC NULLS LAST, status DESC NULLS LAST) = 1),
st AS (
  SELECT channel, doc,
    CASE WHEN NOT token_ok THEN 'token_error'
         WHEN status IS NULL OR status <> 200 OR doc IS NULL
              OR coalesce(json_type(doc, '$.data'), '') <> 'ARRAY' THEN 'api_error'
         WHEN json_array_length(doc, '$.data') = 0 THEN 'not_found'
         ELSE 'ok' END AS lookup_status
  FROM lk)
SELECT channel,
  CASE WHEN lookup_status = 'ok' THEN
    CASE json_type(doc, '$.data[0].id') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.data[0].id')
                                        WHEN 'NULL' THEN NULL
                                        ELSE json_extract(doc, '$.data[0].id')::VARCHAR END END AS channel_id,
  lookup_status
FROM st
"""

PROVIDER_NAMES_SQL = """
SELECT provider, channel_id,
  list_filter(list_transform(CASE provider WHEN 'third_party' THEN json_extract(doc, '$.emote_set.emotes[*]')
                                                   ELSE json_extract(doc, '$.data[*]') END,
                             lambda x: CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name') END),
              lambda n: n IS NOT NULL AND n <> '') AS names
FROM (
  SELECT provider, channel_id, status,
         CASE WHEN json_valid(body) THEN body END AS doc
  FROM emote_payloads
  QUALIFY row_number() OVER (PARTITION BY provider, channel_id ORDER BY fetched_at DESC, payload_id DESC) = 1)
WHERE status = 200 AND doc IS NOT NULL
  AND CASE provider WHEN 'third_party' THEN json_type(doc, '$.emote_set.emotes')
                    ELSE json_type(doc, '$.data') END = 'ARRAY'
"""

GLOBAL_EMOTES_SQL = f"""
WITH p AS ({PROVIDER_NAMES_SQL})
SELECT DISTINCT NULL::VARCHAR AS channel, unnest(names) AS emote FROM p WHERE provider = 'global'
"""


def _scoped_sql(provider: str) -> str:
    return f"""
WITH p AS ({PROVIDER_NAMES_SQL}), r AS ({RESOLVE_CHANNELS_SQL})
SELECT DISTINCT channel, emote FROM (
  SELECT r.channel, unnest(p.names) AS emote
  FROM p JOIN r ON p.channel_id = r.channel_id
  WHERE p.provider = '{provider}' AND r.lookup_status = 'ok')
"""


CHANNEL_EMOTES_SQL = _scoped_sql("channel")
THIRD_PARTY_EMOTES_SQL = _scoped_sql("third_party")

BUILT_DICTIONARY_SQL = f"""
SELECT * FROM ({GLOBAL_EMOTES_SQL})
UNION
SELECT * FROM ({CHANNEL_EMOTES_SQL})
UNION
SELECT * FROM ({THIRD_PARTY_EMOTES_SQL})
"""

FLAT_EMOTE_DICTIONARY_SQL = f"SELECT DISTINCT emote FROM ({BUILT_DICTIONARY_SQL})"

PUBLISH_DICTIONARY_SQL = f"""
SELECT 1::BIGINT AS version, count(*) AS emotes, to_json(list_sort(list(emote)))::VARCHAR AS body
FROM ({FLAT_EMOTE_DICTIONARY_SQL})
"""
