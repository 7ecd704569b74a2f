"""Emote dictionaries: building them from landed provider responses and
reading the published files.

Provider responses and dictionary files are small next to the chat itself,
but they still go through Spark aggregates (``max_by`` for "latest",
``explode`` for names) so that many channels and many refetches cost nothing
special.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.json import ARRAY_START, parse_any

# ---------------------------------------------------------------- JSON arrays


def string_elements(array_doc: Column) -> Column:
    """Distinct string elements of a VARIANT holding a JSON array, in order of
    first appearance; non-strings and JSON nulls are skipped."""
    items = F.variant_get(array_doc, "$", "array<variant>")
    strings = F.filter(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.array_distinct(F.transform(strings, lambda x: F.variant_get(x, "$", "string")))


def parse_array(text: Column) -> Column:
    """Parse JSON text and keep it only when it is a JSON array."""
    return F.when(text.rlike(ARRAY_START), parse_any(text))


def names_at(doc: Column, path: str) -> Column:
    """``name`` of every object in the array at ``path`` (NULL when the path is
    not an array of objects).  Names must be non-empty JSON strings."""
    items = F.try_variant_get(doc, path, "array<variant>")
    names = F.transform(items, lambda x: F.when(
        F.schema_of_variant(F.variant_get(x, "$.name", "variant")) == "STRING",
        F.variant_get(x, "$.name", "string")))
    return F.filter(names, lambda n: n.isNotNull() & (n != ""))


def is_array_at(doc: Column, path: str) -> Column:
    return F.coalesce(
        F.schema_of_variant(F.variant_get(doc, path, "variant")).startswith("ARRAY"), F.lit(False))


# ---------------------------------------------------------- published files


def read_dictionary(files: DataFrame) -> DataFrame:
    """file_id, channel, version, emote, readable: one row per distinct string
    name of each file; an unreadable file gives one row (NULL, false) and an
    empty array one row (NULL, true)."""
    parsed = files.select("file_id", "channel", "version",
                          parse_array(F.col("body")).alias("_doc"))
    return parsed.select(
        "file_id", "channel", "version",
        F.explode_outer(string_elements(F.col("_doc"))).alias("emote"),
        F.col("_doc").isNotNull().alias("readable"))


def readable_versions(files: DataFrame) -> DataFrame:
    """channel, version, file_id, written_at, names for every file whose body is
    a JSON array; when a channel has two files of one version the larger
    file_id counts."""
    parsed = (files.select("file_id", "channel", "version", "written_at",
                           parse_array(F.col("body")).alias("_doc"))
                   .where(F.col("_doc").isNotNull()))
    newest = (parsed.groupBy("channel", "version")
                    .agg(F.max_by(F.struct("file_id", "written_at", "_doc"),
                                  F.col("file_id")).alias("f")))
    return newest.select("channel", "version", "f.file_id", "f.written_at",
                         string_elements(F.col("f._doc")).alias("names"))


def latest_complete_dictionary(files: DataFrame) -> DataFrame:
    """channel, version, written_at, emotes (sorted): the newest readable
    version of each channel.  A cut-off (unparseable) file never wins, however
    new it is."""
    readable = files.select("file_id", "channel", "version", "written_at",
                            parse_array(F.col("body")).alias("_doc")).where(F.col("_doc").isNotNull())
    latest = (readable.groupBy("channel")
                      .agg(F.max_by(F.struct("version", "written_at", "_doc"),
                                    F.struct("version", "file_id")).alias("f")))
    return latest.select("channel", "f.version", "f.written_at",
                         F.array_sort(string_elements(F.col("f._doc"))).alias("emotes"))


def flat_names(latest: DataFrame) -> DataFrame:
    """emote: the union of every channel's current names, one row each."""
    return latest.select(F.explode("emotes").alias("emote")).distinct()


def scoped_names(latest: DataFrame) -> DataFrame:
    """channel, emote: each channel's current names."""
    return latest.select("channel", F.explode("emotes").alias("emote")).distinct()


def dictionary_version_changes(files: DataFrame) -> DataFrame:
    """channel, version, previous_version, added, removed for each readable
    version against the previous readable version of the same channel."""
    from pyspark.sql import Window

    versions = readable_versions(files)
    order = Window.partitionBy("channel").orderBy("version")
    previous = versions.withColumn("_prev", F.lag(F.struct("version", "names")).over(order))
    empty = F.array().cast("array<string>")
    prev_names = F.coalesce(F.col("_prev.names"), empty)
    return previous.select(
        "channel", "version", F.col("_prev.version").alias("previous_version"),
        F.array_sort(F.array_except("names", prev_names)).alias("added"),
        F.array_sort(F.array_except(prev_names, "names")).alias("removed"))


# ------------------------------------------------ building from provider data

LOOKUP_OK, NOT_FOUND, API_ERROR, TOKEN_ERROR = "ok", "not_found", "api_error", "token_error"


def resolve_channels(lookups: DataFrame) -> DataFrame:
    """channel (lower-cased login), channel_id, lookup_status.

    Only the latest lookup of a login counts (a tie prefers status 200, then
    the larger status).  channel_id is the first returned user's id, as text,
    and is set only when the status is ok.
    """
    ranked = lookups.select(
        F.lower("login").alias("channel"), "token_ok", "status", "body",
        F.struct("looked_up_at", (F.col("status") == 200).alias("is200"),
                 F.col("status").alias("st")).alias("_order"))
    latest = (ranked.groupBy("channel")
                    .agg(F.max_by(F.struct("token_ok", "status", "body"), F.col("_order")).alias("l"))
                    .select("channel", "l.*"))
    doc = parse_any(F.col("body"))
    has_data = is_array_at(doc, "$.data")
    size = F.size(F.try_variant_get(doc, "$.data", "array<variant>"))
    first_id = F.variant_get(doc, "$.data[0].id", "variant")
    first_id_text = (F.when(F.schema_of_variant(first_id) == "STRING",
                            F.variant_get(first_id, "$", "string"))
                      .when(F.schema_of_variant(first_id) != "VOID", F.to_json(first_id)))
    status = (F.when(~F.col("token_ok"), F.lit(TOKEN_ERROR))
               .when(F.col("status").isNull() | (F.col("status") != 200) | ~has_data, F.lit(API_ERROR))
               .when(size == 0, F.lit(NOT_FOUND))
               .otherwise(F.lit(LOOKUP_OK)))
    return (latest.select("channel", status.alias("lookup_status"),
                          first_id_text.alias("_id"))
                  .select("channel",
                          F.when(F.col("lookup_status") == LOOKUP_OK, F.col("_id")).alias("channel_id"),
                          "lookup_status"))


def latest_payloads(payloads: DataFrame, provider: str) -> DataFrame:
    """Latest payload per channel_id of one provider (tie: larger payload_id),
    with ``ok`` telling whether it may contribute names."""
    rows = payloads.where(F.col("provider") == provider)
    return (rows.groupBy("channel_id")
                .agg(F.max_by(F.struct("status", "body", "payload_id"),
                              F.struct("fetched_at", "payload_id")).alias("p"))
                .select("channel_id", "p.status", "p.body"))


def _provider_names(payloads: DataFrame, provider: str, path: str) -> DataFrame:
    latest = latest_payloads(payloads, provider)
    doc = parse_any(F.col("body"))
    usable = (F.col("status") == 200) & is_array_at(doc, path)
    return (latest.where(usable)
                  .select("channel_id", F.explode(names_at(doc, path)).alias("emote")))


def global_emotes(payloads: DataFrame) -> DataFrame:
    """channel (NULL: every channel), emote from the latest global list."""
    names = _provider_names(payloads, "global", "$.data")
    return names.select(F.lit(None).cast("string").alias("channel"), "emote").distinct()


def _scoped(payloads: DataFrame, channels: DataFrame, provider: str, path: str) -> DataFrame:
    names = _provider_names(payloads, provider, path)
    resolved = channels.where(F.col("lookup_status") == LOOKUP_OK).select("channel", "channel_id")
    return names.join(resolved, "channel_id").select("channel", "emote").distinct()


def channel_emotes(payloads: DataFrame, channels: DataFrame) -> DataFrame:
    """channel, emote from each resolved channel's latest own emote list."""
    return _scoped(payloads, channels, "channel", "$.data")


def third_party_emotes(payloads: DataFrame, channels: DataFrame) -> DataFrame:
    """channel, emote from each resolved channel's latest third-party list."""
    return _scoped(payloads, channels, "third_party", "$.emote_set.emotes")


def build_dictionary(lookups: DataFrame, payloads: DataFrame) -> DataFrame:
    """channel, emote: global names (channel NULL) plus every resolved channel's
    own and third-party names, distinct."""
    channels = resolve_channels(lookups)
    return (global_emotes(payloads)
            .unionByName(channel_emotes(payloads, channels))
            .unionByName(third_party_emotes(payloads, channels))
            .distinct())


def flat_dictionary(dictionary: DataFrame) -> DataFrame:
    """emote: one row per distinct name, whatever its channel."""
    return dictionary.select("emote").distinct()
