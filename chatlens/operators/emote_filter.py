"""The emote filter: a message that holds any emote is dropped whole.

Matching is exact and case-sensitive per token (tokens split on runs of ASCII
whitespace); dictionary entries are matched as data, never as patterns.

Two physical plans give the same rows:

* **Set lookup (default).**  A dictionary of at most ``SET_LOOKUP_LIMIT`` names
  is checked with ``exists(tokens, t -> t IN (...))``, which Spark compiles to
  a hashed ``InSet``, with no join and no state.  The names become part of the
  plan, which the driver holds several times over, some 5 KB for each name; that
  is why the limit is low.
* **Join.**  Larger dictionaries: tokens are exploded with their record id,
  equi-joined with the dictionary by a shuffle (AQE splits it when a token is
  hot), and the records with a hit are left out.  Neither the names nor the hits
  are broadcast: their size is guessed far too low from compressed files, and
  they would all pass through the driver.

Per-channel dictionaries use the same two plans keyed by (channel, name).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.json import compute_once, string_field
from chatlens.functions.text import tokens as split_tokens
from chatlens.operators.messages import filter_content, parsed_message_columns, with_doc
from chatlens.sources.records import by_record, distinct_records

SET_LOOKUP_LIMIT = 10_000


@dataclass(frozen=True)
class Dictionary:
    """A flat or channel-scoped dictionary.

    ``names`` has an ``emote`` column; a ``channel`` column, when present,
    scopes a name to that channel (NULL channel: every channel).
    """

    names: DataFrame
    _collected: dict = field(default_factory=dict, compare=False, repr=False)

    @property
    def scoped(self) -> bool:
        return "channel" in self.names.columns

    def collect_if_small(self, limit: int | None = None):
        """(global names, scoped keys) on the driver, or None when the
        dictionary has more than ``limit`` entries.  Read once, however many
        micro-batches ask."""
        limit = SET_LOOKUP_LIMIT if limit is None else limit
        if limit not in self._collected:
            self._collected[limit] = self._collect(limit)
        return self._collected[limit]

    def _collect(self, limit: int):
        head = self.names.limit(limit + 1).collect()
        if len(head) > limit:
            return None
        if not self.scoped:
            return sorted({r["emote"] for r in head if r["emote"] is not None}), []
        global_names = sorted({r["emote"] for r in head
                               if r["channel"] is None and r["emote"] is not None})
        keys = sorted({scope_key_text(r["channel"], r["emote"]) for r in head
                       if r["channel"] is not None and r["emote"] is not None})
        return global_names, keys


def scope_key_text(channel: str, name: str) -> str:
    """Unambiguous (channel, name) key: the channel's length, a colon, the
    channel, then the name."""
    return f"{len(channel)}:{channel}{name}"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly.

    Dollar signs are escaped too: Spark would replace ``${...}`` in SQL text.
    """
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    escaped = re.sub(r"[\x00-\x1f\x7f$]", lambda m: "\\u%04x" % ord(m.group()), escaped)
    return "'" + escaped + "'"


def in_list_sql(expr: str, values) -> str:
    """``expr IN (...)`` as SQL text; Spark turns a long list into a hashed InSet.

    The list goes to the JVM as one piece of SQL text rather than one call per
    value, which matters for dictionaries of many thousands of names.
    """
    if not values:
        return "false"
    return f"{expr} IN ({', '.join(sql_string(v) for v in values)})"


def _match_sql(channel_col: str | None, global_names, keys) -> str:
    """SQL lambda body: is token ``t`` an emote (globally or for the channel)?"""
    checks = []
    if global_names:
        checks.append(in_list_sql("t", global_names))
    if keys and channel_col is not None:
        key = f"concat(cast(length({channel_col}) AS STRING), ':', {channel_col}, t)"
        checks.append(in_list_sql(key, keys))
    if not checks:
        return "false"
    return "coalesce(" + " OR ".join(checks) + ", false)"


def _set_predicate(tokens_col: str, channel_col: str | None, global_names, keys) -> Column:
    """True when some token is an emote, using hashed set lookups."""
    return F.expr(f"exists({tokens_col}, t -> {_match_sql(channel_col, global_names, keys)})")


def matching_tokens(tokens_col: str, names) -> Column:
    """The tokens (repeats kept) that equal one of ``names``."""
    return F.expr(f"filter({tokens_col}, t -> {_match_sql(None, names, [])})")


def prepare(records: DataFrame, channel_rule: str | None = None) -> DataFrame:
    """Records with ``_tokens`` (and ``_channel`` when a scope is used).

    ``channel_rule``: None (flat), "exact" (the value's channel string as is)
    or "lower" (lower-cased, as built dictionaries key channels by login).
    """
    docs = compute_once(with_doc(records), "_tokens", split_tokens(filter_content(F.col("_doc"), F.col("_text"))))
    if channel_rule is not None:
        channel = string_field(F.col("_doc"), "channel")
        docs = docs.withColumn("_channel", F.lower(channel) if channel_rule == "lower" else channel)
    return docs


def flag_emote_records(prepared: DataFrame, dictionary: Dictionary,
                       limit: int | None = None) -> DataFrame:
    """Add ``_has_emote`` to prepared records, choosing the plan by size."""
    small = dictionary.collect_if_small(limit)
    channel = "_channel" if "_channel" in prepared.columns else None
    if small is not None:
        global_names, keys = small
        return compute_once(prepared, "_has_emote",
                            _set_predicate("_tokens", channel, global_names, keys))
    hits = _join_hits(prepared, dictionary)
    return (prepared.join(hits.hint("shuffle_hash"), "record_id", "left")
                    .withColumn("_has_emote", F.coalesce(F.col("_hit"), F.lit(False)))
                    .drop("_hit"))


def _join_hits(prepared: DataFrame, dictionary: Dictionary) -> DataFrame:
    """record_id, _hit for every record with at least one emote token."""
    exploded = prepared.select("record_id", *(["_channel"] if "_channel" in prepared.columns else []),
                               F.explode(F.array_distinct("_tokens")).alias("_token"))
    names = dictionary.names
    if not dictionary.scoped:
        matched = exploded.join(names.select(F.col("emote").alias("_token")).distinct().hint("shuffle_hash"), "_token")
    else:
        everywhere = names.where(F.col("channel").isNull()).select(F.col("emote").alias("_token"))
        scoped = (names.where(F.col("channel").isNotNull())
                       .select(F.col("channel").alias("_channel"), F.col("emote").alias("_token")))
        matched = exploded.join(everywhere.distinct().hint("shuffle_hash"), "_token").select("record_id")
        if "_channel" in exploded.columns:
            matched = matched.unionByName(
                exploded.join(scoped.distinct().hint("shuffle_hash"), ["_channel", "_token"]).select("record_id"))
    return matched.select("record_id").distinct().withColumn("_hit", F.lit(True))


def drop_emote_messages(records: DataFrame, dictionary: Dictionary,
                        channel_rule: str | None = None,
                        columns=("record_id", "record_time", "value"),
                        set_lookup_limit: int | None = None) -> DataFrame:
    """Records without any emote token, unchanged, each record_id once.

    ``set_lookup_limit`` overrides the size up to which the set-lookup plan is
    used (the join plan beyond it).
    """
    flagged = flag_emote_records(prepare(by_record(records), channel_rule), dictionary, set_lookup_limit)
    kept = flagged.where(~F.col("_has_emote"))
    out = [c if c != "channel" else F.col("_channel").alias("channel") for c in columns]
    return distinct_records(kept.select(*out))


def kept_messages(records: DataFrame, dictionary: Dictionary,
                  set_lookup_limit: int | None = None, columns=("*",)) -> DataFrame:
    """Parsed messages (as ``parse_messages`` gives them) of the records the
    flat filter keeps; each record is parsed once for both steps.

    ``columns`` names those that are needed, message_id among them: the fewer there are,
    the less is held while copies are removed."""
    flagged = flag_emote_records(prepare(by_record(records)), dictionary, set_lookup_limit)
    rows = flagged.where(~F.col("_has_emote")).select(*parsed_message_columns(F.col("_doc")))
    return distinct_records(rows.select(*columns), "message_id")


def _joined_uses(rows: DataFrame, dictionary: Dictionary) -> DataFrame:
    """One row with ``emote`` for every token that is a name, by an equi-join."""
    names = dictionary.names.select("emote").where(F.col("emote").isNotNull()).distinct()
    return rows.withColumn("emote", F.explode("_tokens")).drop("_tokens").join(names, "emote")


def matched_emotes(records: DataFrame, dictionary: Dictionary, limit: int | None = None) -> DataFrame:
    """record_id, emotes (distinct, sorted), hits (matching tokens with repeats)
    for every record the flat filter drops."""
    small = dictionary.collect_if_small(limit)
    prepared = prepare(records)
    if small is None:
        uses = _joined_uses(distinct_records(prepared.select("record_id", "_tokens")), dictionary)
        return uses.groupBy("record_id").agg(F.array_sort(F.collect_set("emote")).alias("emotes"),
                                             F.count(F.lit(1)).alias("hits"))
    names, _ = small
    rows = (prepared.select("record_id", matching_tokens("_tokens", names).alias("_m"))
                    .where(F.size("_m") > 0)
                    .select("record_id", F.array_sort(F.array_distinct("_m")).alias("emotes"),
                            F.size("_m").cast("long").alias("hits")))
    return distinct_records(rows)


def filter_rate_by_channel(records: DataFrame, dictionary: Dictionary) -> DataFrame:
    """channel, records, kept, dropped, kept_share under the flat filter."""
    flagged = flag_emote_records(prepare(records), dictionary)
    per_record = distinct_records(flagged.select(
        "record_id", string_field(F.col("_doc"), "channel").alias("channel"),
        (~F.col("_has_emote")).alias("_kept")))
    return (per_record.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("_kept"), True)).alias("kept"))
            .withColumn("dropped", F.col("records") - F.col("kept"))
            .withColumn("kept_share", F.col("kept") / F.col("records")))


def emote_usage_counts(records: DataFrame, dictionary: Dictionary, limit: int | None = None) -> DataFrame:
    """channel, emote, messages, uses, chatters for every emote seen in chat."""
    small = dictionary.collect_if_small(limit)
    prepared = prepare(records)
    doc = F.col("_doc")
    if small is None:
        rows = distinct_records(prepared.select(
            "record_id", string_field(doc, "channel").alias("channel"),
            string_field(doc, "chatter_name").alias("chatter_name"), "_tokens"))
        return _joined_uses(rows, dictionary).groupBy("channel", "emote").agg(
            F.count_distinct("record_id").alias("messages"), F.count(F.lit(1)).alias("uses"),
            F.count_distinct("chatter_name").alias("chatters"))
    names, _ = small
    per_record = distinct_records(prepared.select(
        "record_id",
        string_field(doc, "channel").alias("channel"),
        string_field(doc, "chatter_name").alias("chatter_name"),
        matching_tokens("_tokens", names).alias("_m"))
        .where(F.size("_m") > 0))
    per_emote = per_record.select(
        "record_id", "channel", "chatter_name", "_m",
        F.explode(F.array_distinct("_m")).alias("emote"))
    per_emote = per_emote.withColumn("_uses", F.size(F.filter("_m", lambda t: t == F.col("emote"))))
    return (per_emote.groupBy("channel", "emote")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum("_uses").cast("long").alias("uses"),
                 F.count_distinct("chatter_name").alias("chatters")))
