"""Strictly typed access to JSON text.

Spark's ``from_json`` turns any JSON value into a string field and
``get_json_object`` hides whether a value was quoted.  The chat wire formats
need to tell ``"true"`` from ``true`` and ``42`` from ``"42"``, so documents are
parsed once into a VARIANT and each field is read only when its JSON type is
the expected one.  Everything here stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def path_of(key: str) -> str:
    """JSON path of a top-level key (bracket form for keys such as @timestamp)."""
    if key.replace("_", "").isalnum():
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"


def parse_any(text: Column) -> Column:
    """Parse JSON text into a VARIANT; invalid text gives NULL.

    Spark's parser stops at the end of the first value and ignores what follows.
    Inside an array with an element of our own after it, the text must be one
    value, or that element would not come second and last.
    """
    held = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    alone = F.filter(F.array(held), lambda a: (F.try_variant_get(a, "$[1]", "string") == "end")
                     & F.variant_get(a, "$[2]", "variant").isNull())
    return F.variant_get(F.get(alone, 0), "$[0]", "variant")


# Valid JSON text is an object exactly when its first non-blank character is
# an opening brace; testing the text is cheaper than describing the document.
OBJECT_START = r"^[ \t\n\r]*\{"
ARRAY_START = r"^[ \t\n\r]*\["


def object_or_null(doc: Column, text: Column) -> Column:
    """Keep a parsed document only when its top level is a JSON object."""
    return F.when(text.rlike(OBJECT_START), doc)


def parse_object(text: Column) -> Column:
    """Parse JSON text and keep it only when it is one JSON object."""
    return object_or_null(parse_any(text), text)


def json_type(doc: Column, key: str) -> Column:
    """Type name of a top-level member: STRING, BOOLEAN, BIGINT, DECIMAL(p,s),
    DOUBLE, OBJECT<..>, ARRAY<..>, VOID (JSON null), or NULL when absent."""
    return F.schema_of_variant(F.variant_get(doc, path_of(key), "variant"))


def is_numeric_type(type_name: Column) -> Column:
    return type_name.isin(*NUMERIC_TYPES) | type_name.startswith("DECIMAL")


def string_field(doc: Column, key: str) -> Column:
    """The member's text when it is a JSON string, else NULL."""
    return F.when(json_type(doc, key) == "STRING",
                  F.variant_get(doc, path_of(key), "string"))


def boolean_field(doc: Column, key: str) -> Column:
    """The member when it is a JSON true/false, else NULL."""
    return F.when(json_type(doc, key) == "BOOLEAN",
                  F.variant_get(doc, path_of(key), "boolean"))


def number_field(doc: Column, key: str) -> Column:
    """The member as a double when it is a JSON number, else NULL."""
    return F.when(is_numeric_type(json_type(doc, key)),
                  F.try_variant_get(doc, path_of(key), "double"))


# An array or object inside of another.
NESTED = r"[\[{][^\[{]*[\[{]"
JSON_PARTS = r"""\\.|["\[\]{}]|[^\\"\[\]{}]+"""


def without_nested(text: Column) -> Column:
    """The text of a JSON object without the arrays and objects in it."""
    def step(seen: Column, part: Column) -> Column:
        opens, closes = part.isin("{", "["), part.isin("}", "]")
        depth = seen.depth + F.when(seen.quoted, 0).when(opens, 1).when(closes, -1).otherwise(0)
        return F.struct(depth.alias("depth"), ((part == '"') != seen.quoted).alias("quoted"),
                        F.concat(seen.text, F.when(F.greatest(depth, seen.depth) <= 1, part).otherwise("")).alias("text"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("quoted"), F.lit("").alias("text"))
    parts = F.regexp_extract_all(text, F.lit(JSON_PARTS), F.lit(0))
    return F.when(text.rlike(NESTED), F.aggregate(parts, start, step, lambda seen: seen.text)).otherwise(text)


def number_text(doc: Column, text: Column, key: str) -> Column:
    """A top-level JSON number exactly as ``text``, the source of ``doc``, writes it.

    A parsed number has lost its form (``1e3``, ``0.50``), so the digits are taken
    from the text, where they stand for the parsed value.
    """
    value = F.try_variant_get(doc, path_of(key), "double")
    written = F.regexp_extract_all(without_nested(text), F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda number: number.try_cast("double") == value)
    return F.coalesce(F.get(same, F.size(same) - 1), F.to_json(F.variant_get(doc, path_of(key), "variant")))


def scalar_text(doc: Column, text: Column, key: str) -> Column:
    """Strings as they are; numbers and booleans as their JSON text; else NULL."""
    kind = json_type(doc, key)
    return (F.when(kind == "STRING", F.variant_get(doc, path_of(key), "string"))
            .when(kind == "BOOLEAN", F.to_json(F.variant_get(doc, path_of(key), "variant")))
            .when(is_numeric_type(kind), number_text(doc, text, key)))


def compute_once(df, name: str, expr: Column):
    """Add column ``name`` = ``expr``, evaluated once per row.

    Catalyst pushes a filter below a projection by copying the projected
    expression into the filter, so a later ``where`` on a parsed field would
    parse every record again (once per field it tests).  A generator's output
    is never copied that way: producing the value by exploding a one-element
    array keeps the parse in one place while filters still run early.

    The value is a column of its own first.  Spark counts a column that a generator
    adds as nothing, but takes its width off when it is dropped again; all chat would
    then look small enough to broadcast.
    """
    held = f"_{name}_held"
    return df.withColumn(held, expr).select(
        *[F.col(f"`{c}`") for c in df.columns], F.explode(F.array(held)).alias(name))
