"""Document fingerprints from chains of content words that follow common words.

Running text is full of common words; junk, menus and word lists are not.  Each
common word anchors a signature: itself and the two content words that come next.
Where content words follow each other without a common word, each pair of them is
a signature too, so word lists and parts of them have fingerprints as well.
The set of a document's signatures is its fingerprint, and two fingerprints are
as alike as the Jaccard similarity of their sets.  Everything is an expression of
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most common words of English, French, German and Spanish.
ANCHORS = ("the of and to in is that it was for on are with as at by this from "
           "le la les de des et en un une est que dans du pour sur au "
           "der die das und ist von zu den mit ein eine im nicht auf "
           "el los las y por con del una se no es").split()
SIGNATURE = 8  # hexadecimal digits of one signature in a fingerprint


def with_signatures(df: DataFrame, text: str = "text", into: str = "signatures") -> DataFrame:
    """Add the distinct signature hashes of a text in ascending order (array of int).

    A signature is a common word with the two content words that follow it, or a
    pair of neighbouring words without a common word before either.  Which of them
    a place in the text has depends on the words there alone, so equal passages have
    equal signatures whatever stands around them.  A text without words has a
    signature of all it holds.  A null text counts as empty.
    """
    words, chain = (f"_{into}_{part}" for part in ("words", "chain"))
    anchors = "|".join(dict.fromkeys(ANCHORS))
    # Each step is a column of its own, so that it is computed once a row.
    steps = df.withColumn(words, F.trim(F.regexp_replace(
        F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+", " ")))
    # Tie each common word to the word after it: what is left are content words.
    steps = steps.withColumn(chain, F.split(
        F.regexp_replace(words, rf"(?<![^ ])({anchors}) ", "$1_"), " "))
    found = F.array_sort(F.array_distinct(F.filter(F.zip_with(
        chain, F.slice(chain, 2, 1 << 30),
        lambda word, after: F.when(word.contains("_"), F.hash(word, F.substring_index(after, "_", -1)))
        .when(after.isNull() & (F.size(chain) > 1), None)
        .when(after.isNull() | ~after.contains("_"), F.hash(word, after))),
        lambda signature: signature.isNotNull())))
    return steps.withColumn(into, F.when(F.col(words) == "", F.array(F.hash(F.coalesce(F.col(text), F.lit("")))))
                            .otherwise(found)).drop(words, chain)


def fingerprint(found: Column) -> Column:
    """The signatures as one string, of equal length for each signature."""
    return F.array_join(F.transform(found, lambda h: F.lpad(
        F.lower(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), SIGNATURE, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two signature sets; that of two empty ones is 0."""
    shared = F.size(F.array_intersect(one, other))
    return shared / F.greatest(F.size(one) + F.size(other) - shared, F.lit(1))
