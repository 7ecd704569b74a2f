"""Text rules: token splitting and the blank test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as understood by the blank test: tab, LF, VT, FF, CR,
# U+001C..U+001F, space, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.  U+200B (zero-width space) is not whitespace.
BLANK_CHARACTERS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# Tokens split on runs of the six ASCII whitespace characters: space and
# these five control characters (tab, LF, VT, FF, CR).  Nothing else splits.
_TAB_LF_VT_FF_CR = "\t\n\x0b\x0c\r"


def tokens(content: Column) -> Column:
    """Split text on runs of ASCII whitespace, dropping empty pieces.

    The five control separators are first mapped to spaces, so the split is on
    a single literal character (no regular expression per record); the empty
    pieces that runs leave behind are then removed.  NULL text gives an empty
    array so that a record without content still passes the filter instead of
    being dropped by a NULL predicate.
    """
    spaced = F.translate(F.coalesce(content, F.lit("")), _TAB_LF_VT_FF_CR, " " * 5)
    return F.array_remove(F.split(spaced, " "), "")


def is_blank(content: Column) -> Column:
    """True for NULL, empty or whitespace-only text (whitespace deleted with a
    character mapping, which is cheaper than a regular expression)."""
    return content.isNull() | (F.translate(content, BLANK_CHARACTERS, "") == "")
