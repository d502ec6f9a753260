"""String column functions shared by the sheet, lookup and question jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What Python's str.strip() removes: every Unicode white-space character and
# the information separators U+001C..U+001F. Spark's trim() only removes
# spaces unless it is given the characters.
_EDGE_SPACE = (
    "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B))))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_INNER_SPACE = r"(?U)[\s\x1c-\x1f]+"


def strip(col: Column) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.btrim(col, F.lit(_EDGE_SPACE))


def normalize_key(col: Column) -> Column:
    """Join key for country names: text, stripped and lower-cased.

    Accents and aliases are not folded, and a white-space-only name
    becomes the empty string.
    """
    return F.lower(strip(col.cast("string")))


def fold_question(col: Column) -> Column:
    """Case- and spacing-insensitive form of a question.

    Lower-cases the text and collapses every inner run of white space to a
    single space; the input is expected to be stripped already.
    """
    return F.regexp_replace(F.lower(col), _INNER_SPACE, " ")
