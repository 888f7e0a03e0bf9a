"""Unicode-aware string and number parsing that returns null on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, nullif, replace, split, when

# All characters removed by Unicode-aware stripping; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Java regex character classes for the same set and its complement.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column | str) -> Column:
    """Remove surrounding whitespace; ``trim`` alone would leave tabs, CR and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def tokens(stripped_text: Column | str) -> Column:
    """Split an already stripped string on runs of whitespace."""
    return split(stripped_text, f"{SPACE}+")


def is_integer(text: Column) -> Column:
    """Check whether the string is an optional sign followed by ASCII digits, of any magnitude."""
    return text.rlike(r"\A[+-]?[0-9]+\z")


def to_integer(text: Column) -> Column:
    """Parse the string as a 64-bit integer, returning null if it is invalid or out of range."""
    return when(is_integer(text), text.try_cast("bigint"))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return coalesce(nullif(text, lit("")), lit(default))


def replace_line_breaks(text: Column | str) -> Column:
    """Replace every CR and LF with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))
