"""Grammar and parsers for the whitespace-stripped lines of a product dump.

::

    Id: 17
    ASIN: 0123456789
      title: Rivers and Roads
      group: Book
      salesrank: 500
      similar: 2  B000000001  B000000002
       |Books[1]|Travel[2]
        2019-4-9  customer: C1  rating: 5  votes: 3  helpful: 2
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    expr,
    lit,
    regexp_replace,
    split,
    split_part,
    transform,
    when,
)

from shelfscope.functions.text import NON_SPACE, SPACE, strip, tokens

# Case-sensitive line prefixes of the dump format. A line with none of them may be a review.
ID = "Id:"
ASIN = "ASIN:"
TITLE = "title:"
GROUP = "group:"
SALESRANK = "salesrank:"
SIMILAR = "similar:"
PATH = "|"
FIELD_LABELS = (ID, ASIN, TITLE, GROUP, SALESRANK)

# Matched case-insensitively anywhere in a line. Published dumps contain the typo "cutomer".
REVIEW_PATTERN = (
    r"(\d{4}-\d{1,2}-\d{1,2})\s+(?:cutomer|customer):\s*(\S+)"
    r"\s+rating:\s*(\d+)\s+votes:\s*(\d+)\s+helpful:\s*(\d+)"
)


def extract_line_label(column_name: str) -> Column:
    """Return the label that prefixes the line in the given column, or null."""
    cases = " ".join(
        f"WHEN startswith({column_name}, '{label}') THEN '{label}'"
        for label in (*FIELD_LABELS, SIMILAR, PATH)
    )
    return expr(f"CASE {cases} END")


def extract_field_value(text: Column | str, label: Column | str) -> Column:
    """Return the stripped text after ``label``, up to its next occurrence or the end of line."""
    return strip(split_part(text, label, lit(2)))


def parse_category_path(text: Column | str) -> Column:
    """Split a category path into stripped, non-empty segments, ordered from root to leaf."""
    return array_remove(
        transform(split(text, r"\|"), lambda segment: strip(segment)), ""
    )


def parse_similar_asins(text: Column | str) -> Column:
    """Return the ASINs in a ``similar:`` line, skipping the label and the declared count."""
    return F.filter(tokens(text), lambda _, index: index >= 2)


def parse_review_fields(text: Column | str) -> Column:
    """Extract date, customer, rating, votes and helpful from the first review in a line.

    Returns five empty strings if there is no match. To run the regex only once, the line is
    replaced with its capture groups, which contain no spaces, and then split.
    """
    pattern = REVIEW_PATTERN.replace(r"\s", SPACE).replace(r"\S", NON_SPACE)
    return split(
        regexp_replace(text, rf"(?is)\A(?:.*?{pattern})?.*", "$1 $2 $3 $4 $5"), " "
    )


def try_parse_date(text: Column) -> Column:
    """Parse a ``year-month-day`` string, returning null if the date is invalid or before year 1."""
    return when(~text.startswith("0000"), text.try_cast("date"))
