"""Small test corpora. All words and texts are synthetic."""

import random
import re

import duckdb

from tests.support import make_df

# Extra document columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = ("key", "row", "size", "label", "spans", "origin", "a.b")
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "é\u00a0ü\u2028ß \x00 😀",
    f"{'x' * 300} {'x' * 299}y",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_words(seed, length, vocabulary=5000):
    """Generate a list of random words, heavily skewed toward the start of the vocabulary."""
    rng = random.Random(str(seed))
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    padded = [
        (*row, *("en", "web")[len(row) - 2 :], *CONFLICTING_COLUMNS) for row in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, padded)


def run_corpus_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the documents and benchmark tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
