"""Shared helpers for document tables, which have ``doc_id``, ``text`` and any other columns.

Operators work on narrow intermediate tables and join their findings back to the rows at the end.
Other columns pass through unchanged whatever their names, except that an output column replaces
an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from shelfscope.plans.compose import union_all
from shelfscope.plans.scratch import materialize_with_count
from shelfscope.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_KEYS = 2**22


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, key, text)``. The join key distinguishes texts that share an id."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), _key(), "text")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``, nesting each row in a struct to avoid column name collisions."""
    return docs.select(_key(), struct("*").alias("row"))


def filter_by_keys(
    rows: DataFrame, key_table: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose ``key`` is in ``key_table`` or, with ``left_anti``, is not in it.

    Up to ``MAX_BROADCAST_KEYS`` keys use a broadcast join; more require a shuffle.
    """
    keys, n_keys = materialize_with_count(key_table.select("key").distinct(), "keys")
    if not n_keys:
        return rows if how == "left_anti" else rows.limit(0)
    return rows.join(
        broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys, "key", how
    )


def with_findings(rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``rows`` to ``findings``, which must have at most one row per ``key``.

    With up to ``MAX_BROADCAST_KEYS`` findings, only the matching rows are shuffled.
    """
    findings, n_findings = materialize_with_count(findings, "findings")
    if n_findings > MAX_BROADCAST_KEYS:
        return rows.join(findings, "key", "left")
    keys = broadcast(findings.select("key"))
    matched = rows.join(keys, "key", "left_semi").join(findings, "key")
    return union_all([matched, rows.join(keys, "key", "left_anti")])


def nondeterministic_arrow_udf(
    function: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that the optimizer will not inline into every filter on its result."""
    return arrow_udf(function, return_type).asNondeterministic()


def _key() -> Column:
    return xxhash64(col("doc_id").cast("long"), "text").alias("key")
