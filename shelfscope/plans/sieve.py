"""Bloom filter pruning for selective joins, to avoid shuffling a large table's unmatched rows.

Key sets too large to broadcast are summarized in a Bloom filter of bounded size: a table of 64-bit
words, where each key sets three bits in one word. It has no false negatives, and the rows that
pass are joined as usual. Exceeding its capacity slows the join but does not change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import is_small, lookup

MAX_WORDS = 2**20

_KEYS_PER_WORD = 4


def with_bloom_flag(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``: true for rows matching ``keys`` on its columns, and for false positives."""
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys.columns)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 18), {num_words}) AS _word")
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(word_index).agg(expr(f"bit_or({bit_mask}) AS _bits"))
    might_contain = expr(f"coalesce((({bit_mask}) & ~_bits) = 0, false)").alias(
        flag_col
    )
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    return probed.select(*rows.columns, might_contain)


def bloom_filter_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match one of ``keys``, plus any Bloom filter false positives."""
    return with_bloom_flag(rows, keys, "_passes").filter("_passes").drop("_passes")


def narrowed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply :func:`bloom_filter_rows` before a join, unless either side can be broadcast."""
    return rows if is_small(rows) or is_small(keys) else bloom_filter_rows(rows, keys)


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt: bool = True,
) -> DataFrame:
    """Run an ``inner`` or ``left`` :func:`lookup` on materialized tables where few rows match."""
    if is_small(rows) or is_small(table):
        return lookup(rows, table, on, how, salt=salt)
    flagged = with_bloom_flag(rows, table.select(*on), "_passes")
    joined = lookup(
        flagged.filter("_passes"), table, on, how, keys_from=rows, salt=salt
    )
    unmatched = [flagged.filter("NOT _passes")] if how == "left" else []
    return union_all([joined, *unmatched]).drop("_passes")
