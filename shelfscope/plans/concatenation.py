"""Ordered string aggregation that avoids sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

PIECE_ROWS = 16_384


def concat_ordered(text_col: str, order: Sequence[str], separator: str) -> Column:
    """Build an aggregate expression that concatenates ``text_col`` values sorted by ``order``."""
    entries = sort_array(collect_list(struct(*order, col(text_col).alias("_text"))))
    return array_join(entries["_text"], separator)


def concat_lines(
    lines: DataFrame, group_cols: Sequence[str], piece_rows: int = PIECE_ROWS
) -> DataFrame:
    """Return each group's ``line_count`` and its ``text`` concatenated in ``line_no`` order.

    Chunks of up to ``piece_rows`` lines are built in parallel first, so the final aggregation
    only has to concatenate the chunks.
    """
    return (
        lines.groupBy(*group_cols, expr(f"line_no div {piece_rows} AS piece"))
        .agg(
            count("*").alias("lines"),
            concat_ordered("text", ["line_no"], "\n").alias("text"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            concat_ordered("text", ["piece"], "\n").alias("text"),
        )
    )
