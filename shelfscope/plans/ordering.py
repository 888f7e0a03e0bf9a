"""Global ordering and row numbering, computed in parallel instead of in one global window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from shelfscope.plans.joins import coalesce_if_small, is_small
from shelfscope.plans.scratch import materialize
from shelfscope.plans.sizing import task_count

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def ordered_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows into balanced slices by ``order``, which must be unique.

    Adds ``slice``, the partition id in sort order, and ``slice_row``, the 1-based position within
    the slice. Range boundaries are sampled, so the result is materialized to keep reads consistent.
    """
    sorted_rows = (
        coalesce_if_small(rows)
        .orderBy(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS slice",
            f"(monotonically_increasing_id() & {2**_ROW_BITS - 1}) + 1 AS slice_row",
        )
    )
    return materialize(sorted_rows, "slices")


def number_rows(
    rows: DataFrame, order: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Add ``id_col`` with consecutive row numbers sorted by ``order``, starting at ``after + 1``.

    Only slice sizes are collected to the driver: one count per shuffle partition.
    """
    slices = ordered_slices(rows, order)
    sizes = dict(slices.groupBy("slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    row_number = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[slice] + slice_row"
    )
    return slices.withColumn(id_col, row_number + after).drop("slice", "slice_row")


def number_lines(
    rows: DataFrame, id_col: str, after: int = 0, block_lines: int = 2**14
) -> DataFrame:
    """Assign row numbers like :func:`number_rows`, ordered by ``file_name`` and ``line_no``.

    Line numbers already split each file into bounded blocks, so no sampling, global sort or
    materialization is needed. Rows are numbered within each block, and a window over the block
    counts supplies the offsets. The task count scales with the input, and each task processes
    many blocks, which keeps the load balanced.
    """
    block_rows = coalesce_if_small(rows).withColumn(
        "_block", expr(f"line_no div {block_lines}")
    )
    offset_expr = "sum(count) OVER (ORDER BY file_name, _block) - count AS _before"
    block_keys = ["file_name", "_block"]
    offsets = (
        block_rows.groupBy(*block_keys).count().selectExpr(*block_keys, offset_expr)
    )
    if not is_small(rows):
        # Allow for two copies of each task's rows, since the table writer may sort them again.
        block_rows = block_rows.repartition(task_count(rows, fan_out=2), *block_keys)
    block_row_number = expr(
        "row_number() OVER (PARTITION BY file_name, _block ORDER BY line_no)"
    )
    return (
        block_rows.join(offsets, block_keys)
        .withColumn(id_col, col("_before") + block_row_number + after)
        .drop("_block", "_before")
    )


def max_id(rows: DataFrame, id_col: str) -> int:
    """Return the maximum value of ``id_col``, or 0 for an empty table."""
    return rows.agg(coalesce(F.max(id_col), lit(0))).first()[0]
