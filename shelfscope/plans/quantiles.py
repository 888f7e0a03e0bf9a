"""Exact per-group quantiles, computed without collecting a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

_BUCKET_BITS = 12


def values_at_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: Mapping[str, str],
) -> DataFrame:
    """Return each group's non-null count (``total``) and its values at given sorted positions.

    ``value_col`` is a 32-bit integer column. ``positions`` maps each output column to its 1-based
    position, as a SQL expression over ``total``. A histogram of the values' upper bits finds the
    buckets that contain the positions, and only those are then scanned value by value. Both steps
    process a bounded number of rows per group.
    """
    by_group = f"PARTITION BY {', '.join(group_cols)}"
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(expr("count(*) AS copies"))
        .withColumn("bucket", shiftright(value_col, _BUCKET_BITS))
    )
    target_buckets = (
        counts.groupBy(*group_cols, "bucket")
        .agg(expr("sum(copies) AS size"))
        .selectExpr(
            "*",
            f"sum(size) OVER ({by_group} ORDER BY bucket) - size AS below",
            f"sum(size) OVER ({by_group}) AS total",
        )
        .selectExpr(
            "*",
            *(f"{position} - below AS {name}" for name, position in positions.items()),
        )
        .filter(" OR ".join(f"{name} BETWEEN 1 AND size" for name in positions))
    )
    agg_exprs = [
        expr(
            f"max({value_col}) FILTER (WHERE {name} > upto - copies AND {name} <= upto) AS {name}"
        )
        for name in positions
    ]
    return (
        counts.join(target_buckets, [*group_cols, "bucket"])
        .selectExpr(
            "*", f"sum(copies) OVER ({by_group}, bucket ORDER BY {value_col}) AS upto"
        )
        .groupBy(*group_cols, "total")
        .agg(*agg_exprs)
    )


def exact_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's ``median``, averaging the two middle values when the count is even."""
    positions = {"low": "(total + 1) div 2", "high": "total div 2 + 1"}
    middle_values = values_at_positions(df, [group_col], value_col, positions)
    return middle_values.selectExpr(group_col, "(bigint(low) + high) / 2 AS median")
