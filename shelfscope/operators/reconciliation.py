"""Reconcile two copies of the store by comparing only their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from shelfscope.functions.validity import any_null
from shelfscope.plans.compose import union_all
from shelfscope.schema import STORE_TABLES, Table
from shelfscope.sources.tables import Tables


def store_differences(left: Tables, right: Tables) -> DataFrame:
    """Return one row per table and key that is ``left_only``, ``right_only`` or ``changed``.

    Keys are returned as strings in ``first_key`` and ``second_key``; the latter is empty for
    single-column keys. ``changed_columns`` is in schema order. Values are compared with null-safe
    equality, and duplicate key pairs count once.
    """
    return union_all(
        _table_differences(table, left[table.name], right[table.name])
        for table in STORE_TABLES
    )


def product_changes(before: Tables, after: Tables) -> DataFrame:
    """Classify products in either snapshot as ``removed``, ``added``, ``replaced`` or ``kept``.

    Each row includes ``reviews_before`` and, from the ``after`` snapshot, the product's columns
    and its counts of distinct tags, distinct outgoing links and reviews.
    """

    def count_by_asin(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("asin").agg(count("*").alias(alias))

    fields = "struct(product_id, title, product_group, salesrank)"
    old_products = before["products"].selectExpr("asin", f"{fields} AS old")
    products = old_products.join(
        after["products"].selectExpr("asin", f"{fields} AS new"), "asin", "full"
    )
    for counts in (
        count_by_asin(before["reviews"], "reviews_before"),
        count_by_asin(after["product_categories"].distinct(), "tag_count"),
        count_by_asin(after["similar_products"].distinct(), "link_count"),
        count_by_asin(after["reviews"], "review_count"),
    ):
        products = products.join(counts, "asin", "left").fillna(0, counts.columns[1:])
    change_type = """CASE WHEN new IS NULL THEN 'removed' WHEN old IS NULL THEN 'added'
                     WHEN old = new THEN 'kept' ELSE 'replaced' END AS change"""
    return products.selectExpr(
        "asin",
        change_type,
        "reviews_before",
        "new.*",
        "tag_count",
        "link_count",
        "review_count",
    )


def _table_differences(table: Table, left: DataFrame, right: DataFrame) -> DataFrame:
    compare = _compare_keys if len(table.key) == len(table.columns) else _compare_rows
    first_key, second_key, *_ = *table.key, "''"
    return (
        compare(table, left, right)
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"string({first_key}) AS first_key",
            f"string({second_key}) AS second_key",
            """CASE WHEN NOT in_right THEN 'left_only'
                    WHEN NOT in_left THEN 'right_only' ELSE 'changed' END AS difference""",
            "IF(in_left AND in_right, array_compact(changed), array()) AS changed_columns",
        )
        .filter("difference <> 'changed' OR size(changed_columns) > 0")
    )


def _compare_rows(table: Table, left: DataFrame, right: DataFrame) -> DataFrame:
    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(*table.columns, "true AS is_present").alias(alias)

    value_columns = [name for name in table.columns if name not in table.key]
    diff_exprs = [
        f"IF(l.{name} <=> r.{name}, NULL, '{name}')" for name in value_columns
    ]
    return (
        prepare_join_side(left, "l")
        .join(prepare_join_side(right, "r"), list(table.key), "full")
        .selectExpr(
            *table.key,
            "l.is_present IS NOT NULL AS in_left",
            "r.is_present IS NOT NULL AS in_right",
            f"array({', '.join(diff_exprs)}) AS changed",
        )
    )


def _compare_keys(table: Table, left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare key-only tables, deduplicating and matching rows in a single shuffle."""
    combined = left.selectExpr(*table.key, "true AS is_left").union(
        right.selectExpr(*table.key, "false AS is_left")
    )
    # As in a join, a key containing a null never matches the other side.
    null_key_side = when(any_null(table.key), col("is_left"))
    return combined.groupBy(*table.key, null_key_side).agg(
        expr("any(is_left) AS in_left"),
        expr("any(NOT is_left) AS in_right"),
        expr("array(string(NULL)) AS changed"),
    )
