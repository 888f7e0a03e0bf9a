"""Cascading deletes for products, customers and categories."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shelfscope.plans.compose import run_concurrently, union_all
from shelfscope.plans.joins import KeyFilter


def keys_to_delete(requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Resolve delete requests to distinct keys, using the store tables' column names.

    A request has an ``entity`` (product, customer or category) and an ``entity_key``; categories
    are identified by name. Any other request is ignored.
    """
    by_name = categories.selectExpr(
        "'category' AS entity", "category_name AS entity_key", "*"
    )
    return (
        requests.distinct()
        .join(by_name, ["entity", "entity_key"], "left")
        .selectExpr(
            "IF(entity = 'product', entity_key, NULL) AS asin",
            "IF(entity = 'customer', entity_key, NULL) AS customer_id",
            "category_id",
            "category_name",
        )
        .dropna("all")
    )


class DeletionFilter:
    """Splits rows into deleted and retained using materialized :func:`keys_to_delete` output."""

    def __init__(self, keys: DataFrame):
        factories = (partial(KeyFilter, keys.select(name)) for name in keys.columns)
        self._filters = dict(
            zip(keys.columns, run_concurrently(keys.sparkSession, factories))
        )
        self._filters["similar_asin"] = self._filters["asin"]

    def doomed_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows to delete. A row appears once per matching key."""
        return union_all(
            self._filters[name].having(df, name) for name in self._columns(df)
        )

    def surviving_rows(self, df: DataFrame) -> DataFrame:
        retained = df
        for name in self._columns(df):
            retained = self._filters[name].lacking(retained, name, keys_from=df)
        return retained.select(*df.columns)

    def _columns(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name in self._filters]
