"""Shuffle-free operations on tables bucketed by ASIN."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col


@dataclass(frozen=True)
class BucketedTable:
    """A table split into a bucketed part and a hot-key part with disjoint ASINs.

    Each bucket is read by a single task, so hot products are stored separately to avoid skew.
    """

    even: DataFrame
    """Rows that Spark knows to be partitioned by ASIN."""

    hot: DataFrame
    """Rows for ``hot_asins``, stored in files that any number of tasks can read in parallel."""

    hot_asins: Sequence[str]
    bucket_count: int

    def rows(self) -> DataFrame:
        return self.even.unionByName(self.hot) if self.hot_asins else self.even

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> BucketedTable:
        """Apply ``func`` to both parts. It must keep ``asin`` and not combine rows across ASINs."""
        return replace(self, even=func(self.even), hot=func(self.hot))

    def lookup(self, products: DataFrame, how: str = "inner") -> DataFrame:
        """Join a table with one row per ASIN, using a bucketed join and broadcasting hot keys."""
        hot_products = broadcast(products.filter(col("asin").isin(*self.hot_asins)))
        even = self.even.join(products, "asin", how)
        hot = self.hot.join(hot_products, "asin", how)
        return replace(self, even=even, hot=hot).rows()

    def join(self, summary: BucketedTable) -> DataFrame:
        """Inner-join a bucketed table that has one row per ASIN and its own set of hot ASINs."""
        hot_rows = self.rows().filter(col("asin").isin(*summary.hot_asins))
        hot = hot_rows.join(broadcast(summary.hot), "asin")
        return replace(summary, even=self.lookup(summary.even), hot=hot).rows()


def all_rows(table: DataFrame | BucketedTable) -> DataFrame:
    return table.rows() if isinstance(table, BucketedTable) else table


def hot_asins(rows: DataFrame, bucket_count: int) -> list[str]:
    """Return the ASINs with over half an average bucket's rows: fewer than ``2 * bucket_count``."""
    threshold = max(rows.count() / bucket_count / 2, 1)
    hot_counts = rows.groupBy("asin").count().filter(col("count") > threshold).dropna()
    return sorted(row["asin"] for row in hot_counts.collect())
