"""Top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group and number them in a ``place`` column.

    No task receives a large group in full: Spark limits each group to ``limit`` rows in every
    input partition before the shuffle (a partial ``WindowGroupLimit``). For limits above that
    optimizer rule's threshold, the same per-partition limit is applied explicitly.
    """

    def rank_and_limit(source: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return source.withColumn("place", row_number).filter(col("place") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("_salt", spark_partition_id())
        df = rank_and_limit(salted, [*group_cols, "_salt"]).drop("_salt", "place")
    return rank_and_limit(df, group_cols)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``."""
    return top_per_group(df, keys, [desc(name) for name in order_by], 1).drop("place")
