"""Statistics computed from mergeable sketches and histograms to avoid shuffling reviews."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, year

from shelfscope.operators.reports import with_product_group
from shelfscope.plans.joins import lookup
from shelfscope.plans.quantiles import values_at_positions
from shelfscope.session import get_shuffle_partitions


def category_audiences(
    reviews: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
    precision: int = 12,
) -> DataFrame:
    """Return the exact review count and approximate distinct reviewer count per category and year.

    One HyperLogLog sketch is built per product and year, so sketches rather than individual
    reviews fan out to categories. The standard error is ``1.04 / sqrt(2 ** precision)``.
    """
    per_product = reviews.groupBy("asin", year("review_date").alias("review_year")).agg(
        expr("count(*) AS review_count"),
        # Hash first so the sketch also counts empty customer ids.
        expr(f"hll_sketch_agg(xxhash64(customer_id), {precision}) AS authors"),
    )
    per_category = (
        lookup(product_categories, per_product, "asin")
        .groupBy("category_id", "review_year")
        .agg(
            expr("sum(review_count) AS review_count"),
            expr("hll_sketch_estimate(hll_union_agg(authors)) AS estimate"),
        )
    )
    return per_category.join(categories, "category_id").selectExpr(
        "category_name",
        "review_year",
        "review_count",
        "least(estimate, review_count) AS reviewer_estimate",
    )


def helpful_quantiles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the median, 90th and 99th percentiles of helpful votes per product group and rating.

    Vote counts have low cardinality, so a histogram is exact and smaller than a quantile sketch.
    """
    reviews_with_group = with_product_group(
        reviews.select("asin", "rating", "helpful"), products
    )
    positions = {
        f"p{percentile}": f"(total * {percentile} + 99) div 100"
        for percentile in (50, 90, 99)
    }
    quantiles = values_at_positions(
        reviews_with_group, ["product_group", "rating"], "helpful", positions
    )
    return quantiles.withColumnRenamed("total", "review_count")


def heavy_reviewers(
    reviews: DataFrame, products: DataFrame, share: float = 0.001
) -> DataFrame:
    """Estimate which customers wrote at least ``share`` of a product group's reviews.

    A frequent-items sketch with ``k`` counters overcounts by at most ``3.5 / k`` of the group's
    reviews. It is sized to keep that error within a quarter of ``share``, so there are no false
    negatives and no customer below half of ``share`` is reported. Sketches are merged in two
    stages so that no single task receives a large group's sketches from every input split.
    """
    num_counters = math.ceil(3.5 * 4 / share)
    top_k = math.ceil(2 / share)
    return (
        with_product_group(reviews.select("asin", "customer_id"), products)
        .withColumn(
            "salt", spark_partition_id() % get_shuffle_partitions(reviews.sparkSession)
        )
        .groupBy("product_group", "salt")
        .agg(
            expr("count(*) AS reviews"),
            expr(f"approx_top_k_accumulate(customer_id, {num_counters}) AS sketch"),
        )
        .groupBy("product_group")
        .agg(
            expr("sum(reviews) AS group_reviews"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .withColumn("frequent", expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .selectExpr(
            "product_group",
            "inline(frequent) AS (customer_id, count_estimate)",
            "group_reviews",
        )
        .filter(col("count_estimate") >= col("group_reviews") * (0.75 * share))
    )
