"""Wide summary tables with one row per product, customer or category.

Each set of metrics is aggregated to one row per key before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, when

from shelfscope.operators.reports import with_product_group
from shelfscope.operators.totals import review_totals
from shelfscope.plans.joins import heat, lookup, partition_by_key
from shelfscope.plans.quantiles import exact_median
from shelfscope.plans.sizing import task_count
from shelfscope.schema import RATING_RANGE
from shelfscope.sources.tables import Tables


def product_profiles(tables: Tables) -> DataFrame:
    """Return each product with its review statistics, tag count and link counts."""
    ratings = range(RATING_RANGE[0], RATING_RANGE[1] + 1)
    histogram = ", ".join(f"count_if(rating = {rating})" for rating in ratings)
    review_stats = (
        tables["reviews"]
        .groupBy("asin")
        .agg(
            expr("count(*) AS review_count"),
            expr("count(DISTINCT customer_id) AS reviewer_count"),
            expr(f"array({histogram}) AS rating_counts"),
            expr("avg(rating) AS avg_rating"),
            expr("avg(helpful) AS avg_helpful"),
            expr("max(review_date) AS last_review_date"),
        )
    )
    tag_counts = (
        tables["product_categories"].groupBy("asin").agg(expr("count(*) AS tag_count"))
    )
    link_counts = (
        tables["similar_products"]
        .selectExpr("stack(2, asin, true, similar_asin, false) AS (asin, leaves)")
        .groupBy("asin")
        .agg(
            expr("count_if(leaves) AS links_out"),
            expr("count_if(NOT leaves) AS links_in"),
        )
    )
    return (
        tables["products"]
        .drop("product_id")
        .join(review_stats, "asin", "left")
        .join(tag_counts, "asin", "left")
        .join(link_counts, "asin", "left")
        .fillna(
            0, ["review_count", "reviewer_count", "tag_count", "links_out", "links_in"]
        )
        .withColumn(
            "rating_counts",
            expr(f"coalesce(rating_counts, array_repeat(0L, {len(ratings)}))"),
        )
    )


def customer_profiles(tables: Tables) -> DataFrame:
    """Return each customer's review activity, mean rating, helpfulness and most reviewed group."""
    per_group = (
        with_product_group(
            tables["reviews"].drop("review_id", "review_time"), tables["products"]
        )
        .groupBy("customer_id", "product_group")
        .agg(expr("count(DISTINCT asin) AS product_count"), *review_totals())
    )
    per_customer = per_group.groupBy("customer_id").agg(
        expr("sum(review_count) AS review_count"),
        expr("sum(product_count) AS product_count"),
        expr("sum(rating_sum) / sum(review_count) AS avg_rating"),
        expr("try_divide(sum(helpful_sum), sum(votes_sum)) AS helpful_share"),
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
        expr("min_by(product_group, (-review_count, product_group)) AS top_group"),
    )
    profiles = tables["customers"].join(per_customer, "customer_id", "left")
    return profiles.fillna(0, ["review_count", "product_count"])


def category_scorecard(tables: Tables) -> DataFrame:
    """Return each category's product and reviewer counts, median sales rank and review metrics."""
    product_categories = tables["product_categories"]
    reviews = tables["reviews"]
    per_product = reviews.groupBy("asin").agg(*review_totals())
    totals = (
        lookup(product_categories, per_product, "asin", "left")
        .groupBy("category_id")
        .agg(
            expr("count(*) AS product_count"),
            expr("sum(review_count) AS review_count"),
            expr("sum(rating_sum) / sum(review_count) AS avg_rating"),
            expr("sum(helpful_sum) / sum(review_count) AS avg_helpful"),
        )
    )
    sales_ranks = lookup(
        product_categories, tables["products"].select("asin", "salesrank"), "asin"
    )
    return (
        tables["categories"]
        .join(totals, "category_id", "left")
        .join(_category_audiences(reviews, product_categories), "category_id", "left")
        .join(
            exact_median(sales_ranks, "category_id", "salesrank"), "category_id", "left"
        )
        .fillna(0, ["product_count", "review_count", "reviewer_count"])
        .selectExpr(
            "category_name",
            "product_count",
            "median AS median_salesrank",
            "review_count",
            "reviewer_count",
            "avg_rating",
            "avg_helpful",
        )
    )


def _category_audiences(reviews: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Return the exact number of distinct reviewers per category.

    Each review fans out to all of its product's categories only after the shuffle by customer,
    so the exploded rows are deduplicated and counted within their partition. Only hot keys, the
    few customers with too many reviews for one task, are salted and need a second deduplication.
    The task count is sized for the exploded rows.
    """
    tags = product_categories.groupBy("asin").agg(
        collect_list("category_id").alias("tags")
    )
    tagged_reviews = lookup(
        reviews.select("review_id", "asin", "customer_id"), tags, "asin"
    ).drop("asin")
    is_hot_key = heat(reviews, "customer_id") > 0
    tags_per_product = "count(*) / greatest(approx_count_distinct(asin), 1)"
    num_tasks = task_count(
        reviews, fan_out=product_categories.selectExpr(tags_per_product).first()[0]
    )
    return (
        partition_by_key(
            tagged_reviews,
            "customer_id",
            is_hot_key,
            spread_by="review_id",
            tasks=num_tasks,
        )
        .selectExpr("_part", "customer_id", "explode(tags) AS category_id")
        .distinct()
        .groupBy(
            "category_id", when(is_hot_key, col("customer_id")).alias("hot_customer")
        )
        .count()
        .groupBy("category_id")
        .agg(expr("sum(IF(hot_customer IS NULL, count, 1)) AS reviewer_count"))
    )
