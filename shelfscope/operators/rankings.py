"""Top-N rankings across all products, categories or product groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr

from shelfscope.operators.reports import (
    REVIEW_COLUMNS,
    top_ranked_products,
    helpfulness_orders,
    most_helpful_products,
    review_counts_by_group,
)
from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import lookup
from shelfscope.plans.ranking import top_per_group


def helpful_reviews_per_product(reviews: DataFrame, limit: int = 5) -> DataFrame:
    """Compute the most-helpful-reviews report for all products."""
    review_details = reviews.select("asin", *REVIEW_COLUMNS)
    rankings = [
        top_per_group(review_details, ["asin"], order, limit)
        for order in helpfulness_orders()
    ]
    return union_all(rankings).drop("place").distinct()


def positive_and_negative_reviews(reviews: DataFrame, limit: int = 5) -> DataFrame:
    """Return each product's most helpful positive (rated 4-5) and negative (rated 1-2) reviews."""
    labeled_reviews = reviews.filter("rating IN (1, 2, 4, 5)").selectExpr(
        "asin",
        "IF(rating > 3, 'positive', 'negative') AS side",
        "review_id",
        *REVIEW_COLUMNS,
    )
    order = [desc("helpful"), expr("abs(rating - 3)").desc(), "review_id"]
    return top_per_group(labeled_reviews, ["asin", "side"], order, limit).select(
        "asin", "side", "place", "review_id", *REVIEW_COLUMNS
    )


def better_selling_links(links: DataFrame, products: DataFrame) -> DataFrame:
    """Return the links whose target outsells their source, with the ``similar_salesrank``."""
    sales_ranks = products.filter("salesrank IS NOT NULL").select("asin", "salesrank")
    with_target_rank = lookup(
        links, sales_ranks.toDF("similar_asin", "similar_salesrank"), "similar_asin"
    )
    return (
        lookup(with_target_rank, sales_ranks, "asin", keys_from=links)
        .filter("similar_salesrank < salesrank")
        .select("asin", "similar_asin", "similar_salesrank")
    )


def better_similar_per_product(
    links: DataFrame, products: DataFrame, limit: int = 20
) -> DataFrame:
    """Rank each product's better-selling alternatives. Titles can be long, so are joined last."""
    top_links = top_per_group(
        better_selling_links(links, products),
        ["asin"],
        ["similar_salesrank", "similar_asin"],
        limit,
    )
    titles = products.selectExpr("asin AS similar_asin", "title AS similar_title")
    return lookup(top_links, titles, "similar_asin", keys_from=links).select(
        "asin", "place", "similar_asin", "similar_title", "similar_salesrank"
    )


def helpful_positive_products(
    reviews: DataFrame, products: DataFrame, min_rating: int = 4, limit: int = 10
) -> DataFrame:
    """Return the top products by mean helpful votes on reviews rated at least ``min_rating``."""
    return most_helpful_products(
        reviews.filter(col("rating") >= min_rating), products, limit
    )


def helpful_positive_categories(
    reviews: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
    min_rating: int = 4,
    limit: int = 5,
) -> DataFrame:
    """Return the categories with the most helpful positive reviews, weighting products equally.

    Means are compared at eight decimal places so floating-point summation order cannot break ties.
    """
    product_means = (
        reviews.filter(col("rating") >= min_rating)
        .groupBy("asin")
        .agg(avg("helpful").alias("product_mean"))
    )
    return (
        lookup(product_categories, product_means, "asin")
        .groupBy("category_id")
        .agg(
            count("*").alias("product_count"), avg("product_mean").alias("avg_helpful")
        )
        .join(categories, "category_id")
        .select("category_name", "product_count", "avg_helpful")
        .orderBy(F.round("avg_helpful", 8).desc(), "category_name")
        .limit(limit)
    )


def top_reviewers_per_group(
    reviews: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the customers with the most reviews in each product group."""
    return rank_reviewers(review_counts_by_group(reviews, products), limit)


def rank_reviewers(review_counts: DataFrame, limit: int) -> DataFrame:
    """Rank ``(product_group, customer_id, review_count)`` rows within their groups."""
    order = [desc("review_count"), "customer_id"]
    return top_per_group(review_counts, ["product_group"], order, limit).select(
        "product_group", "place", "customer_id", "review_count"
    )


def top_sellers_per_category(
    products: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return each category's top products by sales rank, joining titles only for those rows."""
    sales_ranks = products.filter("salesrank IS NOT NULL").select("asin", "salesrank")
    top_products = top_ranked_products(
        lookup(product_categories, sales_ranks, "asin"), "category_id", limit
    )
    with_category_name = top_products.join(categories, "category_id")
    titles = products.select("asin", "title")
    return lookup(
        with_category_name, titles, "asin", keys_from=product_categories
    ).select("category_name", "place", "asin", "title", "salesrank")
