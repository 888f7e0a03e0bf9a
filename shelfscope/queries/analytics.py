"""Catalogue-wide queries: rankings, profiles, trends, affinities and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import affinity, profiles, rankings, sketches, trends
from shelfscope.queries.workspace import save_as_table
from shelfscope.sources.tables import read_table, read_tables


def helpful_reviews_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-helpful-reviews report for all products."""
    return rankings.helpful_reviews_per_product(read_table(spark, data_dir, "reviews"))


def positive_negative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five most helpful positive and five most helpful negative reviews."""
    return rankings.positive_and_negative_reviews(
        read_table(spark, data_dir, "reviews")
    )


def better_similar_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to twenty better-selling similar products for each product."""
    tables = read_tables(spark, data_dir)
    return rankings.better_similar_per_product(
        tables["similar_products"], tables["products"]
    )


def helpful_positive_products(
    spark: SparkSession, data_dir: str, min_rating: int = 4
) -> DataFrame:
    """Return the ten products whose positive reviews are most helpful on average."""
    tables = read_tables(spark, data_dir)
    return rankings.helpful_positive_products(
        tables["reviews"], tables["products"], min_rating
    )


def helpful_positive_categories(
    spark: SparkSession, data_dir: str, min_rating: int = 4
) -> DataFrame:
    """Return the five categories with the most helpful positive reviews, averaged per product."""
    tables = read_tables(spark, data_dir)
    return rankings.helpful_positive_categories(
        tables["reviews"],
        tables["product_categories"],
        tables["categories"],
        min_rating,
    )


def top_reviewers_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most reviews in each product group."""
    tables = read_tables(spark, data_dir)
    return rankings.top_reviewers_per_group(tables["reviews"], tables["products"])


def top_sellers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category."""
    tables = read_tables(spark, data_dir)
    return rankings.top_sellers_per_category(
        tables["products"], tables["product_categories"], tables["categories"]
    )


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a wide table of review, tag and link metrics, one row per product."""
    return save_as_table(
        profiles.product_profiles(read_tables(spark, data_dir)), "product_profiles"
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume, average rating and helpfulness, one row per customer."""
    return profiles.customer_profiles(read_tables(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's size, reviewer count, rating, helpfulness and median sales rank."""
    return profiles.category_scorecard(read_tables(spark, data_dir))


def rating_evolution_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily, 30-day rolling and cumulative average rating."""
    return trends.rating_evolution(read_table(spark, data_dir, "reviews"))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a product's daily review count, which may indicate a rating campaign."""
    return trends.review_bursts(read_table(spark, data_dir, "reviews"))


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume and mean rating by product group, year and month, with subtotals."""
    tables = read_tables(spark, data_dir)
    return trends.rating_rollup(tables["reviews"], tables["products"])


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products that share the most reviewers with each product."""
    tables = read_tables(spark, data_dir)
    return affinity.co_reviewed_products(tables["reviews"], tables["similar_products"])


def match_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are editions of the same work, based on identical reviews."""
    return affinity.match_editions(read_table(spark, data_dir, "reviews"))


def shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose reviewer sets have a high Jaccard similarity."""
    return affinity.shared_audiences(read_table(spark, data_dir, "reviews"))


def category_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per category and year."""
    tables = read_tables(spark, data_dir)
    return sketches.category_audiences(
        tables["reviews"], tables["product_categories"], tables["categories"]
    )


def helpful_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper quantiles of helpful votes by product group and rating."""
    tables = read_tables(spark, data_dir)
    return sketches.helpful_quantiles(tables["reviews"], tables["products"])


def heavy_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who write at least 0.1% of a group's reviews, with estimated counts."""
    tables = read_tables(spark, data_dir)
    return sketches.heavy_reviewers(tables["reviews"], tables["products"])
