"""The seven standard reports, their export jobs, and ad-hoc SQL queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import reporting
from shelfscope.operators import reports
from shelfscope.plans.scratch import new_path
from shelfscope.queries.workspace import DEFAULT_ASIN
from shelfscope.sources.tables import read_tables

RATING_BREAKDOWN = """
WITH per_product AS (
    SELECT asin, rating, count(*) AS reviews, sum(helpful) AS helpful
    FROM reviews
    WHERE review_date >= :since
    GROUP BY asin, rating
)
SELECT rating, sum(reviews) AS review_count, count(*) AS product_count, sum(helpful) AS helpful_sum
FROM per_product JOIN products USING (asin)
WHERE product_group = :product_group
GROUP BY rating
"""


def helpful_reviews(
    spark: SparkSession, data_dir: str, asin: str = DEFAULT_ASIN
) -> DataFrame:
    """Return a product's most helpful reviews, breaking ties by both highest and lowest rating."""
    tables = read_tables(spark, data_dir)
    return reports.helpful_reviews(tables["reviews"], tables["products"], asin)


def better_similar(
    spark: SparkSession, data_dir: str, asin: str = DEFAULT_ASIN
) -> DataFrame:
    """Return the products listed as similar to ``asin`` that have a better sales rank."""
    tables = read_tables(spark, data_dir)
    return reports.better_similar(tables["similar_products"], tables["products"], asin)


def daily_rating(
    spark: SparkSession, data_dir: str, asin: str = DEFAULT_ASIN
) -> DataFrame:
    """Return a product's average rating for each review date."""
    tables = read_tables(spark, data_dir)
    return reports.daily_rating(tables["reviews"], tables["products"], asin)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each product group."""
    return reports.top_sellers(read_tables(spark, data_dir)["products"])


def helpful_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by average helpful votes per review."""
    tables = read_tables(spark, data_dir)
    return reports.helpful_products(tables["reviews"], tables["products"])


def helpful_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by average helpful votes per review."""
    tables = read_tables(spark, data_dir)
    return reports.helpful_categories(
        tables["reviews"], tables["product_categories"], tables["categories"]
    )


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active reviewers, ordered by product group and limited to ten rows overall."""
    tables = read_tables(spark, data_dir)
    return reports.top_reviewers(tables["reviews"], tables["products"])


def run_reports(
    spark: SparkSession, data_dir: str, asin: str | None = DEFAULT_ASIN
) -> DataFrame:
    """Export all reports as CSV and return the exported rows, labelled by ``report``."""
    tables = read_tables(spark, data_dir)
    exports = reporting.export_reports(tables, new_path(spark, "reports"), asin)
    return reporting.stack_reports(exports)


def rating_breakdown(
    spark: SparkSession,
    data_dir: str,
    product_group: str = "Book",
    since: date = date(2020, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Aggregate a product group's recent reviews by rating using a parameterized SQL query."""
    parameters = {"product_group": product_group, "since": since}
    return reporting.run_sql(
        read_tables(spark, data_dir), RATING_BREAKDOWN, parameters, output
    )
