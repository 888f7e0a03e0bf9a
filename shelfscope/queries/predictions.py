"""Queries that fit a model on a training set and predict on a holdout set for evaluation.

Review models train on reviews before a ``cutoff`` date. Product models hold out every
product whose id is divisible by five.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfscope.models import effects, suggestions
from shelfscope.models.groups import classify_groups
from shelfscope.models.rings import review_rings
from shelfscope.models.salesrank import estimate_salesranks
from shelfscope.models.segments import segment_customers
from shelfscope.plans.joins import lookup
from shelfscope.schema import MISSING_GROUP
from shelfscope.sources.tables import read_table, read_tables

CUTOFF = date(2024, 1, 1)
_IS_HELD_OUT = "product_id % 5 = 0"


def _split_reviews_by_date(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    reviews = read_table(spark, data_dir, "reviews")
    is_train = col("review_date") < cutoff
    return reviews.filter(is_train), reviews.filter(~is_train)


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the actual and predicted rating of each review on or after the cutoff."""
    train_df, test_df = _split_reviews_by_date(spark, data_dir, cutoff)
    test_ratings = test_df.select("review_id", "asin", "customer_id", "rating")
    return effects.fit_ratings(train_df).predict(test_ratings, "predicted_rating")


def predict_helpfulness(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the actual and predicted helpful vote share of each review on or after the cutoff."""
    train_df, test_df = _split_reviews_by_date(spark, data_dir, cutoff)
    predictions = effects.fit_helpfulness(train_df).predict(test_df, "predicted_share")
    actual_share = effects.helpful_share().alias("helpful_share")
    return predictions.select("review_id", actual_share, "predicted_share")


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products per customer that they had not reviewed before the cutoff."""
    train_df, _ = _split_reviews_by_date(spark, data_dir, cutoff)
    return suggestions.recommend_products(train_df)


def classify_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the group from the title for each product that has no group or is held out."""
    products = read_table(spark, data_dir, "products")
    needs_prediction = expr(_IS_HELD_OUT) | (col("product_group") == MISSING_GROUP)
    predictions = classify_groups(
        products.filter(needs_prediction), known=products.filter(~needs_prediction)
    )
    return predictions.select("asin", "product_group", "predicted_group")


def estimate_salesrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sales rank of each product that has no positive rank or is held out."""
    tables = read_tables(spark, data_dir)
    products = tables["products"]
    train_df = products.filter(f"salesrank > 0 AND NOT {_IS_HELD_OUT}")
    estimates = estimate_salesranks(
        products, train_df, tables["reviews"], tables["similar_products"]
    )
    return products.select("asin", "salesrank").join(estimates, "asin")


def suggest_similar_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five new links per product, training without held-out products' outgoing links."""
    tables = read_tables(spark, data_dir)
    holdout_asins = tables["products"].filter(_IS_HELD_OUT).select("asin")
    train_links = lookup(tables["similar_products"], holdout_asins, "asin", "left_anti")
    return suggestions.suggest_links(train_links, tables["products"], tables["reviews"])


def segment_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight segments by activity, rating tendency and helpfulness."""
    return segment_customers(read_table(spark, data_dir, "reviews"))


def detect_review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings of colluding accounts and measure their effect on each product's mean rating."""
    tables = read_tables(spark, data_dir)
    return review_rings(tables["reviews"], tables["products"])
