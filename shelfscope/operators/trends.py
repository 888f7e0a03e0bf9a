"""Rating trends over time.

Reviews are pre-aggregated by product and day before any window function runs, so each window
partition has at most one row per calendar day, regardless of the product's review count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, unix_date, when

from shelfscope.operators.reports import with_product_group
from shelfscope.plans.joins import heat, partition_by_key
from shelfscope.plans.sizing import task_count

_DAY_WINDOW = "PARTITION BY asin ORDER BY day_no"


def daily_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate ``review_count`` and ``rating_sum`` by product and day. Supports streaming."""
    return reviews.groupBy("asin", "review_date").agg(
        expr("count(*) AS review_count"), expr("sum(rating) AS rating_sum")
    )


def rating_evolution(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Compute daily, rolling ``days``-day and cumulative average ratings per product and date."""
    rolling_window = f"OVER ({_DAY_WINDOW} RANGE {days - 1} PRECEDING)"
    cumulative_window = f"OVER ({_DAY_WINDOW})"
    return _daily_totals_with_day_no(reviews).selectExpr(
        "asin",
        "review_date",
        "review_count",
        "rating_sum / review_count AS avg_rating",
        f"sum(rating_sum) {rolling_window} / sum(review_count) {rolling_window} AS avg_rating_{days}d",
        f"sum(rating_sum) {cumulative_window} / sum(review_count) {cumulative_window} AS avg_rating_to_date",
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 10, days: int = 30
) -> DataFrame:
    """Detect spikes in each product's daily review count.

    A day qualifies if it has at least ``min_reviews`` reviews and at least ``factor`` times the
    daily average of the preceding ``days`` days.
    """
    prior_window = (
        f"OVER ({_DAY_WINDOW} RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"
    )
    return (
        _daily_totals_with_day_no(reviews)
        .selectExpr(
            "asin",
            "review_date",
            "review_count",
            f"coalesce(sum(review_count) {prior_window}, 0) AS prior_count",
            "rating_sum / review_count AS avg_rating",
            f"sum(rating_sum) {prior_window} AS prior_sum",
        )
        .filter(
            f"review_count >= {min_reviews} AND review_count * {days} >= prior_count * {factor}"
        )
        .withColumn("prior_avg_rating", try_divide("prior_sum", "prior_count"))
        .drop("prior_sum")
    )


def rating_rollup(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up review count, distinct reviewers and average rating by group, year and month.

    Reviews are expanded to the four rollup levels only after the shuffle by customer, then
    aggregated within each partition. Only hot customers, whose rows span several partitions,
    need a second deduplication.
    """
    dated_reviews = reviews.selectExpr(
        "asin",
        "customer_id",
        "rating",
        "year(review_date) AS review_year",
        "month(review_date) AS review_month",
    )
    group_cols = ("level", "product_group", "review_year", "review_month")
    levels_expr = f"""stack(4, 'month', product_group, review_year, review_month,
                          'year', product_group, review_year, NULL,
                          'group', product_group, NULL, NULL,
                          'all', NULL, NULL, NULL) AS ({", ".join(group_cols)})"""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("reviews", "ratings", "rating_sum")
    ]
    is_hot = heat(reviews, "customer_id") > 0
    num_tasks = task_count(reviews, fan_out=4)
    return (
        partition_by_key(
            with_product_group(dated_reviews, products),
            "customer_id",
            is_hot,
            "asin",
            num_tasks,
        )
        .selectExpr("_part", "customer_id", "rating", levels_expr)
        .groupBy("_part", "customer_id", *group_cols)
        .agg(
            expr("count(*) AS reviews"),
            expr("count(rating) AS ratings"),
            expr("sum(rating) AS rating_sum"),
        )
        .groupBy(*group_cols, when(is_hot, col("customer_id")).alias("hot_customer"))
        .agg(expr("count(customer_id) AS customers"), *sum_exprs)
        .groupBy(*group_cols)
        .agg(
            expr("sum(reviews) AS review_count"),
            expr("sum(IF(hot_customer IS NULL, customers, 1)) AS reviewer_count"),
            expr("try_divide(sum(rating_sum), sum(ratings)) AS avg_rating"),
        )
    )


def _daily_totals_with_day_no(reviews: DataFrame) -> DataFrame:
    return daily_totals(reviews).withColumn("day_no", unix_date("review_date"))
