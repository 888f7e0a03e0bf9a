"""Streams that maintain running averages. Late reviews are included regardless of their delay.

Each stream writes to a ``result_store``. Concurrent streams need separate stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.functions.validity import bad_rating
from shelfscope.operators.reports import category_helpful_totals
from shelfscope.operators.trends import daily_totals
from shelfscope.sources.store import Transaction, Store
from shelfscope.streaming.sink import get_latest_rows, upsert_rows, write_to_store

DAILY_RATINGS = "daily_ratings"
CATEGORY_HELPFULNESS = "category_helpfulness"

_PRODUCT_DAY = ("asin", "review_date")


def track_daily_ratings(
    result_store: Store, reviews: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the review count and rating sum per product and day, upserting changed rows."""

    def upsert_totals(txn: Transaction, batch_df: DataFrame) -> None:
        upsert_rows(txn, DAILY_RATINGS, _PRODUCT_DAY, batch_df)

    totals = daily_totals(reviews.dropna(subset=_PRODUCT_DAY).filter(~bad_rating()))
    return write_to_store(
        totals, result_store, DAILY_RATINGS, upsert_totals, trigger_interval
    )


def daily_ratings(result_store: Store) -> DataFrame:
    """Return the current review counts and average ratings from :func:`track_daily_ratings`."""
    return get_latest_rows(
        result_store.tables()[DAILY_RATINGS], _PRODUCT_DAY
    ).selectExpr(
        *_PRODUCT_DAY, "review_count", "rating_sum / review_count AS avg_rating"
    )


def track_category_helpfulness(
    result_store: Store,
    reviews: DataFrame,
    product_categories: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the review count and sum of helpful votes per category.

    The totals table is the only state. This lets each batch be pre-aggregated by product before it
    fans out to categories, which a streaming aggregation after the join could not do.
    """

    def merge_totals(txn: Transaction, batch_df: DataFrame) -> None:
        batch_totals = category_helpful_totals(batch_df, product_categories)
        totals = (
            txn.with_stored(CATEGORY_HELPFULNESS, batch_totals)
            .groupBy("category_id")
            .agg(*(F.sum(name).alias(name) for name in ("review_count", "helpful_sum")))
        )
        txn.replace(CATEGORY_HELPFULNESS, totals)

    votes = reviews.select("asin", "helpful")
    return write_to_store(
        votes, result_store, CATEGORY_HELPFULNESS, merge_totals, trigger_interval
    )


def category_helpfulness(result_store: Store, categories: DataFrame) -> DataFrame:
    """Return the current counts and average votes from :func:`track_category_helpfulness`."""
    return (
        result_store.tables()[CATEGORY_HELPFULNESS]
        .join(categories, "category_id")
        .selectExpr(
            "category_name", "review_count", "helpful_sum / review_count AS avg_helpful"
        )
    )
