"""Review aggregates that can be updated incrementally, batch by batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Output column -> (aggregate expression over reviews, function that merges partial aggregates).
_TOTALS = {
    "review_count": ("count(*)", "sum"),
    "rating_sum": ("sum(rating)", "sum"),
    "votes_sum": ("sum(votes)", "sum"),
    "helpful_sum": ("sum(helpful)", "sum"),
    "first_date": ("min(review_date)", "min"),
    "last_date": ("max(review_date)", "max"),
}


def review_totals() -> list[Column]:
    """Build aggregates for the review count, rating and vote sums, and first and last dates."""
    return [expr(f"{agg_expr} AS {name}") for name, (agg_expr, _) in _TOTALS.items()]


def product_totals(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("asin").agg(*review_totals())


def add_reviews(totals: DataFrame, reviews: DataFrame) -> DataFrame:
    """Merge a new batch of reviews into existing :func:`product_totals`."""
    merge_exprs = [
        expr(f"{merge_func}({name}) AS {name}")
        for name, (_, merge_func) in _TOTALS.items()
    ]
    return totals.unionByName(product_totals(reviews)).groupBy("asin").agg(*merge_exprs)
