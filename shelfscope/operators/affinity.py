"""Product similarity based on shared reviewers and reviews."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfscope.plans.overlap import closest_sets, overlapping_sets
from shelfscope.schema import GUEST_CUSTOMER


def exclude_guest_reviews(reviews: DataFrame) -> DataFrame:
    """Filter out reviews from the shared guest account, which is not a single customer."""
    return reviews.filter(col("customer_id") != GUEST_CUSTOMER)


def co_reviewed_products(
    reviews: DataFrame, links: DataFrame, min_shared: int = 2, limit: int = 5
) -> DataFrame:
    """Return each product's most frequently co-reviewed products, flagging those it links to."""
    members = exclude_guest_reviews(reviews).selectExpr(
        "asin AS set_id", "customer_id AS item"
    )
    linked = links.selectExpr(
        "asin", "similar_asin AS other_asin", "true AS is_listed"
    ).distinct()
    return (
        closest_sets(members, min_shared, limit)
        .selectExpr("set_id AS asin", "other_id AS other_asin", "place", "shared")
        .join(linked, ["asin", "other_asin"], "left")
        .selectExpr(
            "asin",
            "place",
            "other_asin",
            "shared AS shared_reviewers",
            "is_listed IS NOT NULL AS is_listed",
        )
    )


def match_editions(reviews: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find likely editions: product pairs with at least ``min_shared`` identical reviews."""
    members = exclude_guest_reviews(reviews).selectExpr(
        "asin AS set_id",
        "concat_ws(' ', unix_date(review_date), rating, votes, helpful, customer_id) AS item",
    )
    return overlapping_sets(members, min_shared).toDF(
        "asin_a", "asin_b", "shared_count", "count_a", "count_b"
    )


def shared_audiences(
    reviews: DataFrame, min_similarity: float = 0.5, min_audience: int = 5
) -> DataFrame:
    """Find product pairs whose reviewer sets meet a Jaccard similarity threshold.

    The result is exact. Approximating with MinHash would put every product with few reviewers
    and a guest review into the same few buckets.
    """
    threshold = Fraction(str(min_similarity))
    min_shared = max(1, math.ceil(2 * min_audience * threshold / (1 + threshold)))
    members = reviews.selectExpr("asin AS set_id", "customer_id AS item")
    return (
        overlapping_sets(members, min_shared, min_similarity)
        .filter(f"least(size_a, size_b) >= {min_audience}")
        .selectExpr(
            "set_a AS asin_a",
            "set_b AS asin_b",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )
