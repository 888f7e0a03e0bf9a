"""The seven standard reports: three for a single product and four for the whole catalogue.

Every sort order includes tie-breakers, so results do not depend on input partitioning.
Lower sales ranks are better, including zero and negative ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, broadcast, col, count, desc, expr

from shelfscope.plans.buckets import BucketedTable, all_rows
from shelfscope.plans.joins import is_small, join_selection, lookup
from shelfscope.plans.ranking import top_per_group

REVIEW_COLUMNS = ("review_date", "customer_id", "rating", "votes", "helpful")


def helpfulness_orders() -> list[list[Column | str]]:
    """Return two most-helpful-first sort orders, breaking ties by highest and by lowest rating."""
    return [
        [desc("helpful"), rating_order, "review_date", "customer_id", "votes"]
        for rating_order in (desc("rating"), asc("rating"))
    ]


def with_product_group(
    rows: DataFrame | BucketedTable, products: DataFrame
) -> DataFrame:
    """Add ``product_group`` by joining on ASIN, dropping rows for unknown products."""
    groups = products.select("asin", "product_group")
    return (
        rows.lookup(groups)
        if isinstance(rows, BucketedTable)
        else lookup(rows, groups, "asin")
    )


def helpful_reviews(
    reviews: DataFrame, products: DataFrame, asin: str, limit: int = 5
) -> DataFrame:
    """Return a product's most helpful reviews: the top ``limit`` from each helpfulness order.

    Ratings only break ties. Duplicate reviews count towards the limit before being deduplicated.
    """
    product_reviews = _rows_for_product(reviews, products, asin).select(*REVIEW_COLUMNS)
    high_rating_order, low_rating_order = helpfulness_orders()
    combined = (
        product_reviews.orderBy(*high_rating_order)
        .limit(limit)
        .union(product_reviews.orderBy(*low_rating_order).limit(limit))
    )
    return combined.distinct().orderBy(*high_rating_order)


def better_similar(
    links: DataFrame, products: DataFrame, asin: str, limit: int = 20
) -> DataFrame:
    """Return the products that ``asin`` lists as similar and that outsell it, best rank first."""
    source_rank = _product_by_asin(products, asin).selectExpr(
        "asin", "salesrank AS own_rank"
    )
    similar_asins = links.join(source_rank, "asin").selectExpr(
        "similar_asin AS asin", "own_rank"
    )
    return (
        join_selection(
            products.select("asin", "title", "salesrank"), similar_asins, "asin"
        )
        .filter("salesrank < own_rank")
        .drop("own_rank")
        .orderBy("salesrank", "asin")
        .limit(limit)
    )


def daily_rating(reviews: DataFrame, products: DataFrame, asin: str) -> DataFrame:
    """Return a product's mean rating for each review date, in date order."""
    return (
        _rows_for_product(reviews, products, asin)
        .groupBy("review_date")
        .agg(avg("rating").alias("avg_rating"))
        .orderBy("review_date")
    )


def top_sellers(products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by sales rank in each product group."""
    return (
        top_ranked_products(products, "product_group", limit)
        .orderBy("product_group", "place")
        .select("product_group", "asin", "title", "salesrank")
    )


def helpful_products(
    reviews: DataFrame | BucketedTable, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by mean helpful votes per review."""
    return most_helpful_products(reviews, products, limit).drop("review_count")


def helpful_categories(
    reviews: DataFrame | BucketedTable,
    product_categories: DataFrame | BucketedTable,
    categories: DataFrame,
    limit: int = 5,
) -> DataFrame:
    """Return the top categories by mean helpful votes, weighting reviews equally."""
    return top_categories_by_helpfulness(
        reviews.transform(helpful_totals), product_categories, categories, limit
    )


def top_reviewers(
    reviews: DataFrame | BucketedTable, products: DataFrame, limit: int = 10
) -> DataFrame:
    """List reviewers by product group, most active first, up to ``limit`` rows in total."""
    return (
        review_counts_by_group(reviews, products)
        .orderBy("product_group", desc("review_count"), "customer_id")
        .limit(limit)
    )


def top_ranked_products(
    products: DataFrame, group_column: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` products by sales rank per group, with their ``place``."""
    ranked = products.filter("salesrank IS NOT NULL")
    return top_per_group(ranked, [group_column], ["salesrank", "asin"], limit)


def helpful_totals(reviews: DataFrame) -> DataFrame:
    """Compute ``helpful_sum``, ``review_count`` and their ratio ``avg_helpful`` per ASIN.

    Both helpfulness reports share this exact plan, so a query combining them computes it once.
    """
    return reviews.groupBy("asin").agg(
        expr("sum(helpful) AS helpful_sum"),
        expr("count(*) AS review_count"),
        expr("sum(helpful) / count(*) AS avg_helpful"),
    )


def most_helpful_products(
    reviews: DataFrame | BucketedTable, products: DataFrame, limit: int
) -> DataFrame:
    """Return the top products by mean helpful votes in ``reviews``, with their review counts."""
    return top_products_by_helpfulness(
        reviews.transform(helpful_totals), products, limit
    )


def top_products_by_helpfulness(
    totals: DataFrame | BucketedTable, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by ``avg_helpful`` from :func:`helpful_totals`, with their titles."""
    order = (desc("avg_helpful"), "asin")
    product_means = all_rows(totals)
    if not is_small(products):
        if isinstance(totals, BucketedTable):
            matched_totals = totals.lookup(products, "left_semi")
        else:
            matched_totals = totals.join(products, "asin", "left_semi")
        # Broadcast only the top ``limit`` rows to avoid shuffling titles in the join.
        product_means = broadcast(matched_totals.orderBy(*order).limit(limit))
    with_titles = product_means.join(products, "asin").select(
        "asin", "title", "review_count", "avg_helpful"
    )
    return with_titles.orderBy(*order).limit(limit)


def top_categories_by_helpfulness(
    totals: DataFrame | BucketedTable,
    product_categories: DataFrame | BucketedTable,
    categories: DataFrame,
    limit: int = 5,
) -> DataFrame:
    """Return the top categories by mean helpful votes, rolled up from :func:`helpful_totals`."""
    return (
        _sum_by_category(totals, product_categories)
        .join(categories, "category_id")
        .selectExpr("category_name", "helpful_sum / review_count AS avg_helpful")
        .orderBy(desc("avg_helpful"), "category_name")
        .limit(limit)
    )


def category_helpful_totals(
    reviews: DataFrame, product_categories: DataFrame
) -> DataFrame:
    """Compute ``review_count`` and ``helpful_sum`` per ``category_id``.

    Reviews are pre-aggregated by product, so only one row per product fans out to categories.
    """
    return _sum_by_category(helpful_totals(reviews), product_categories)


def review_counts_by_group(
    reviews: DataFrame | BucketedTable, products: DataFrame
) -> DataFrame:
    """Count reviews per product group and customer."""
    return (
        with_product_group(
            reviews.transform(lambda df: df.select("asin", "customer_id")), products
        )
        .groupBy("product_group", "customer_id")
        .agg(count("*").alias("review_count"))
    )


def _sum_by_category(
    totals: DataFrame | BucketedTable, tags: DataFrame | BucketedTable
) -> DataFrame:
    if isinstance(totals, BucketedTable) and isinstance(tags, BucketedTable):
        tagged_totals = tags.join(totals)
    else:
        tagged_totals = lookup(all_rows(tags), all_rows(totals), "asin")
    return tagged_totals.groupBy("category_id").agg(
        F.sum("review_count").alias("review_count"),
        F.sum("helpful_sum").alias("helpful_sum"),
    )


def _product_by_asin(products: DataFrame, asin: str) -> DataFrame:
    """Return the product for ``asin`` with a broadcast hint.

    ASIN is the key, so at most one row matches. The filter is pushed down to both sides of a join.
    """
    return broadcast(products.filter(col("asin") == asin))


def _rows_for_product(df: DataFrame, products: DataFrame, asin: str) -> DataFrame:
    return df.join(_product_by_asin(products, asin), "asin", "left_semi")
