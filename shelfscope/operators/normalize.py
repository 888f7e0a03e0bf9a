"""Compute the rows to insert into each store table from new input.

All tables except reviews are insert-if-absent: existing rows take precedence and keep their ids,
so loading them is idempotent. Reviews are appended without deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfscope.functions.text import default_if_empty
from shelfscope.functions.validity import (
    product_rejection_reason,
    review_rejection_reason,
)
from shelfscope.plans.first_come import deduplicate_first_wins
from shelfscope.plans.joins import is_small, lookup
from shelfscope.plans.ordering import number_lines, number_rows
from shelfscope.plans.scratch import materialize
from shelfscope.plans.sieve import narrowed
from shelfscope.schema import (
    CATEGORIES,
    MISSING_GROUP,
    MISSING_TITLE,
    PRODUCTS,
    REVIEW_FIELDS,
    REVIEW_TIME,
    REVIEWS,
    Table,
)

PRODUCT_KEYS = ("product_id", "asin")


def conform_to_schema(rows: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select the table's columns in their declared order and types, then ``extra_columns``."""
    casts = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    ]
    return rows.selectExpr(*casts, *extra_columns)


def fill_defaults(products: DataFrame) -> DataFrame:
    """Replace null or empty titles and product groups with the store's placeholders."""
    return products.withColumns(
        {
            "title": default_if_empty("title", MISSING_TITLE),
            "product_group": default_if_empty("product_group", MISSING_GROUP),
        }
    )


def validate_products(staged: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each staged product's rejection reason, or null if valid."""
    return staged.withColumn("problem", product_rejection_reason())


def validate_reviews(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each staged review's rejection reason, or null if valid."""
    flagged = lookup(
        staged, products.selectExpr("asin", "true AS is_known"), "asin", "left"
    )
    rejection_reason = review_rejection_reason(col("is_known").isNotNull())
    return flagged.select(*staged.columns, rejection_reason.alias("problem"))


def accepted_rows(validated: DataFrame) -> DataFrame:
    return validated.filter("problem IS NULL").drop("problem")


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.filter("problem IS NOT NULL")


def staged_tags(staged: DataFrame) -> DataFrame:
    """Return ``(asin, category_name)`` for each staged product's distinct, non-empty tags."""
    tags = staged.selectExpr(
        "asin", "explode(array_distinct(category_tags)) AS category_name"
    )
    return tags.filter("category_name <> ''")


def staged_links(staged: DataFrame) -> DataFrame:
    """Explode the staged products' similar ASINs into ``(asin, similar_asin)`` rows."""
    return staged.selectExpr("asin", "explode(similar_asins) AS similar_asin")


def new_products(
    stored: DataFrame, records: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the records that can be inserted in ``order`` without an id or ASIN conflict."""
    candidates = records
    for key in PRODUCT_KEYS:
        candidates = lookup(
            candidates,
            stored.select(key),
            key,
            "left_anti",
            keys_from=records,
            salt=False,
        )
    return fill_defaults(
        conform_to_schema(
            deduplicate_first_wins(candidates, PRODUCT_KEYS, order), PRODUCTS, *order
        )
    )


def new_categories(stored: DataFrame, tags: DataFrame, last_id: int) -> DataFrame:
    """Return categories for new tags, with ids assigned in name order after ``last_id``."""
    new_names = absent(tags.select("category_name"), stored.select("category_name"))
    return conform_to_schema(
        number_rows(new_names, ["category_name"], "category_id", last_id), CATEGORIES
    )


def new_product_categories(
    stored: DataFrame, tags: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return new product-category pairs from existing products' ``(asin, category_name)`` rows."""
    pairs = lookup(tags.select("asin", "category_name"), categories, "category_name")
    return absent(pairs.select("asin", "category_id"), stored)


def new_customers(stored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the distinct customer ids in ``reviews`` that are not stored yet."""
    return absent(reviews.select("customer_id"), stored)


def flag_links(links: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(asin, similar_asin)`` rows with ``is_whole``, true if both products exist."""
    flagged = links.select("asin", "similar_asin")
    for key in ("asin", "similar_asin"):
        known_asins = products.selectExpr(f"asin AS {key}", f"true AS has_{key}")
        flagged = lookup(flagged, known_asins, key, "left", keys_from=links, salt=False)
    return flagged.selectExpr(
        "asin",
        "similar_asin",
        "has_asin IS NOT NULL AND has_similar_asin IS NOT NULL AS is_whole",
    )


def resolved_links(links: DataFrame, products: DataFrame) -> DataFrame:
    """Return links between existing products, preserving direction, duplicates and self-links."""
    return flag_links(links, products).filter("is_whole").drop("is_whole")


def dangling_links(links: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct links that reference a missing product and may be resolved later."""
    unresolved = flag_links(links, products).filter("asin IS NOT NULL AND NOT is_whole")
    return unresolved.drop("is_whole").distinct()


def new_links(stored: DataFrame, links: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct links between existing products, excluding links already stored."""
    return absent(resolved_links(links, products), stored)


def new_reviews(
    reviews: DataFrame, order: Sequence[str], last_id: int, *provenance: str
) -> DataFrame:
    """Conform ``reviews`` to the reviews schema, assigning ids in ``order`` after ``last_id``."""
    numbered = number_rows(
        reviews.select(*order, *REVIEW_FIELDS), order, "review_id", last_id
    )
    return conform_to_schema(
        numbered.withColumn("review_time", lit(REVIEW_TIME)), REVIEWS, *provenance
    )


def new_dump_reviews(reviews: DataFrame, last_id: int) -> DataFrame:
    """Conform dump reviews to the reviews schema, assigning ids in file order after ``last_id``."""
    lines = reviews.select("file_name", "line_no", "review_time", *REVIEW_FIELDS)
    return conform_to_schema(number_lines(lines, "review_id", last_id), REVIEWS)


def absent(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` missing from ``stored``, a table with the same columns."""
    if is_small(stored):
        return rows.distinct().join(stored, rows.columns, "left_anti")
    # Materializing gives the rows a known size and stops Spark from pushing the join below the
    # deduplication, which would shuffle all duplicates of a frequent row to one task.
    candidates = materialize(rows.distinct(), "offered")
    return lookup(
        candidates, narrowed(stored, candidates), rows.columns, "left_anti", salt=False
    )
