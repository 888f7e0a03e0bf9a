"""Last-write-wins upserts, and deduplication of previously loaded reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by, struct, xxhash64

from shelfscope.operators.normalize import conform_to_schema, fill_defaults, new_reviews
from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import KeyFilter, join_selection, lookup
from shelfscope.plans.ranking import latest_per_key
from shelfscope.plans.scratch import materialize
from shelfscope.plans.sieve import narrowed, sparse_lookup
from shelfscope.schema import PRODUCTS, REVIEW_FIELDS, REVIEWS

# Identifies a review across crawls. Vote counts are excluded because they grow over time.
REVIEW_NATURAL_KEY = ("asin", "customer_id", "review_date", "rating")
# Columns that a later crawl overwrites.
PRODUCT_VALUE_COLUMNS = ("title", "product_group", "salesrank")
REVIEW_VALUE_COLUMNS = ("votes", "helpful")


def latest_products(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the latest staged row per ASIN, setting ``problem`` if a new ASIN's id is taken.

    An id belongs to the stored product that uses it, or otherwise to the new ASIN whose latest
    row has the lowest ``seq``.
    """
    latest = materialize(
        fill_defaults(latest_per_key(staged, ["asin"], ["seq"])).join(
            stored.selectExpr("asin", "true AS is_stored"), "asin", "left"
        ),
        "latest_products",
    )
    id_availability = (
        latest.filter("is_stored IS NULL")
        .groupBy("product_id")
        .agg(F.min("seq").alias("seq"))
        .join(stored.select("product_id", "asin"), "product_id", "left")
        .selectExpr("seq", "asin IS NULL AS id_is_free")
    )
    return latest.join(id_availability, "seq", "left").selectExpr(
        *staged.columns, "IF(is_stored OR id_is_free, NULL, 'id_taken') AS problem"
    )


def product_changes(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Return inserts and updates from accepted :func:`latest_products` rows, with an ``action``.

    An updated product keeps its stored id.
    """
    incoming = materialize(conform_to_schema(latest, PRODUCTS), "incoming_products")
    existing = filter_to_batch_products(stored, incoming).select(
        "asin", struct("product_id", *PRODUCT_VALUE_COLUMNS).alias("old")
    )
    return (
        lookup(incoming, existing, "asin", "left", salt=False)
        .filter(f"old IS NULL OR {_change_condition(PRODUCT_VALUE_COLUMNS)}")
        .selectExpr(
            "coalesce(old.product_id, product_id) AS product_id",
            "asin",
            *PRODUCT_VALUE_COLUMNS,
            "IF(old IS NULL, 'inserted', 'updated') AS action",
        )
    )


def review_changes(stored: DataFrame, staged: DataFrame, last_id: int) -> DataFrame:
    """Return inserts and updates from each review's latest valid staged row, with an ``action``.

    Existing reviews, including stored duplicates, get the new vote counts. New reviews are
    inserted once.
    """
    key_cols = list(REVIEW_NATURAL_KEY)
    latest = materialize(
        latest_per_key(staged.select("seq", *REVIEW_FIELDS), key_cols, ["seq"]),
        "latest_reviews",
    )
    existing = narrowed(
        filter_to_batch_products(stored, latest), latest.select(*key_cols)
    ).select(
        "review_id",
        "review_time",
        *key_cols,
        struct(*REVIEW_VALUE_COLUMNS).alias("old"),
    )
    matched = materialize(join_selection(existing, latest, key_cols), "matched_reviews")
    updated = matched.filter(_change_condition(REVIEW_VALUE_COLUMNS)).withColumn(
        "action", lit("updated")
    )
    unmatched = latest.join(matched.select("seq").distinct(), "seq", "left_anti")
    inserted = new_reviews(unmatched, ["seq"], last_id).withColumn(
        "action", lit("inserted")
    )
    return union_all([conform_to_schema(updated, REVIEWS, "action"), inserted])


def with_updates(
    stored: DataFrame, updates: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return ``stored`` with its ``values`` columns overwritten by updates matching on ``key``."""
    new_values = updates.select(*key, struct(*values).alias("_new"))
    update_exprs = {
        name: expr(f"IF(_new IS NULL, {name}, _new.{name})") for name in values
    }
    return (
        sparse_lookup(stored, new_values, key, "left", salt=False)
        .withColumns(update_exprs)
        .drop("_new")
    )


def filter_to_batch_products(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Prune ``stored`` to the batch's ASINs if they fit in an IN list, else return it unchanged."""
    return KeyFilter(batch.select("asin").distinct()).narrowed(stored, "asin")


def _change_condition(values: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS DISTINCT FROM old.{name}" for name in values)


def _provenance_columns(stored: DataFrame) -> list[str]:
    """List columns outside the review schema, except ``copies``, which deduplication recomputes."""
    return [name for name in stored.columns if name not in {*REVIEWS.columns, "copies"}]


def possible_repeats(reviews: DataFrame) -> DataFrame:
    """Return all candidate duplicate reviews, found by counting hashes instead of full rows.

    Hash collisions can produce false positives, which :func:`without_repeats` preserves.
    """
    hashed = reviews.withColumn("_mark", xxhash64(*REVIEW_FIELDS))
    duplicate_hashes = hashed.groupBy("_mark").count().filter("count > 1").drop("count")
    return (
        KeyFilter(materialize(duplicate_hashes, "shared_marks"))
        .having(hashed, "_mark")
        .drop("_mark")
    )


def without_repeats(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews, keeping the lowest id and counting occurrences in ``copies``."""
    passthrough_cols = ["review_time", *_provenance_columns(reviews)]
    return (
        reviews.groupBy(*REVIEW_FIELDS)
        .agg(
            expr("min(review_id) AS review_id"),
            *(min_by(name, "review_id").alias(name) for name in passthrough_cols),
            expr("count(*) AS copies"),
        )
        .select(*REVIEWS.columns, "copies", *_provenance_columns(reviews))
    )
