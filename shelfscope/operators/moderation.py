"""Validation and outcome assignment for reviews in the moderation queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfscope.operators.normalize import accepted_rows, validate_reviews
from shelfscope.operators.upserts import REVIEW_NATURAL_KEY
from shelfscope.plans.scratch import materialize
from shelfscope.plans.sieve import bloom_filter_rows, sparse_lookup
from shelfscope.schema import QUEUED_REVIEWS
from shelfscope.sources.tables import Tables


def with_zero_votes(queued: DataFrame) -> DataFrame:
    """Add ``votes`` and ``helpful`` columns set to 0, since unpublished reviews have no votes."""
    return queued.withColumns({"votes": lit(0), "helpful": lit(0)})


def validate_queue(queue: DataFrame, tables: Tables) -> DataFrame:
    """Set each queued row's ``outcome`` to ``invalid``, ``repeat``, or null if valid and new.

    Invalid rows give the reason in ``problem``. A row is a duplicate (``repeat``) if its product,
    customer, date and rating match a stored review or a queued one with a lower ``queue_id``.
    """
    key_cols = list(REVIEW_NATURAL_KEY)
    checked = materialize(
        validate_reviews(with_zero_votes(queue), tables["products"]), "screened"
    )
    queued = accepted_rows(checked).selectExpr(
        *key_cols, "queue_id", "false AS is_stored"
    )
    published = tables["reviews"].selectExpr(
        *key_cols, "NULL AS queue_id", "true AS is_stored"
    )
    duplicates = (
        queued.union(bloom_filter_rows(published, queued.select(*key_cols)))
        .groupBy(*key_cols)
        .agg(
            expr("min(queue_id) AS first_id"),
            expr("any(is_stored) AS is_stored"),
            expr("count(*) AS sightings"),
        )
        .filter("sightings > 1 AND first_id IS NOT NULL")
    )
    flagged = sparse_lookup(
        checked, materialize(duplicates, "repeated"), key_cols, "left"
    )
    is_duplicate = "is_stored OR queue_id > first_id OR queue_id IS NULL"
    return flagged.selectExpr(
        *QUEUED_REVIEWS.columns,
        f"""CASE WHEN problem IS NOT NULL THEN 'invalid'
                 WHEN {is_duplicate} THEN 'repeat' END AS outcome""",
        "problem",
    )


def hold_ring_reviews(validated: DataFrame, ring_members: DataFrame) -> DataFrame:
    """Fill null outcomes with ``held`` (plus ``ring_id``) for ring members, else ``published``."""
    return sparse_lookup(validated, ring_members, ["customer_id"], "left").selectExpr(
        *QUEUED_REVIEWS.columns,
        "coalesce(outcome, IF(ring_id IS NULL, 'published', 'held')) AS outcome",
        "IF(outcome IS NULL, ring_id, NULL) AS ring_id",
        "problem",
    )
