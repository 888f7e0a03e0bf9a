"""Process the moderation queue in one commit.

Valid, non-duplicate reviews are published unless their author is in a ring. The rest are upserted
into two side tables, which store each queued row once with its latest outcome:

====================  ============================================================
``held_reviews``      reviews by ring members, with their ring id, for a moderator
``rejected_reviews``  invalid reviews with their rejection reason, and duplicates
====================  ============================================================
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from shelfscope.graph.rings import RingRule, ring_members
from shelfscope.operators import normalize
from shelfscope.operators.moderation import (
    hold_ring_reviews,
    validate_queue,
    with_zero_votes,
)
from shelfscope.operators.upserts import REVIEW_NATURAL_KEY
from shelfscope.plans.compose import run_concurrently, union_all
from shelfscope.plans.joins import lookup
from shelfscope.plans.scratch import materialize, scratch_scope
from shelfscope.schema import QUEUED_REVIEWS
from shelfscope.sources.store import Transaction, Store
from shelfscope.sources.tables import Tables

HELD = "held_reviews"
REJECTED = "rejected_reviews"


def moderate_queue(
    store: Store, queue: DataFrame, rule: RingRule = RingRule()
) -> DataFrame:
    """Reject, hold or publish every queued review, and return each with its stored ``outcome``.

    Held reviews have a ``ring_id`` and published ones a ``review_id``. Ring detection covers all
    stored and queued reviews. If a queue is resubmitted, its published reviews count as duplicates.
    """
    change = store.change()
    queue = normalize.conform_to_schema(queue, QUEUED_REVIEWS)
    with scratch_scope(store.spark):
        classified = _compute_outcomes(queue, change.before, rule).withColumn(
            "run", lit(change.version)
        )
        held = classified.filter("outcome = 'held'").drop("problem")
        rejected = classified.filter("outcome IN ('invalid', 'repeat')").drop("ring_id")
        writes = [
            partial(
                _publish,
                change,
                with_zero_votes(classified.filter("outcome = 'published'")),
            ),
            partial(_upsert_side_table, change, HELD, held, queue),
            partial(_upsert_side_table, change, REJECTED, rejected, queue),
        ]
        run_concurrently(store.spark, writes)
    change.commit()
    published = change.written["reviews"]
    tables = store.tables()
    unpublished = [
        tables[name].filter(col("run") == change.version) for name in (HELD, REJECTED)
    ]
    outcomes = union_all(
        [published.withColumn("outcome", lit("published")), *unpublished]
    )
    return outcomes.select(*QUEUED_REVIEWS.columns, "outcome", "ring_id", "review_id")


def find_rings_with_queue(
    reviews: DataFrame, queue: DataFrame, rule: RingRule = RingRule()
) -> DataFrame:
    """Return the ring members among the authors of all stored and queued reviews."""
    return ring_members(
        union_all(rows.select(*REVIEW_NATURAL_KEY) for rows in (reviews, queue)), rule
    )


def _compute_outcomes(queue: DataFrame, tables: Tables, rule: RingRule) -> DataFrame:
    checks = [
        lambda: materialize(validate_queue(queue, tables), "screened"),
        lambda: materialize(
            find_rings_with_queue(tables["reviews"], queue, rule), "ring_members"
        ),
    ]
    return materialize(
        hold_ring_reviews(*run_concurrently(queue.sparkSession, checks)), "outcomes"
    )


def _publish(change: Transaction, rows: DataFrame) -> None:
    last_id = change.last_id("reviews")
    existing_customers = change.before["customers"]
    change.write_together(
        append={
            "reviews": partial(
                normalize.new_reviews, rows, ["queue_id"], last_id, "queue_id"
            ),
            "customers": partial(normalize.new_customers, existing_customers, rows),
        }
    )


def _upsert_side_table(
    change: Transaction, table: str, rows: DataFrame, queue: DataFrame
) -> None:
    """Upsert rows into a side table, replacing earlier runs' outcomes for the rows of this queue."""
    if not change.has_table(table):
        change.append(table, rows)
        return
    # Join on a struct because struct equality is null-safe for its fields.
    join_key = struct(*QUEUED_REVIEWS.columns).alias("queued")

    def filter_by_queue(existing: DataFrame, how: str) -> DataFrame:
        joined = lookup(
            existing.select("*", join_key),
            queue.select(join_key),
            "queued",
            how,
            salt=False,
        )
        return joined.drop("queued")

    select_matched, select_unmatched = (
        partial(filter_by_queue, how=how) for how in ("left_semi", "left_anti")
    )
    change.rewrite(table, select_matched, select_unmatched, rows)
