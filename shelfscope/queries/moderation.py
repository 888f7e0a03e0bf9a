"""Queries on the review moderation queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs.moderation import moderate_queue, find_rings_with_queue
from shelfscope.plans.scratch import materialize_and_clean_up
from shelfscope.queries.workspace import copy_store
from shelfscope.sources.tables import read_table, read_tables


def moderate_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queue against a copy of the store and return each review with its outcome."""
    queue = read_table(spark, data_dir, "queued_reviews")
    return moderate_queue(copy_store(spark, data_dir), queue)


def ring_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ring members from stored and queued reviews, even those with no queued review."""
    tables = read_tables(spark, data_dir)
    reviews = tables["reviews"]
    queue = tables["queued_reviews"]
    return materialize_and_clean_up(
        spark, lambda: find_rings_with_queue(reviews, queue), "ring_members"
    )
