"""Jobs that load staged (parsed but not validated) products and reviews into a store.

Each job is a single commit. Rejected rows are written, with their ``problem``, to the quarantine
tables ``quarantined_products`` and ``quarantined_reviews``. An upsert rewrites only the files in
which a value actually changes, and logs the changed keys to ``upserted_products`` or
``upserted_reviews``, overwriting the previous upsert's log.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfscope.operators import normalize, upserts
from shelfscope.operators.normalize import (
    accepted_rows,
    rejected_rows,
    staged_links,
    staged_tags,
)
from shelfscope.plans.compose import Step, run_concurrently, run_dag
from shelfscope.plans.joins import KeyFilter, lookup
from shelfscope.plans.scratch import materialize, scratch_scope
from shelfscope.plans.sieve import sparse_lookup
from shelfscope.schema import PRODUCTS, REVIEWS, Table
from shelfscope.sources.store import Transaction, Rows, Store

PRODUCT_TABLES = ("products", "categories", "product_categories", "similar_products")

SOURCE_SEQ_DDL = "source_seq bigint"
"""Provenance column identifying the staged row that a stored product or review came from."""


def merge_products(
    store: Store, staged_df: DataFrame, tables: Collection[str] = PRODUCT_TABLES
) -> dict[str, int]:
    """Insert staged products in arrival order, with their tags and links, into ``tables``.

    A row whose id or ASIN already exists is skipped, but its tags and links are still added to the
    product with that ASIN. Each write starts as soon as its upstream tables are written, so links
    do not wait for categories. Returns the number of rows written to each table.
    """
    txn = store.change()
    snapshot = txn.before
    validated_df = normalize.validate_products(staged_df)
    accepted_df = accepted_rows(validated_df)

    def build_products() -> DataFrame:
        inserts_df = normalize.new_products(snapshot["products"], accepted_df, ["seq"])
        return inserts_df.withColumnRenamed("seq", "source_seq")

    def build_categories() -> DataFrame:
        last_id = txn.last_id("categories")
        return normalize.new_categories(
            snapshot["categories"], staged_tags(staged_df), last_id
        )

    def build_product_categories() -> DataFrame:
        parents = txn.after()
        tags_df = lookup(
            staged_tags(accepted_df),
            parents["products"].select("asin"),
            "asin",
            "left_semi",
        )
        return normalize.new_product_categories(
            snapshot["product_categories"], tags_df, parents["categories"]
        )

    def build_links() -> DataFrame:
        products_df = txn.after()["products"]
        return normalize.new_links(
            snapshot["similar_products"], staged_links(accepted_df), products_df
        )

    quarantine_writes = (
        _quarantine(txn, "products", validated_df) if "products" in tables else {}
    )
    steps = {
        name: Step(partial(txn.append, name, df))
        for name, df in quarantine_writes.items()
    }

    def add_step(table: str, rows: Rows, *upstream_tables: str) -> None:
        if table in tables:
            dependencies = [name for name in upstream_tables if name in tables]
            steps[table] = Step(partial(txn.append, table, rows), dependencies)

    add_step("products", build_products)
    add_step("categories", build_categories)
    add_step("similar_products", build_links, "products")
    add_step("product_categories", build_product_categories, "products", "categories")
    with scratch_scope(store.spark):
        run_dag(store.spark, steps)
    txn.commit()
    return txn.row_counts


def upsert_products(store: Store, staged_df: DataFrame) -> DataFrame:
    """Upsert the latest title, group and rank, and return all products with their ``action``."""
    txn = store.change()
    existing_df = txn.before["products"]
    validated_df = normalize.validate_products(staged_df)
    with scratch_scope(store.spark):
        latest_df = upserts.latest_products(existing_df, accepted_rows(validated_df))
        changes_df = upserts.product_changes(existing_df, accepted_rows(latest_df))
        appends = _quarantine(txn, "products", validated_df.unionByName(latest_df))
        return _commit_upsert(
            txn, PRODUCTS, upserts.PRODUCT_VALUE_COLUMNS, changes_df, appends
        )


def add_customers(store: Store, staged_df: DataFrame) -> None:
    """Insert new customers from the valid staged reviews, without storing the reviews."""
    txn = store.change()
    validated_df = normalize.validate_reviews(staged_df, txn.before["products"])
    with scratch_scope(store.spark):
        txn.write_together(append=_build_customer_write(txn, validated_df))
    txn.commit()


def append_reviews(store: Store, staged_df: DataFrame) -> dict[str, int]:
    """Append the valid staged reviews, including duplicates, and insert their new customers."""
    txn = store.change()
    write_appended_reviews(txn, staged_df)
    txn.commit()
    return txn.row_counts


def write_appended_reviews(txn: Transaction, staged_df: DataFrame) -> None:
    """Run the writes for :func:`append_reviews`. The caller must commit the transaction."""
    snapshot = txn.before
    validated_df = normalize.validate_reviews(staged_df, snapshot["products"])

    def build_reviews() -> DataFrame:
        last_id = txn.last_id("reviews")
        return normalize.new_reviews(
            accepted_rows(validated_df), ["seq"], last_id, "seq AS source_seq"
        )

    with scratch_scope(txn.store.spark):
        txn.write_together(
            append={
                "reviews": build_reviews,
                "quarantined_reviews": rejected_rows(validated_df),
            }
            | _build_customer_write(txn, validated_df)
        )


def upsert_reviews(store: Store, staged_df: DataFrame) -> DataFrame:
    """Update the votes of existing reviews and insert new reviews, deduplicated.

    Returns all reviews with their ``action``.
    """
    txn = store.change()
    snapshot = txn.before
    validated_df = normalize.validate_reviews(staged_df, snapshot["products"])
    with scratch_scope(store.spark):
        last_id = txn.last_id("reviews")
        changes_df = upserts.review_changes(
            snapshot["reviews"], accepted_rows(validated_df), last_id
        )
        appends = _build_customer_write(txn, validated_df) | _quarantine(
            txn, "reviews", validated_df
        )
        return _commit_upsert(
            txn, REVIEWS, upserts.REVIEW_VALUE_COLUMNS, changes_df, appends
        )


def _commit_upsert(
    txn: Transaction,
    table: Table,
    values: Sequence[str],
    changes_df: DataFrame,
    appends: Mapping[str, Rows],
) -> DataFrame:
    """Commit a table's inserts and updates, and return all its rows with their ``action``."""
    changes_df = materialize(changes_df, "changes")
    log_table = f"upserted_{table.name}"
    updates_df = changes_df.filter("action = 'updated'")

    def find_stale_rows(df: DataFrame) -> DataFrame:
        key_filter = KeyFilter(updates_df.select(*table.key))
        return key_filter.having(
            upserts.filter_to_batch_products(df, updates_df), table.key, salt=False
        )

    apply_updates = partial(
        upserts.with_updates, updates=updates_df, key=table.key, values=values
    )
    inserts_df = changes_df.filter("action = 'inserted'").drop("action")
    writes = [
        partial(txn.rewrite, table.name, find_stale_rows, apply_updates, inserts_df),
        partial(
            txn.write_together,
            appends,
            {log_table: changes_df.select(*table.key, "action")},
        ),
    ]
    run_concurrently(txn.store.spark, writes)
    txn.commit()
    after = txn.after()
    result_df = sparse_lookup(
        after[table.name], after[log_table], table.key, "left", salt=False
    )
    return result_df.selectExpr(*table.columns, "coalesce(action, 'kept') AS action")


def _build_customer_write(txn: Transaction, validated_df: DataFrame) -> dict[str, Rows]:
    """Build the write that inserts new customers from the accepted reviews."""
    existing_df = txn.before["customers"]
    return {
        "customers": lambda: normalize.new_customers(
            existing_df, accepted_rows(validated_df)
        )
    }


def _quarantine(
    txn: Transaction, table: str, validated_df: DataFrame
) -> dict[str, Rows]:
    """Build the write that quarantines rejected rows, skipping any already quarantined."""
    name = f"quarantined_{table}"
    rejected_df = rejected_rows(validated_df)
    return {
        name: (
            rejected_df.subtract(txn.before[name])
            if txn.has_table(name)
            else rejected_df
        )
    }
