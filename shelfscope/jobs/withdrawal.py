"""Roll back a load, leaving the store as if the load had never run.

Later loads depend on it: it caused their conflicting records to be skipped, supplied the products
that their tags, links and reviews reference, and inserted rows that they also contained. Every load
with an id therefore stamps its rows with its ``load_no`` and keeps a journal of its input. A
withdrawal replays the journals of all later loads at once, without rereading their dumps:

1. Id and ASIN conflicts between their records are resolved again, in the original order.
2. That determines the load in which each product first exists. A journaled row is valid if the
   products it references existed as of its own load.
3. Each row is stamped with the first load that supplies it, so any load can be withdrawn next.

Only files with rows from those loads, or rows of removed products, are rewritten; for reviews, only
files that lose a row. Other jobs, and loads without an id, are not replayed. Their rows are kept
unless their product is removed, and deleted rows are not restored. The logs of rejected files,
rejected rows and orphans remain as an audit trail of what each load encountered when it ran.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfscope.jobs.load import get_change_name
from shelfscope.operators import normalize
from shelfscope.operators.parsing import RECORD_KEY
from shelfscope.operators.reconciliation import product_changes
from shelfscope.plans.compose import Step, run_dag, union_all
from shelfscope.plans.joins import KeyFilter, lookup
from shelfscope.plans.scratch import materialize, scratch_scope
from shelfscope.plans.sieve import narrowed, sparse_lookup
from shelfscope.schema import CUSTOMERS, PRODUCT_CATEGORIES, SIMILAR_PRODUCTS, Table
from shelfscope.sources.store import Transaction, Store
from shelfscope.sources.tables import Tables

# Matches rows whose product would never exist, or would only be inserted by a later load.
_PRODUCT_NOT_YET_LOADED = "since IS NULL OR since > load_no"
_FIRST_LOAD_EXPR = "min(load_no) AS load_no"


def withdraw_load(store: Store, load_id: str) -> DataFrame:
    """Roll back a completed load in a single commit and return the effect on every product.

    Remaining categories and reviews keep their ids. Withdrawing the same load again is a no-op.
    The load id stays reserved, so a scheduler that reruns the load does not restore it.
    """
    txn_name = f"withdrawal {load_id}"
    before = store.tables()
    if not store.has_applied(txn_name):
        txn = store.change(txn_name)
        if get_change_name(load_id) not in txn.notes:
            raise ValueError(f"the store has no journal of a finished load {load_id!r}")
        with scratch_scope(store.spark):
            withdrawal = _Withdrawal(txn, txn.notes.pop(get_change_name(load_id)))
            run_dag(store.spark, withdrawal.steps())
        txn.commit()
    return product_changes(before, store.tables())


class _Withdrawal:
    """The writes that roll back one load. The constructor resolves the resulting products."""

    def __init__(self, txn: Transaction, load_no: int):
        self.change = txn
        self.stored = partial(_get_table_with_load_no, txn.before_in_full)
        load_col = col("load_no")
        self.is_own = load_col.eqNullSafe(load_no)
        self.is_later = load_col > load_no
        self.is_replayed = load_col >= load_no
        self.is_fixed = load_col.isNull() | (load_col < load_no)

        base_df = self.stored("products").filter(self.is_fixed)
        records_df = self._offered("records")
        resolved_df = normalize.new_products(
            base_df, records_df, ["load_no", *RECORD_KEY]
        )
        self.winners = materialize(resolved_df.drop(*RECORD_KEY), "winners")
        first_load_df = self.winners.selectExpr("asin", "load_no AS since")
        self.since = base_df.selectExpr("asin", "0L AS since").union(first_load_df)
        replayed_df = (
            self.stored("products")
            .filter(self.is_replayed)
            .join(first_load_df, "asin", "left")
        )
        self.delayed = materialize(
            replayed_df.filter(_PRODUCT_NOT_YET_LOADED).select("asin", "since"),
            "delayed",
        )
        self.vanished = KeyFilter(self.delayed.filter("since IS NULL").select("asin"))

    def steps(self) -> dict[str, Step]:
        journal_cleanup_steps = {
            table: Step(partial(self._forget, table))
            for table in ("journal_records", "journal_tags", "journal_links")
        }
        return journal_cleanup_steps | {
            "products": Step(self._products),
            "categories": Step(self._categories),
            "tags": Step(self._tags),
            "links": Step(self._links),
            "reviews": Step(self._reviews),
            "customers": Step(self._customers, ["reviews"]),
        }

    def _products(self) -> None:
        """Replay products. A record selected again keeps its stored row and any later updates."""
        existing_df = self.stored("products").filter(self.is_replayed)
        join_keys = ["product_id", "asin", "load_no"]
        retained_df = existing_df.join(self.winners, join_keys, "left_semi")
        self._redo(
            "products",
            union_all(
                [retained_df, self.winners.join(existing_df, join_keys, "left_anti")]
            ),
        )

    def _categories(self) -> None:
        """Drop the withdrawn load's categories unless a later load or another job uses them."""
        categories_df = self.stored("categories")
        tags_df = self.stored("product_categories")
        first_load_df = (
            self._offered("tags").groupBy("category_name").agg(expr(_FIRST_LOAD_EXPR))
        )
        used_df = (
            tags_df.filter("load_no IS NULL")
            .selectExpr("category_id", "true AS is_used")
            .distinct()
        )
        reassigned_df = (
            categories_df.filter(self.is_own)
            .drop("load_no")
            .join(first_load_df, "category_name", "left")
            .join(used_df, "category_id", "left")
            .filter("load_no IS NOT NULL OR is_used")
        )
        self._redo(
            "categories",
            categories_df.filter(self.is_later).unionByName(
                reassigned_df.drop("is_used")
            ),
        )

    def _tags(self) -> None:
        tags_df = self._offered("tags")
        categories_df = self.change.before["categories"]
        pairs_df = lookup(
            self._in_time(tags_df, "asin"),
            categories_df,
            "category_name",
            keys_from=tags_df,
        )
        self._redo(
            "product_categories",
            self._first_offers(pairs_df, PRODUCT_CATEGORIES),
            "asin",
        )

    def _links(self) -> None:
        asin_cols = SIMILAR_PRODUCTS.key
        links_df = self._in_time(self._offered("links"), *asin_cols)
        self._redo(
            "similar_products",
            self._first_offers(links_df, SIMILAR_PRODUCTS),
            *asin_cols,
        )

    def _reviews(self) -> None:
        """Move reviews between their table and the journal, which holds orphaned reviews."""
        reviews_df = self.stored("reviews")
        journal_df = self.change.before["journal_reviews"]
        affected_df = sparse_lookup(
            reviews_df.filter(~self.is_own), self.delayed, ["asin"]
        )
        orphaned_df = materialize(
            affected_df.filter(_PRODUCT_NOT_YET_LOADED), "lost_reviews"
        )
        orphan_filter = KeyFilter(orphaned_df.select("review_id"))
        pending_df = lookup(journal_df.filter(~self.is_own), self.since, "asin", "left")
        has_product = expr("since <= load_no").eqNullSafe(True)
        order_cols = ["load_no", "file_name", "line_no"]
        last_id = self.change.last_id("reviews")
        self.change.rewrite(
            "reviews",
            lambda df: union_all(
                [df.filter(self.is_own), orphan_filter.having(df, "review_id")]
            ),
            lambda df: orphan_filter.lacking(
                df.filter(~self.is_own), "review_id", salt=False
            ),
            normalize.new_reviews(
                pending_df.filter(has_product), order_cols, last_id, "load_no"
            ),
        )
        unmatched_df = union_all(
            [
                pending_df.filter(~has_product),
                orphaned_df.selectExpr("*", "review_id line_no"),
            ]
        )
        self.change.replace(
            "journal_reviews", unmatched_df.to(journal_df.schema.toNullable())
        )

    def _customers(self) -> None:
        reviews_df = _get_table_with_load_no(self.change.after(in_full=True), "reviews")
        untracked_df = reviews_df.filter("load_no IS NULL")
        replayed_df = (
            self.stored("customers").filter(self.is_replayed).select("customer_id")
        )
        other_job_reviews_df = lookup(
            untracked_df, replayed_df, "customer_id", "left_semi"
        )
        candidates_df = reviews_df.filter(self.is_later).unionByName(
            other_job_reviews_df
        )
        self._redo("customers", self._first_offers(candidates_df, CUSTOMERS))

    def _forget(self, table: str) -> None:
        is_withdrawn = self.is_own
        self.change.rewrite(
            table,
            lambda df: df.filter(is_withdrawn),
            lambda df: df.filter(~is_withdrawn),
        )

    def _offered(self, kind: str) -> DataFrame:
        return self.change.before[f"journal_{kind}"].filter(self.is_later)

    def _in_time(self, candidates_df: DataFrame, *asin_cols: str) -> DataFrame:
        """Return the rows whose products would have existed by the end of the row's own load."""
        valid_df = candidates_df
        for asin_col in asin_cols:
            valid_df = lookup(
                valid_df,
                self.since.toDF(asin_col, "since"),
                asin_col,
                keys_from=candidates_df,
            )
            valid_df = valid_df.filter("since <= load_no").drop("since")
        return valid_df

    def _first_offers(self, candidates_df: DataFrame, table: Table) -> DataFrame:
        """Return each key with its earliest load, excluding keys stored outside the replay."""
        first_load_df = materialize(
            candidates_df.groupBy(*table.key).agg(expr(_FIRST_LOAD_EXPR)), "offers"
        )
        base_df = self.stored(table.name).filter(self.is_fixed).select(*table.key)
        base_df = narrowed(base_df, first_load_df.select(*table.key))
        return lookup(first_load_df, base_df, table.key, "left_anti", salt=False)

    def _redo(self, table: str, replayed_df: DataFrame, *asin_cols: str) -> None:
        """Replace the replayed rows and drop others whose ``asin_cols`` name a removed product."""

        def find_affected_rows(df: DataFrame) -> DataFrame:
            orphaned_dfs = (
                self.vanished.having(df, asin_col) for asin_col in asin_cols
            )
            return union_all([df.filter(self.is_replayed), *orphaned_dfs])

        def get_retained_rows(df: DataFrame) -> DataFrame:
            retained_df = df.filter(self.is_fixed)
            for asin_col in asin_cols:
                retained_df = self.vanished.lacking(retained_df, asin_col, keys_from=df)
            return retained_df

        self.change.rewrite(table, find_affected_rows, get_retained_rows, replayed_df)


def _get_table_with_load_no(tables: Tables, name: str) -> DataFrame:
    """Return a table, adding a null ``load_no`` column if no load with an id has written one."""
    df = tables[name]
    return (
        df
        if "load_no" in df.columns
        else df.withColumn("load_no", expr("bigint(NULL)"))
    )
