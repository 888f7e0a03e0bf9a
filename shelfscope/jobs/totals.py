"""Incrementally maintain the store's ``product_totals`` table without rescanning old reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit

from shelfscope.operators.normalize import accepted_rows, validate_reviews
from shelfscope.operators.totals import add_reviews, product_totals
from shelfscope.sources.store import Store

TOTALS_TABLE = "product_totals"


def build_totals(store: Store) -> None:
    """Fully recompute the totals from the stored reviews."""
    txn = store.change()
    txn.replace(TOTALS_TABLE, product_totals(txn.before["reviews"]))
    txn.commit()


def refresh_totals(store: Store, batch_name: str, staged_df: DataFrame) -> bool:
    """Add a batch's valid reviews to the totals.

    Idempotent: returns False and does nothing if the batch was already applied. The new totals
    and the record of the applied batch are committed atomically.
    """
    txn_name = f"totals {batch_name}"
    if store.has_applied(txn_name):
        return False
    txn = store.change(txn_name)
    accepted_df = accepted_rows(validate_reviews(staged_df, txn.before["products"]))
    txn.replace(TOTALS_TABLE, add_reviews(txn.before[TOTALS_TABLE], accepted_df))
    txn.commit()
    return True


def split_by_month(staged_df: DataFrame) -> dict[str, DataFrame]:
    """Split staged reviews by arrival month, with keys such as ``2025-01``, oldest first."""
    months_df = staged_df.selectExpr(
        "sort_array(collect_set(trunc(date(received_at), 'month')))"
    )
    return {
        f"{month:%Y-%m}": staged_df.filter(
            # A range predicate on the raw column is pushed down to skip other months' row groups.
            (col("received_at") >= lit(month).cast("timestamp_ntz"))
            & (col("received_at") < add_months(lit(month), 1).cast("timestamp_ntz"))
        )
        for month in months_df.first()[0]
    }
