"""Tests for counting the rows and distinct keys in a store."""

from shelfscope.operators.accounting import key_counts
from shelfscope.plans import sizing
from shelfscope.plans.scratch import materialize
from tests.shuffles import recorded
from tests.support import make_catalogue, review, collect_rows


def test_key_counts_parallelism_scales_with_store_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    reviews = [review(i % 450, "A", "C") for i in range(497)]
    tables = make_catalogue(
        spark, reviews=reviews, customers=[("C",), (None,), (None,)]
    )
    with recorded(spark) as metrics:
        counts_df = materialize(key_counts(tables), "counts")
    assert collect_rows(counts_df.filter("row_count > 0")) == [
        ("customers", 3, 2),
        ("reviews", 497, 450),
    ]
    assert counts_df.filter("row_count = 0 AND key_count = 0").count() == 4
    assert [
        shuffle.tasks for shuffle in metrics.shuffles if "key_0" in shuffle.columns
    ] == [5]
