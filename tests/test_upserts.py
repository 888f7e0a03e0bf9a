"""Test the shuffle cost of upserting a small batch of reviews into a large table."""

from datetime import date, datetime

from shelfscope.plans.scratch import materialize
from shelfscope.queries.merges import upsert_reviews
from tests.shuffles import recorded
from tests.support import product, review, collect_rows, write_catalogue


def test_unchanged_reviews_are_not_shuffled(spark, tmp_path):
    staged = [
        (seq, "A", customer_id, date(2020, 1, 1), 5, 9, 4, datetime(2025, 1, 1))
        for seq, customer_id in enumerate(["C7", "new"])
    ]
    existing = [review(i, "A", f"C{i}") for i in range(1000)]
    data_dir = write_catalogue(
        tmp_path, products=[product(1, "A")], reviews=existing, staged_reviews=staged
    )
    with recorded(spark) as metrics:
        merged = materialize(upsert_reviews(spark, data_dir), "merged")
    assert collect_rows(merged.groupBy("action", "votes").count()) == [
        ("inserted", 9, 1),
        ("kept", 0, 999),
        ("updated", 9, 1),
    ]
    assert metrics.rows("review_date") < 100
