"""Test partition sizing for the per-category reviewer aggregation."""

from shelfscope.operators.profiles import category_scorecard
from shelfscope.plans import sizing
from shelfscope.plans.scratch import materialize
from tests.shuffles import recorded
from tests.support import make_catalogue, product, review, collect_rows


def test_task_count_scales_with_reviews_times_categories(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 500)
    tables = make_catalogue(
        spark,
        products=[product(1, "A")],
        categories=[(i, f"Shelf {i}") for i in range(10)],
        product_categories=[("A", i) for i in range(10)],
        reviews=[review(i, "A", f"C{i % 200}") for i in range(300)],
    )
    with recorded(spark) as metrics:
        scorecard = materialize(category_scorecard(tables), "scorecard")
    assert (
        collect_rows(scorecard, "review_count", "reviewer_count") == [(300, 200)] * 10
    )
    assert [
        shuffle.tasks for shuffle in metrics.shuffles if "_part" in shuffle.columns
    ] == [6]
