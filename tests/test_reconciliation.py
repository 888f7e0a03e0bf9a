"""Test the shuffle cost of reconciling two stores."""

from shelfscope.operators.reconciliation import store_differences
from shelfscope.plans.scratch import materialize
from tests.shuffles import recorded
from tests.support import make_catalogue, collect_rows


def test_pairs_are_shuffled_once_and_null_keys_never_match(spark):
    common_rows = [(None, 1), *((f"P{i}", i % 7) for i in range(500))]
    left = make_catalogue(spark, product_categories=[*common_rows, ("L", 1), ("L", 1)])
    right = make_catalogue(spark, product_categories=[*common_rows, ("R", 2)])
    with recorded(spark) as metrics:
        differences = materialize(store_differences(left, right), "differences")
    assert collect_rows(differences.drop("table_name")) == [
        ("L", "1", "left_only", []),
        ("R", "2", "right_only", []),
        (None, "1", "left_only", []),
        (None, "1", "right_only", []),
    ]
    assert metrics.rows("asin", "category_id") <= 2 * len(common_rows) + 3
