"""Tests for the shuffle cost of the set overlap join."""

from shelfscope.plans.overlap import closest_sets
from shelfscope.plans.scratch import materialize
from tests.shuffles import recorded
from tests.support import make_df, collect_rows


def test_skips_lookup_for_pairs_that_cannot_share_a_frequent_item(spark):
    """Twenty groups of ten sets share an item each; each group's first set has the frequent item."""
    set_items = [(set_id, set_id // 10) for set_id in range(200)]
    set_items += [
        (set_id, -1 if set_id % 10 == 0 else 100 + set_id % 100)
        for set_id in range(200)
    ]
    set_items += [(0, 999), (10, 999)]
    with recorded(spark) as metrics:
        closest_df = closest_sets(
            make_df(spark, "set_id int, item int", set_items), 2, 30, rare_limit=10
        )
        closest_df = materialize(closest_df, "closest")
    assert collect_rows(closest_df) == [(0, 10, 2, 1), (10, 0, 2, 1)]
    assert 0 < metrics.rows("met") < 10
