"""Tests for the shuffle cost of anti-joining incoming rows against a large table."""

from shelfscope.operators.normalize import absent
from shelfscope.plans.scratch import materialize
from tests.shuffles import recorded
from tests.support import make_df, collect_rows


def test_anti_join_does_not_shuffle_unmatched_existing_rows(spark):
    existing_df = spark.range(1000).selectExpr(
        "string(id) AS asin", "id % 7 AS category_id"
    )
    incoming_rows = [("8", 1), ("8", 2), ("8", 2), (None, 1)]
    with recorded(spark) as metrics:
        new_df = absent(
            make_df(spark, "asin string, category_id long", incoming_rows), existing_df
        )
        assert collect_rows(materialize(new_df, "new")) == [("8", 2), (None, 1)]
    assert metrics.rows("asin") < 50
