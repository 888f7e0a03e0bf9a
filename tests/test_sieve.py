"""Test that pre-filtering keeps unmatched rows out of the shuffle without changing results."""

import pytest

from shelfscope.operators.integrity import violating_rows
from shelfscope.plans import sieve
from shelfscope.plans.scratch import materialize
from shelfscope.schema import REVIEWS
from tests.shuffles import recorded
from tests.support import make_catalogue, product, review, collect_rows


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("words", [1, sieve.MAX_WORDS], ids=["overfull", "roomy"])
def test_sparse_lookup_matches_plain_join(spark, as_if_large, monkeypatch, how, words):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(3000).selectExpr("id", "int(nullif(id % 1000, 7)) AS key")
    lookup_df = spark.range(200).selectExpr(
        "nullif(id % 150, 3) AS key", "-id AS value"
    )
    assert collect_rows(
        sieve.sparse_lookup(df, lookup_df, ["key"], how)
    ) == collect_rows(df.join(lookup_df, "key", how))


def test_integrity_check_shuffles_only_keys_for_valid_rows(spark):
    reviews = [review(i, "A", "x") for i in range(1000)]
    reviews += [
        review(0, "gone", "x"),
        review(-1, "A", "nobody"),
        review(-2, None, "x", rating=9),
    ]
    tables = make_catalogue(
        spark, products=[product(1, "A")], customers=[("x",)], reviews=reviews
    )
    with recorded(spark) as metrics:
        violations = materialize(violating_rows(tables, REVIEWS), "offenders")
    assert collect_rows(violations, "review_id", "broken_rules") == [
        (-2, ["not_null", "rating_range"]),
        (-1, ["foreign_key"]),
        (0, ["unique"]),
        (0, ["unique", "foreign_key"]),
    ]
    assert metrics.rows("helpful") < 50
