"""Test that truncated and full candidate lists produce the same recommendations."""

import random

from shelfscope.models import suggestions
from shelfscope.plans.scratch import materialize
from tests.shuffles import recorded
from tests.support import make_catalogue, make_df, collect_rows


def test_truncated_candidate_lists_limit_shuffle_without_changing_results(
    spark, monkeypatch
):
    rng = random.Random(2)
    asins = [None, *(f"P{i}" for i in range(24))]
    rows = [("nearly all", asin, 1) for asin in asins[3:]] + [
        ("all", asin, 1) for asin in asins
    ]
    for user_id in range(60):
        rows += [
            (f"C{user_id}", asin, 1) for asin in rng.sample(asins[user_id % 3 :: 3], 3)
        ]
    interactions = make_df(spark, "holder string, asin string, weight long", rows)
    clusters = suggestions._Clusters(interactions)

    def collect_recommendations():
        seen_products = interactions.selectExpr("holder AS owner", "asin")
        recommended = clusters.best_new(
            clusters.holders.toDF("owner", "label"), seen_products, 10
        )
        return collect_rows(
            materialize(recommended, "best"), "owner", "place", "asin", "score"
        )

    with recorded(spark) as metrics:
        baseline = collect_recommendations()
    assert len(baseline) == 60 * 10 + 3
    assert max(shuffle.rows for shuffle in metrics.shuffles) <= len(rows)
    for head_length in (0, 13):
        monkeypatch.setattr(suggestions, "_HEAD_LENGTH", head_length)
        assert collect_recommendations() == baseline


def test_empty_reviews_produce_no_recommendations(spark):
    assert suggestions.recommend_products(make_catalogue(spark)["reviews"]).isEmpty()
