"""Test the shuffle cost of validating a small queue against many stored reviews."""

from datetime import date

from pyspark.sql.functions import lit

from shelfscope.graph import rings
from shelfscope.operators.moderation import validate_queue
from shelfscope.plans.scratch import materialize
from tests.shuffles import recorded
from tests.support import make_catalogue, product, review, collect_rows


def test_stored_reviews_without_queued_duplicates_are_not_shuffled(spark):
    authors = ["C7", "new", "new", "other", None]
    tables = make_catalogue(
        spark,
        products=[product(1, "A")],
        reviews=[review(i, "A", f"C{i}") for i in range(1000)],
        queued_reviews=[
            (i, "A", author, date(2020, 1, 1), 5) for i, author in enumerate(authors)
        ],
    )
    with recorded(spark) as metrics:
        validated = materialize(
            validate_queue(tables["queued_reviews"], tables), "screened"
        )
    expected_outcomes = ["repeat", None, "repeat", None, "invalid"]
    assert collect_rows(validated, "queue_id", "outcome") == list(
        enumerate(expected_outcomes)
    )
    assert metrics.rows("review_date") < 100


def test_hot_key_handling_does_not_change_rating_ranks(spark, monkeypatch):
    rows = [
        review(i, f"P{i % (2 + i % 6)}", f"C{i % 12}", date(2020, 1, 1 + day))
        for i in range(90)
        for day in range(1 + i % 2)
    ]
    reviews = make_catalogue(spark, reviews=rows)["reviews"]
    baseline = collect_rows(rings._rank_extreme_ratings(reviews, rings.RingRule()))
    monkeypatch.setattr(rings, "heat", lambda *_: lit(1))
    assert (
        collect_rows(rings._rank_extreme_ratings(reviews, rings.RingRule()))
        == baseline
        != []
    )
