"""Tests for reports, windows and profiles against hand-computed results on small inputs."""

from datetime import date, timedelta

import pytest

from shelfscope.operators import profiles, rankings, reports, trends
from tests.support import make_catalogue, product, review, collect_rows

START = date(2020, 1, 1)
SAMPLE_TABLES = {
    "products": [
        product(1, "A", 10),
        product(2, "B", 30, group="DVD"),
        product(3, "C", 10),
    ],
    "categories": [(1, "All"), (2, "Films"), (3, "Unused")],
    "product_categories": [("A", 1), ("B", 1), ("C", 1), ("B", 2)],
    "customers": [("ann",), ("bob",), ("idle",)],
    "reviews": [
        review(1, "A", "ann", START, rating=5, votes=4, helpful=3),
        review(2, "A", "bob", START, rating=2, votes=0, helpful=0),
        review(3, "A", "bob", date(2020, 3, 1), rating=5, votes=0, helpful=0),
        review(4, "B", "ann", date(2020, 2, 1), rating=4, votes=6, helpful=5),
    ],
    "similar_products": [("A", "A"), ("B", "A"), ("B", "C")],
}


def make_daily_reviews(spark, *ratings_by_day):
    rows = [
        review(0, "A", "c", START + timedelta(day), rating)
        for day, rating in ratings_by_day
    ]
    return make_catalogue(spark, reviews=rows)["reviews"]


def test_helpful_reviews_breaks_ties_at_limit_by_highest_and_lowest_rating(spark):
    top = [review(n, "A", f"sure {n}", rating=3, helpful=9) for n in range(4)]
    tied = [review(10 + n, "A", f"tied {n}", rating=n, helpful=2) for n in (1, 3, 5)]
    tables = make_catalogue(spark, products=[product(1, "A")], reviews=top + tied)
    result_df = reports.helpful_reviews(tables["reviews"], tables["products"], "A")
    expected_customers = ["sure 0", "sure 1", "sure 2", "sure 3", "tied 1", "tied 5"]
    assert collect_rows(result_df, "customer_id") == list(zip(expected_customers))


def test_rolling_30_day_window_includes_day_29_but_not_day_30(spark):
    trend_df = trends.rating_evolution(
        make_daily_reviews(spark, (0, 1), (29, 3), (30, 5), (60, 3))
    )
    assert collect_rows(
        trend_df.orderBy("review_date"), "review_date", "avg_rating_30d"
    ) == [
        (START + timedelta(day), mean)
        for day, mean in [(0, 1), (29, 2), (30, 4), (60, 3)]
    ]


def test_burst_lookback_window_includes_day_30_but_not_day_31(spark):
    reviews_df = make_daily_reviews(
        spark, *[(0, 5)] * 4, *[(1, 2)] * 15, *[(31, 4)] * 5
    )
    bursts_df = trends.review_bursts(reviews_df).filter(
        "review_date > DATE '2020-01-02'"
    )
    assert collect_rows(bursts_df) == [("A", date(2020, 2, 1), 5, 15, 4.0, 2.0)]
    assert trends.review_bursts(reviews_df, factor=11).count() == 1


def test_profiles(spark):
    tables = make_catalogue(spark, **SAMPLE_TABLES)
    assert [row[4:] for row in collect_rows(profiles.product_profiles(tables))] == [
        (3, 2, [0, 1, 0, 0, 2], 4.0, 1.0, date(2020, 3, 1), 1, 1, 2),
        (1, 1, [0, 0, 0, 1, 0], 4.0, 5.0, date(2020, 2, 1), 2, 2, 0),
        (0, 0, [0, 0, 0, 0, 0], None, None, None, 1, 0, 1),
    ]
    assert collect_rows(profiles.customer_profiles(tables)) == [
        ("ann", 2, 2, 4.5, 0.8, START, date(2020, 2, 1), "Book"),
        ("bob", 2, 1, 3.5, None, START, date(2020, 3, 1), "Book"),
        ("idle", 0, 0, None, None, None, None, None),
    ]
    assert collect_rows(profiles.category_scorecard(tables)) == [
        ("All", 3, 10, 4, 2, 4.0, 2.0),
        ("Films", 1, 30, 1, 1, 4.0, 5.0),
        ("Unused", 0, None, 0, 0, None, None),
    ]


def test_rankings(spark, as_if_large):
    tables = make_catalogue(spark, **SAMPLE_TABLES)
    products_df = tables["products"]
    tag_dfs = (tables["product_categories"], tables["categories"])
    helpful_df = rankings.helpful_positive_products(tables["reviews"], products_df)
    assert [(row.asin, row.avg_helpful) for row in helpful_df.collect()] == [
        ("B", 5),
        ("A", 1.5),
    ]
    top_sellers_df = rankings.top_sellers_per_category(products_df, *tag_dfs, limit=1)
    assert collect_rows(top_sellers_df, "category_name", "asin") == [
        ("All", "A"),
        ("Films", "B"),
    ]
