"""Tests that sketches stay within error bounds and models beat their baselines on held-out data."""

import random
from datetime import date, timedelta

import pytest

from shelfscope.models import effects, suggestions
from shelfscope.models.rings import review_rings
from shelfscope.models.segments import segment_customers
from shelfscope.operators.sketches import heavy_reviewers
from shelfscope.queries import analytics, predictions
from shelfscope.schema import GUEST_CUSTOMER
from tests.support import (
    make_catalogue,
    connect_duckdb,
    product,
    review,
    collect_rows,
    write_catalogue,
)

BEFORE_CUTOFF = "review_date < DATE '2024-01-01'"


@pytest.fixture
def measure(spark, data_dir):
    """Run a query, then compute one row of metrics from its ``result`` with DuckDB."""

    def compute_metrics(query, sql):
        with connect_duckdb(data_dir) as connection:
            connection.register("result", query(spark, data_dir).toArrow())
            return connection.sql(sql).fetchall()[0]

    return compute_metrics


def test_category_audiences_within_error_bounds(measure):
    counts_match, accurate_fraction, all_within_max_error = measure(
        analytics.category_audiences,
        """WITH exact AS (
               SELECT category_name, year(review_date) AS review_year, count(*) AS n,
                      count(DISTINCT customer_id) AS authors
               FROM reviews JOIN product_categories USING (asin) JOIN categories USING (category_id)
               GROUP BY ALL)
           SELECT bool_and(n IS NOT DISTINCT FROM review_count),
                  avg((abs(reviewer_estimate - authors) <= greatest(0.05 * authors, 2))::INT),
                  bool_and(abs(reviewer_estimate - authors) <= greatest(0.2 * authors, 5))
           FROM exact FULL JOIN result USING (category_name, review_year)""",
    )
    assert counts_match and all_within_max_error
    assert accurate_fraction >= 0.95


def test_helpful_quantiles_within_error_bounds(measure):
    assert (
        measure(
            analytics.helpful_quantiles,
            """WITH cuts AS (
               SELECT *, unnest([p50, p90, p99]) AS cut, unnest([0.5, 0.9, 0.99]) AS q FROM result),
           places AS (
               SELECT product_group, rating, q, review_count, count(*) AS n,
                      count(*) FILTER (helpful < cut) + 1 AS low,
                      count(*) FILTER (helpful <= cut) AS high
               FROM reviews JOIN products USING (asin) LEFT JOIN cuts USING (product_group, rating)
               GROUP BY ALL)
           SELECT bool_and(n IS NOT DISTINCT FROM review_count), bool_and(low <= high),
                  bool_and(q * n BETWEEN low - 0.001 * n - 1 AND high + 0.001 * n + 1)
           FROM places""",
        )
        == (True, True, True)
    )


def test_heavy_reviewers_within_error_bounds(measure):
    assert (
        measure(
            analytics.heavy_reviewers,
            """WITH exact AS (
               SELECT product_group, customer_id, count(*) AS written,
                      sum(count(*)) OVER (PARTITION BY product_group) AS n
               FROM reviews JOIN products USING (asin) GROUP BY product_group, customer_id)
           SELECT count(*) FILTER (written >= 0.001 * n AND count_estimate IS NULL),
                  count(*) FILTER (written < 0.0005 * n AND count_estimate IS NOT NULL),
                  count(*) FILTER (abs(count_estimate - written) > 0.0005 * n OR group_reviews <> n)
           FROM exact FULL JOIN result USING (product_group, customer_id)""",
        )
        == (0, 0, 0)
    )


def test_heavy_reviewers_are_retained_when_sketch_overflows(spark):
    """Overflow a sketch of 1,400 counters with about 45,000 distinct customers."""
    reviews_df = spark.range(0, 50_000, numPartitions=4).selectExpr(
        "'A' AS asin",
        """CASE WHEN id % 10 = 0 THEN 'tenth' WHEN id % 100 = 1 THEN 'hundredth'
                WHEN id % 250 = 2 THEN 'light' ELSE string(id) END AS customer_id""",
    )
    products_df = make_catalogue(spark, products=[product(1, "A")])["products"]
    counts = collect_rows(
        heavy_reviewers(reviews_df, products_df, 0.01), "customer_id", "count_estimate"
    )
    assert dict(counts) == pytest.approx({"tenth": 5000, "hundredth": 500}, abs=125)


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    def get_predictions(holdout_label):
        rows = [
            review(n, "AB"[n % 2], "xyz"[n % 3], rating=1 + n % 5, votes=5)
            for n in range(20)
        ]
        rows += [
            review(
                99, "A", "x", date(2024, 1, 1), holdout_label, 5, helpful=holdout_label
            )
        ]
        path = write_catalogue(tmp_path / str(holdout_label), reviews=rows)
        ratings = collect_rows(
            predictions.predict_ratings(spark, path), "predicted_rating"
        )
        return ratings + collect_rows(
            predictions.predict_helpfulness(spark, path), "predicted_share"
        )

    assert get_predictions(1) == get_predictions(5) != []


def test_rating_predictions_beat_mean_baseline(measure):
    rmse_ratio, missing_count = measure(
        predictions.predict_ratings,
        f"""SELECT sqrt(avg((rating - predicted_rating) ** 2)
                        / avg((rating - (SELECT avg(rating) FROM reviews WHERE {BEFORE_CUTOFF})) ** 2)),
                   (SELECT count(*) FROM reviews WHERE NOT {BEFORE_CUTOFF})
                   - count(*) FILTER (predicted_rating BETWEEN 1 AND 5)
            FROM result""",
    )
    assert rmse_ratio <= 0.96
    assert missing_count == 0


def test_helpfulness_predictions_beat_mean_baseline(measure):
    rmse_ratio, missing_count = measure(
        predictions.predict_helpfulness,
        f"""WITH usual AS (
                SELECT avg(least(helpful / votes, 1)) FROM reviews WHERE {BEFORE_CUTOFF} AND votes > 0)
            SELECT sqrt(avg((helpful_share - predicted_share) ** 2)
                        / avg((helpful_share - (FROM usual)) ** 2)),
                   (SELECT count(*) FROM reviews WHERE NOT {BEFORE_CUTOFF})
                   - count(*) FILTER (predicted_share BETWEEN 0 AND 1)
            FROM result""",
    )
    assert rmse_ratio <= 0.95
    assert missing_count == 0


def test_recommendations_beat_popularity_baseline(measure):
    lift, already_reviewed_count, missing_count = measure(
        predictions.recommend_products,
        f"""WITH named AS (FROM reviews WHERE customer_id <> '{GUEST_CUSTOMER}'),
            past AS (SELECT DISTINCT customer_id, asin FROM named WHERE {BEFORE_CUTOFF}),
            future AS (SELECT customer_id, asin FROM named EXCEPT FROM past),
            popular AS (
                SELECT customer_id, asin
                FROM (FROM (SELECT DISTINCT customer_id FROM past),
                           (SELECT asin, count(*) AS n FROM past GROUP BY asin))
                ANTI JOIN past USING (customer_id, asin)
                QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, asin) <= 10)
            SELECT (SELECT count(DISTINCT customer_id) FROM result NATURAL JOIN future)
                   / (SELECT count(DISTINCT customer_id) FROM popular NATURAL JOIN future),
                   (SELECT count(*) FROM result NATURAL JOIN past),
                   (SELECT 10 * count(DISTINCT customer_id) FROM past)
                   - (SELECT count(DISTINCT (customer_id, asin)) FROM result)""",
    )
    assert lift >= 1.25
    assert (already_reviewed_count, missing_count) == (0, 0)


def test_link_suggestions_beat_popularity_baseline(measure):
    lift, ineligible_count, missing_count = measure(
        predictions.suggest_similar_links,
        """WITH links AS (
               SELECT asin, similar_asin AS suggested_asin, product_id % 5 = 0 AS is_hidden
               FROM similar_products JOIN products USING (asin) WHERE asin <> similar_asin),
           barred AS (SELECT asin, suggested_asin FROM links WHERE NOT is_hidden
                      UNION SELECT asin, asin FROM products),
           popular AS (
               SELECT asin, suggested_asin
               FROM (FROM products, (SELECT suggested_asin, count(*) AS n FROM barred GROUP BY ALL))
               ANTI JOIN barred USING (asin, suggested_asin)
               QUALIFY row_number() OVER (PARTITION BY asin ORDER BY n DESC, suggested_asin) <= 5)
           SELECT (SELECT count(*) FROM result NATURAL JOIN links)
                  / (SELECT count(*) FROM popular NATURAL JOIN links),
                  (SELECT count(*) FROM result NATURAL JOIN barred),
                  (SELECT 5 * count(*) FROM products)
                  - (SELECT count(DISTINCT (asin, suggested_asin)) FROM result)""",
    )
    assert lift >= 2
    assert (ineligible_count, missing_count) == (0, 0)


def test_group_classifier_beats_majority_class_baseline(measure):
    accuracy_gain, unclassified_count = measure(
        predictions.classify_product_group,
        """SELECT avg((predicted_group = product_group)::INT
                      - ((SELECT mode(product_group) FROM products) = product_group)::INT)
                  FILTER (product_group <> 'Sem Grupo'),
                  count(*) FILTER (coalesce(predicted_group, 'Sem Grupo') = 'Sem Grupo')
           FROM result""",
    )
    assert accuracy_gain >= 0.15
    assert unclassified_count == 0


def test_salesrank_estimates_beat_mean_baseline(measure):
    rmse_ratio, all_valid = measure(
        predictions.estimate_salesrank,
        """WITH usual AS (
               SELECT avg(ln(salesrank)) FROM products WHERE salesrank > 0 AND product_id % 5 <> 0)
           SELECT sqrt(avg(ln(salesrank / estimated_rank) ** 2)
                       / avg((ln(salesrank) - (FROM usual)) ** 2)),
                  (SELECT bool_and(isfinite(estimated_rank) AND estimated_rank >= 1) FROM result)
           FROM result WHERE salesrank > 0""",
    )
    assert rmse_ratio <= 0.85
    assert all_valid


def test_segments_explain_most_variance(measure):
    unexplained_variance, segments = measure(
        predictions.segment_reviewers,
        """WITH points AS (
               SELECT segment, unnest(range(3)) AS axis,
                      unnest([ln(review_count), avg_rating, ln(1 + avg_helpful)]) AS x FROM result),
           spreads AS (
               SELECT segment, var_pop(x) OVER (PARTITION BY axis, segment)
                               / var_pop(x) OVER (PARTITION BY axis) AS share FROM points)
           SELECT avg(share), list(DISTINCT segment ORDER BY segment) FROM spreads""",
    )
    assert unexplained_variance <= 0.4
    assert segments == list(range(8))


def test_rating_model_predicts_scale_midpoint_without_training_data(spark):
    df = make_catalogue(spark, reviews=[review(1, "A", "c")])["reviews"]
    assert collect_rows(effects.fit_ratings(df.limit(0)).predict(df, "p"), "p") == [
        (3.0,)
    ]


def test_identical_customers_share_a_segment(spark):
    df = make_catalogue(spark, reviews=[review(n, "A", f"c{n}") for n in range(3)])[
        "reviews"
    ]
    assert segment_customers(df).select("segment").distinct().count() == 1


def test_recommendations_fill_limit_unless_candidates_are_exhausted(spark):
    reviewed = {"all": "ABCD", "most": "ABC", "one": "D", GUEST_CUSTOMER: "Z"}
    rows = [
        review(0, asin, customer)
        for customer, asins in reviewed.items()
        for asin in asins
    ]
    result_df = suggestions.recommend_products(
        make_catalogue(spark, reviews=rows)["reviews"], limit=2
    )
    assert collect_rows(result_df, "customer_id", "place", "asin") == [
        ("most", 1, "D"),
        ("one", 1, "A"),
        ("one", 2, "B"),
    ]


def test_detects_injected_rings_among_organic_reviews(spark):
    rng, start = random.Random(3), date(2020, 1, 1)
    asins = [f"P{i:02d}" for i in range(40)]
    organic = [
        (
            rng.choice(asins),
            f"honest {rng.randrange(300)}",
            rng.randrange(1500),
            2 + n % 4,
        )
        for n in range(2000)
    ]
    # Synthetic fraud: a low-volume ring boosting four products, and a one-off review bombing.
    ring = [
        (asins[n], f"team {m}", 200 * n + m % 2, 5) for n in range(4) for m in range(5)
    ]
    campaign = [(asins[9], f"mob {m}", 900, 1) for m in range(25)]
    organic += [(asins[20], f"launch day {m}", 0, 1 + m % 5) for m in range(100)]
    organic += [
        (asins[21], f"fan {m}", max(m - 1000, 0) % 90, 5 if m % 31 else 2)
        for m in range(2000)
    ]
    tables = make_catalogue(
        spark,
        products=[product(*id_and_asin) for id_and_asin in enumerate(asins)],
        reviews=[
            review(review_id, asin, customer, start + timedelta(day), rating)
            for review_id, (asin, customer, day, rating) in enumerate(
                organic + ring + campaign
            )
        ],
    )
    flagged_rows = review_rings(tables["reviews"], tables["products"]).collect()
    detected_rings = {
        (
            row.customer_id.split()[0],
            row.ring_accounts,
            row.ring_products,
            row.direction,
        )
        for row in flagged_rows
    }
    assert detected_rings == {("team", 5, 4, "up"), ("mob", 25, 1, "down")}
    assert all(
        (row.rating_shift > 0) == (row.direction == "up") for row in flagged_rows
    )


def test_single_product_campaign_is_not_labelled_as_repeating_ring(measure):
    ring_count, mislabelled_count = measure(
        predictions.detect_review_rings,
        """SELECT count(*), count(*) FILTER ((ring_kind = 'repeating') <> (products > 1))
           FROM (SELECT ring_id, ring_kind, count(DISTINCT asin) AS products
                 FROM result GROUP BY ALL)""",
    )
    assert ring_count > 0 and mislabelled_count == 0
