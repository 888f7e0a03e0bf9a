"""Detection of review rings: groups of accounts that coordinate to raise or lower ratings.

A *campaign* (the ``push`` column) is a run of days on which a product gets an anomalous number of
reviews in one direction, as opposed to a general spike in volume such as at launch. Campaigns that
share several accounts belong to the same ring. A ring is reported if one of its campaigns is
blatant, or if the same accounts appear in smaller campaigns on several products. Campaigns are
compared rather than accounts, so the cost of a ring of any size is bounded by its review count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from shelfscope.graph.components import connected_components
from shelfscope.operators.affinity import exclude_guest_reviews
from shelfscope.plans.joins import lookup
from shelfscope.plans.overlap import overlapping_sets
from shelfscope.plans.scratch import materialize

_DAY_WINDOW = "PARTITION BY asin, direction ORDER BY day"


@dataclass(frozen=True)
class RingRules:
    """Thresholds for detecting campaigns and rings.

    Surprise is the Poisson log-likelihood ratio of a window's account count against the product's
    baseline rate; a window with surprise ``s`` arises by chance with probability below ``exp(-s)``.
    """

    window_days: int = 3
    baseline_days: int = 90
    min_accounts: int = 3
    min_surprise: float = 5.0
    blatant_surprise: float = 20.0
    min_products: int = 3
    honest_odds: float = 9.0
    """Organic spikes may have this many reviews per dissenting one, or twice the baseline ratio."""

    min_overlap: float = 0.25
    """Minimum overlap coefficient to link two campaigns, which must also share ``min_accounts``."""


def review_rings(
    reviews: DataFrame, products: DataFrame, rules: RingRules = RingRules()
) -> DataFrame:
    """Return one row per ring, member account and product that the account targeted.

    ``ring_id`` is the id of the ring's earliest campaign. ``direction`` is ``up`` or ``down``.
    ``rating_shift`` is the change in the product's mean rating caused by all reported reviews, or
    null if it has no other reviews. ``ring_accounts`` and ``ring_products`` give the size of the
    whole ring. ``ring_kind`` distinguishes a ``repeating`` group from a ``one_off`` campaign on a
    single product, whose accounts may be unrelated.
    """
    ratings = exclude_guest_reviews(reviews).selectExpr(
        "asin",
        "customer_id",
        "rating",
        "unix_date(review_date) AS day",
        "CASE WHEN rating > 3 THEN 'up' WHEN rating < 3 THEN 'down' END AS direction",
    )
    campaign_reviews = materialize(
        lookup(ratings, _campaign_days(ratings, rules), ["asin", "direction", "day"]),
        "pushes",
    )
    members = materialize(
        _ring_members(_with_ring_id(campaign_reviews, rules)), "ring_members"
    )
    rings = (
        members.groupBy("ring_id")
        .agg(
            expr("count(DISTINCT customer_id) AS ring_accounts"),
            expr("count(DISTINCT asin) AS ring_products"),
            expr("any(is_blatant) AS is_proven"),
        )
        .filter(f"is_proven OR ring_products >= {rules.min_products}")
    )
    reported = lookup(members, rings, "ring_id")
    product_groups = products.select("asin", "product_group")
    targeted_products = _rating_shifts(reported, reviews).join(product_groups, "asin")
    return lookup(reported, targeted_products, "asin", keys_from=members).select(
        "ring_id",
        expr("IF(ring_products > 1, 'repeating', 'one_off') AS ring_kind"),
        "ring_accounts",
        "ring_products",
        "customer_id",
        "asin",
        "product_group",
        "direction",
        "first_date",
        "review_count",
        "rating_shift",
    )


def _daily_account_counts(ratings: DataFrame) -> DataFrame:
    """Count the ``accounts`` rating in each direction, and all ``others``, per product and day."""
    return (
        ratings.drop("rating")
        .distinct()
        .groupBy("asin", "day")
        .agg(
            expr("count(*) AS total"),
            expr("count_if(direction = 'up') AS up"),
            expr("count_if(direction = 'down') AS down"),
        )
        .selectExpr("*", "stack(2, 'up', up, 'down', down) AS (direction, accounts)")
        .selectExpr(
            "asin", "direction", "day", "accounts", "total - accounts AS others"
        )
    )


def _with_surprise_score(daily_counts: DataFrame, rules: RingRules) -> DataFrame:
    """Add the ``surprise`` score of the window that starts on each day."""
    radius = rules.baseline_days
    window = f"OVER ({_DAY_WINDOW} RANGE BETWEEN CURRENT ROW AND {rules.window_days - 1} FOLLOWING)"
    baseline = (
        f"OVER ({_DAY_WINDOW} RANGE BETWEEN {radius} PRECEDING AND {radius} FOLLOWING)"
    )
    scale = f"{rules.window_days} / {2 * radius}"
    # Dissenting reviews above baseline noise indicate an organic spike, which also raises the
    # expected count in this direction.
    odds = f"greatest({rules.honest_odds}, 2 * usual_crowd / (usual_dissent + {scale}))"
    organic_count = f"(dissent - usual_dissent - 2 * sqrt(usual_dissent) - 1) * {odds}"
    is_spike = f"crowd >= {rules.min_accounts} AND crowd > expected"
    log_likelihood_ratio = "crowd * ln(crowd / expected) - crowd + expected"
    return (
        daily_counts.selectExpr(
            "*",
            f"sum(accounts) {window} AS crowd",
            f"sum(others) {window} AS dissent",
            f"(sum(accounts) {baseline} - sum(accounts) {window} + 1) * {scale} AS usual_crowd",
            f"(sum(others) {baseline} - sum(others) {window}) * {scale} AS usual_dissent",
        )
        .selectExpr("*", f"greatest(usual_crowd, {organic_count}) AS expected")
        .selectExpr("*", f"IF({is_spike}, {log_likelihood_ratio}, 0) AS surprise")
    )


def _campaign_days(ratings: DataFrame, rules: RingRules) -> DataFrame:
    """Return the days in anomalous windows, with their campaign id and ``is_blatant`` flag."""
    lookback = rules.window_days - 1
    is_campaign_start = (
        f"coalesce(day - lag(day) OVER ({_DAY_WINDOW}) > {lookback}, true)"
    )
    first_date = f"date_from_unix_date(max(start) OVER ({_DAY_WINDOW}))"
    return (
        _with_surprise_score(_daily_account_counts(ratings), rules)
        .withColumn(
            "surprise",
            expr(f"max(surprise) OVER ({_DAY_WINDOW} RANGE {lookback} PRECEDING)"),
        )
        .filter(f"accounts > 0 AND surprise >= {rules.min_surprise}")
        .withColumn("start", expr(f"IF({is_campaign_start}, day, NULL)"))
        .selectExpr(
            "asin",
            "direction",
            "day",
            f"surprise >= {rules.blatant_surprise} AS is_blatant",
            f"concat_ws(' ', {first_date}, asin, direction) AS push",
        )
    )


def _with_ring_id(campaign_reviews: DataFrame, rules: RingRules) -> DataFrame:
    """Link campaigns by shared accounts and add each component's earliest one as ``ring_id``."""
    accounts = campaign_reviews.selectExpr("push AS set_id", "customer_id AS item")
    edges = overlapping_sets(accounts, rules.min_accounts).filter(
        f"shared >= {rules.min_overlap} * least(size_a, size_b)"
    )
    components = connected_components(
        edges.selectExpr("set_a AS source", "set_b AS target")
    )
    ring_ids = components.groupBy("label").agg(F.min("node").alias("ring_id"))
    campaign_rings = lookup(components, ring_ids, "label").selectExpr(
        "node AS push", "ring_id"
    )
    ring_reviews = lookup(campaign_reviews, campaign_rings, "push", "left")
    return ring_reviews.withColumn("ring_id", coalesce("ring_id", "push"))


def _ring_members(campaign_reviews: DataFrame) -> DataFrame:
    """Aggregate reviews per ring, account, product and direction.

    Accounts that appear in only one non-blatant campaign are excluded as likely coincidental.
    """
    activity = campaign_reviews.groupBy(
        "ring_id", "customer_id", "asin", "direction"
    ).agg(
        expr("date_from_unix_date(min(day)) AS first_date"),
        expr("count(*) AS review_count"),
        expr("sum(rating) AS rating_sum"),
        expr("any(is_blatant) AS is_blatant"),
    )
    member_keys = ["ring_id", "customer_id"]
    members = activity.groupBy(*member_keys).agg(
        expr("any(is_blatant) OR count(*) > 1 AS is_involved")
    )
    return lookup(activity, members.filter("is_involved"), member_keys)


def _rating_shifts(reported: DataFrame, reviews: DataFrame) -> DataFrame:
    ring_totals = reported.groupBy("asin").agg(
        expr("sum(review_count) AS ring_count"), expr("sum(rating_sum) AS ring_sum")
    )
    overall_totals = reviews.groupBy("asin").agg(
        expr("count(*) AS all_count"), expr("sum(rating) AS all_sum")
    )
    shift = (
        "all_sum / all_count - try_divide(all_sum - ring_sum, all_count - ring_count)"
    )
    return ring_totals.join(overall_totals, "asin").selectExpr(
        "asin", f"{shift} AS rating_shift"
    )
