"""Exact detection of review rings: accounts that rate the same products alike at similar times.

Two accounts *match* on a product if they gave it the same extreme rating a few days apart. They are
linked if they match on several products, and a ring is a connected component of those links. All
accounts in a review burst match each other, so a full self-join is avoided in three steps:

1. Prefix filtering. A linked pair also matches on a product that is not among the busiest few of
   either account, so each account skips those. A burst on one or two products yields no pairs.
2. Blocking. Accounts are assigned to *buckets* (the ``venue`` column), keyed by product, rating and
   two adjacent time bins, and paired only within small blocks of a bucket. This finds all links in
   small buckets, and enough links in a large ring to connect nearly all of it.
3. Refinement. Only links between components can still change the result. If a large bucket has few
   accounts outside its largest component, those are paired with every member. Other large buckets
   are repeatedly split by an additional product of their accounts. Once a bucket's key covers
   enough products, its accounts are chained in date order.

Every candidate pair is verified against the reviews before it becomes a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    xxhash64,
)

from shelfscope.graph.components import connected_components
from shelfscope.operators.affinity import exclude_guest_reviews
from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import heat, lookup
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import materialize, materialize_with_count
from shelfscope.plans.sieve import narrowed, sparse_lookup

BLOCK_SIZE = 32

_MAX_LINKS_PER_TASK = 100_000
_BUCKET_MEMBER_COLUMNS = ("venue", "customer_id", "activity", "days")


@dataclass(frozen=True)
class RingRule:
    """Thresholds for linking two accounts, and the minimum ring size."""

    ratings: tuple[int, ...] = (1, 5)
    max_days: int = 7
    min_products: int = 3
    min_accounts: int = 3


def ring_members(
    reviews: DataFrame, rule: RingRule = RingRule(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``(customer_id, ring_id)`` per ring member; ``ring_id`` is the lowest member id.

    Rows with a null and rows of the guest account are ignored. ``block_size`` only balances the
    work between the steps; the result does not depend on it.
    """
    acts = materialize(_rank_extreme_ratings(reviews, rule), "acts")
    prefix_ratings = acts.filter("is_offered").selectExpr(
        "*", "0L AS venue", "array() AS days"
    )
    bucket_members = materialize(_refine_buckets(prefix_ratings, rule), "guests")
    sizes = (
        bucket_members.groupBy("venue").agg(count("*").alias("size")).filter("size > 1")
    )
    sizes, oversized_count = materialize_with_count(
        sizes, "venues", f"size > {block_size}"
    )
    bucket_members = sparse_lookup(bucket_members, sizes, ["venue"])

    labels = _compute_components(
        _links(_pairs_in_blocks(bucket_members, block_size, rule), acts, rule)
    )
    if oversized_count:
        oversized = bucket_members.filter(f"size > {block_size}").drop("size")
        oversized = lookup(
            oversized, labels.toDF("customer_id", "label"), "customer_id", "left", acts
        )
        oversized = oversized.withColumn("label", coalesce("label", "customer_id"))
        pairs = union_all(_pairs_across_components(oversized, acts, block_size, rule))
        new_links, link_count = materialize_with_count(
            _links(pairs, acts, rule), "links"
        )
        labels = _compute_components(new_links.union(labels)) if link_count else labels
    rings = labels.groupBy("label").agg(
        F.min("node").alias("ring_id"), count("*").alias("size")
    )
    members = lookup(labels, rings.filter(f"size >= {rule.min_accounts}"), "label")
    return members.selectExpr("node AS customer_id", "ring_id")


def _rank_extreme_ratings(reviews: DataFrame, rule: RingRule) -> DataFrame:
    """Return the distinct extreme ratings of accounts that gave them to enough products.

    ``rank`` orders all products by their busiest time bin. ``is_offered`` marks the ratings that
    pass the prefix filter, and ``activity`` is the account's number of extreme ratings.
    """
    extreme_reviews = exclude_guest_reviews(reviews).filter(
        col("rating").isin(*rule.ratings)
    )
    acts = extreme_reviews.selectExpr(
        "customer_id", "asin", "rating", "unix_date(review_date) AS day"
    )
    acts = materialize(acts.dropna().distinct(), "acts")
    bin_counts = acts.groupBy(
        "asin", "rating", floor(col("day") / (rule.max_days + 1))
    ).count()
    peak_counts = materialize(
        bin_counts.groupBy("asin").agg(F.max("count").alias("crowd")), "busiest"
    )
    is_hot = heat(acts, "customer_id") > 0
    by_account = "PARTITION BY customer_id"
    return (
        lookup(acts.filter(~is_hot), peak_counts, "asin", keys_from=acts)
        .selectExpr(
            "*",
            f"dense_rank() OVER ({by_account} ORDER BY crowd DESC, asin DESC) place",
        )
        .selectExpr(
            *acts.columns,
            f"count(*) OVER ({by_account}) AS activity",
            "struct(crowd, asin) AS rank",
            f"place >= {rule.min_products} AS is_offered",
            f"max(place) OVER ({by_account}) AS products",
        )
        .filter(f"products >= {rule.min_products}")
        .drop("products")
        .union(
            _rank_extreme_ratings_distributed(acts.filter(is_hot), peak_counts, rule)
        )
    )


def _rank_extreme_ratings_distributed(
    acts: DataFrame, peak_counts: DataFrame, rule: RingRule
) -> DataFrame:
    """Multi-shuffle variant of :func:`_rank_extreme_ratings` for accounts too large for one task."""
    ranked = lookup(acts, peak_counts, "asin")
    rated_products = ranked.select("customer_id", "crowd", "asin").distinct()
    cutoffs = (
        top_per_group(
            rated_products,
            ["customer_id"],
            [desc("crowd"), desc("asin")],
            rule.min_products,
        )
        .filter(f"place = {rule.min_products}")
        .selectExpr("customer_id", "struct(crowd, asin) AS cutoff")
        .join(
            acts.groupBy("customer_id").agg(count("*").alias("activity")), "customer_id"
        )
    )
    return lookup(ranked, cutoffs, "customer_id", keys_from=acts).selectExpr(
        *acts.columns,
        "activity",
        "struct(crowd, asin) AS rank",
        "rank <= cutoff AS is_offered",
    )


def _refine_buckets(acts: DataFrame, rule: RingRule) -> DataFrame:
    """Add product, rating and time bin to the bucket key. Matches are at most one bin apart."""
    time_bin = f"floor(day / {rule.max_days + 1})"
    return acts.withColumn(
        "span", expr(f"explode(array({time_bin}, {time_bin} + 1))")
    ).selectExpr(
        "xxhash64(venue, asin, rating, span) AS venue",
        "concat(days, array(day)) AS days",
        *(
            name
            for name in acts.columns
            if name in ("customer_id", "activity", "rank", "label")
        ),
    )


def _pairs_in_blocks(members: DataFrame, block_size: int, rule: RingRule) -> DataFrame:
    block_index = f"pmod(xxhash64(venue, customer_id), ceil(size / {block_size}))"
    block_key = xxhash64("venue", expr(block_index))
    blocks = members.withColumn("venue", block_key).select(*_BUCKET_MEMBER_COLUMNS)
    return _filter_pairs_in_window(
        blocks.join(_alias_as_other(blocks), "venue").filter("customer_id < other_id"),
        rule,
    )


def _pairs_across_components(
    members: DataFrame, acts: DataFrame, block_size: int, rule: RingRule
) -> Iterator[DataFrame]:
    """Yield candidate pairs that connect different components within the members' buckets."""
    for _ in range(rule.min_products - 1):
        members = materialize(members, "guests")
        # An account with more ratings than its bucket has members is cheaper to pair than to refine.
        is_paired = f"IF(outsiders <= {block_size}, label <> main, activity > size) AS is_paired"
        needs_refinement = f"outsiders > {block_size} AND NOT is_paired"
        flagged = lookup(
            members, _find_multi_component_buckets(members), "venue"
        ).selectExpr("*", is_paired)
        members, refine_count = materialize_with_count(
            flagged, "guests", needs_refinement
        )
        candidates = lookup(
            members,
            _alias_as_other(members.filter("is_paired"), "label AS other_label"),
            "venue",
        )
        yield _filter_pairs_in_window(candidates.filter("label <> other_label"), rule)
        if not refine_count:
            return
        next_ratings = acts.selectExpr(
            "customer_id", "asin", "rating", "day", "rank AS next"
        )
        next_ratings = lookup(
            members.filter(needs_refinement), next_ratings, "customer_id"
        ).filter("rank < next")
        members = _refine_buckets(next_ratings.withColumn("rank", col("next")), rule)
    members = materialize(members, "guests")
    yield _build_spanning_pairs(
        materialize(
            lookup(members, _find_multi_component_buckets(members), "venue"), "guests"
        ),
        rule,
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with several components, their largest (``main``) and the count outside it."""
    return (
        members.groupBy("venue", "label")
        .count()
        .groupBy("venue")
        .agg(
            expr("sum(count) AS size"),
            expr("sum(count) - max(count) AS outsiders"),
            expr("max(struct(count, label)).label AS main"),
        )
        .filter("outsiders > 0")
    )


def _build_spanning_pairs(members: DataFrame, rule: RingRule) -> DataFrame:
    """Build a sparse set of pairs connecting members that match on every product of their bucket.

    Members with identical days are paired with a representative, the one with the lowest id. Each
    representative is assigned to every sliding window that covers its days on all products but the
    last. Within a window, it is paired with its predecessor by day on the last product.
    """
    representatives = members.groupBy("venue", "days").agg(
        expr("min((customer_id, activity)) AS other")
    )
    representatives = materialize(representatives, "firsts")
    windows = representatives
    for i in range(rule.min_products - 1):
        window_start = expr(
            f"explode(sequence(days[{i}] - {rule.max_days}, days[{i}]))"
        )
        windows = windows.withColumn("opening", window_start)
        windows = windows.withColumn("venue", xxhash64("venue", "opening"))
    over_clause = (
        f"OVER (PARTITION BY venue ORDER BY days[{rule.min_products - 1}], other)"
    )
    chained = windows.selectExpr("other.*", f"lag(other) {over_clause} AS other")
    pairs = (
        lookup(members, representatives, ["venue", "days"])
        .select(*chained.columns)
        .union(chained)
    )
    other_columns = "other.customer_id AS other_id", "other.activity AS other_activity"
    return _orient_pairs(
        pairs.selectExpr("*", *other_columns).filter("customer_id <> other_id")
    )


def _alias_as_other(members: DataFrame, *extra_exprs: str) -> DataFrame:
    aliases = (
        "customer_id AS other_id",
        "activity AS other_activity",
        "days AS other_days",
    )
    return members.selectExpr("venue", *aliases, *extra_exprs)


def _filter_pairs_in_window(pairs: DataFrame, rule: RingRule) -> DataFrame:
    return _orient_pairs(
        pairs.filter(f"abs(days[0] - other_days[0]) <= {rule.max_days}")
    )


def _orient_pairs(pairs: DataFrame) -> DataFrame:
    """Return ``(customer_id, other_id)``, less active first, as the join fans out on its ratings."""
    in_order = "(activity, customer_id) < (other_activity, other_id)"
    return pairs.selectExpr(
        f"IF({in_order}, customer_id, other_id) AS customer_id",
        f"IF({in_order}, other_id, customer_id) AS other_id",
    )


def _links(pairs: DataFrame, acts: DataFrame, rule: RingRule) -> DataFrame:
    """Return an edge for each candidate pair that matches on enough products."""
    pairs = materialize(pairs.distinct(), "pairs")
    ratings = acts.select("customer_id", "asin", "rating", "day")
    other_ratings = narrowed(
        ratings.toDF("other_id", "asin", "rating", "other_day"),
        pairs.select("other_id"),
    )
    return (
        lookup(pairs, narrowed(ratings, pairs.select("customer_id")), "customer_id")
        .join(other_ratings, ["other_id", "asin", "rating"])
        .filter(f"abs(day - other_day) <= {rule.max_days}")
        .groupBy("customer_id", "other_id")
        .agg(count_distinct("asin").alias("products"))
        .filter(f"products >= {rule.min_products}")
        .selectExpr("customer_id AS source", "other_id AS target")
    )


def _compute_components(links: DataFrame) -> DataFrame:
    return materialize(connected_components(links, _MAX_LINKS_PER_TASK), "labels")
