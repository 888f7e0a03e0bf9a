"""Product recommendations for customers and similar-product link suggestions.

Both co-cluster products with their *holders*: the customers who reviewed them and, for links, the
product pages that list them. A product's score is its share of the interaction weight in the
cluster of the *owner* (the customer or product receiving recommendations), plus its share across
the whole catalogue. All reviews and links are used, the cost is linear in their number, and each
result is the exact top-k by score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    least,
    lit,
    sort_array,
    struct,
)

from shelfscope.graph.coclusters import find_co_clusters
from shelfscope.operators.affinity import exclude_guest_reviews
from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import heat, lookup, partition_by_key
from shelfscope.plans.ordering import number_rows
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from shelfscope.session import get_shuffle_partitions

# Two products appearing on the same page count as much as this many shared reviewers.
PAGE_WEIGHT = 8

# Smoothing term added to a cluster's total weight to damp scores based on little data.
_SHRINKAGE = 10
# Label of the catalogue-wide candidate list, which applies to every owner.
_CATALOGUE = 0
_RANKS_PER_TASK = 65_536
# Number of top products per list collected into one array; enough for all but the largest owners.
_HEAD_LENGTH = 64
_HEAD_TYPE = "array<struct<demerit: double, asin: string>>"


def recommend_products(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Recommend to each non-guest customer the top products in their cluster not yet reviewed."""
    clusters = _Clusters(_review_interactions(reviews))
    reviewed = clusters.holdings.selectExpr("holder AS owner", "asin")
    suggestions = clusters.best_new(
        clusters.holders.toDF("owner", "label"), reviewed, limit
    )
    return suggestions.selectExpr("owner AS customer_id", "place", "asin", "score")


def suggest_links(
    links: DataFrame, products: DataFrame, reviews: DataFrame, limit: int = 5
) -> DataFrame:
    """Suggest for each product the top products in its cluster that it does not link to yet."""
    linked = links.selectExpr("asin AS owner", "similar_asin AS asin")
    shown = materialize(
        linked.union(products.select("asin", "asin")).distinct(), "pages"
    )
    pages = shown.selectExpr(
        "'page ' || owner AS holder", "asin", f"{PAGE_WEIGHT}L AS weight"
    )
    reviewed = _review_interactions(reviews).withColumn(
        "holder", expr("'customer ' || holder")
    )
    clusters = _Clusters(pages.union(reviewed))
    suggestions = clusters.best_new(
        clusters.products.toDF("owner", "label"), shown, limit
    )
    return suggestions.selectExpr(
        "owner AS asin", "place", "asin AS suggested_asin", "score"
    )


def _review_interactions(reviews: DataFrame) -> DataFrame:
    non_guest = exclude_guest_reviews(reviews)
    return non_guest.selectExpr(
        "customer_id AS holder", "asin", "1L AS weight"
    ).distinct()


class _Clusters:
    """Co-clusters of ``(holder, asin, weight)`` interactions, with product scores per cluster."""

    def __init__(self, edges: DataFrame):
        edges, total = materialize_with_metric(
            edges, "holdings", "coalesce(sum(weight), 1)"
        )
        weights = edges.groupBy("asin").agg(F.sum("weight").alias("weight"))
        popularity = _with_global_rank(weights, "weight")
        self.holdings = edges
        self.holders, self.products, cluster_weights = find_co_clusters(
            edges, popularity
        )

        self._overall = popularity.selectExpr(
            "rank", "asin", f"weight / {total} AS score"
        )
        score = f"weight / {total} + votes / (volume + {_SHRINKAGE}) AS score"
        self._inside = materialize(
            cluster_weights.selectExpr("label", "asin", score), "scores"
        )

    def best_new(self, owners: DataFrame, seen: DataFrame, limit: int) -> DataFrame:
        """Return the top ``limit`` products per ``(owner, label)``, excluding those in ``seen``.

        For an owner with ``n`` seen products, only the first ``n + limit`` entries of the cluster
        ranking and of the catalogue ranking need to be considered.
        """
        is_large = f"count + {limit} > {_HEAD_LENGTH}"
        owner_counts = owners.join(seen.groupBy("owner").count(), "owner")
        owner_counts, large_count = materialize_with_count(
            owner_counts, "owners", is_large
        )
        top_k = self._from_heads(owner_counts.filter(f"NOT {is_large}"), seen, limit)
        if not large_count:
            return top_k
        large_owners = materialize(owner_counts.filter(is_large), "owners")
        return top_k.union(
            self._from_whole_lists(large_owners, seen, limit).select(*top_k.columns)
        )

    def _from_heads(self, owners: DataFrame, seen: DataFrame, limit: int) -> DataFrame:
        """Select from arrays of the top cluster and catalogue products, using one row per owner."""
        candidate = expr("struct(-score AS demerit, asin)")
        cluster_top = (
            top_per_group(
                self._inside, ["label"], [desc("score"), "asin"], _HEAD_LENGTH
            )
            .groupBy("label")
            .agg(sort_array(collect_list(candidate)).alias("own"))
        )
        global_top = sorted(self._overall.filter(f"rank <= {_HEAD_LENGTH}").collect())
        global_candidates = [
            struct(lit(-row.score), lit(row.asin).cast("string")) for row in global_top
        ]
        histories = (
            lookup(seen, owners, "owner")
            .groupBy("owner", "label", "count")
            .agg(collect_list("asin").alias("taken"))
        )

        def select_top_unseen(column: str) -> str:
            is_new = "IF(it.asin IS NULL, size(taken) = count, NOT array_contains(taken, it.asin))"
            prefix = f"slice({column}, 1, int(count) + {limit})"
            return f"slice(filter({prefix}, it -> {is_new}), 1, {limit}) AS {column}"

        # Deduplicate in favour of the cluster entry, which outscores the catalogue entry.
        global_only = (
            "filter(general, it -> array_contains(own.asin, it.asin) IS NOT TRUE)"
        )
        top_k = f"slice(sort_array(concat(own, {global_only})), 1, {limit})"
        return (
            lookup(histories, cluster_top, "label", keys_from=owners)
            .withColumn("general", array(*global_candidates).cast(_HEAD_TYPE))
            .selectExpr("owner", select_top_unseen("own"), select_top_unseen("general"))
            .selectExpr("owner", f"posexplode({top_k}) AS (place, offer)")
            .selectExpr(
                "owner", "place + 1 AS place", "offer.asin", "-offer.demerit AS score"
            )
        )

    def _from_whole_lists(
        self, owners: DataFrame, seen: DataFrame, limit: int
    ) -> DataFrame:
        """Select with one row per candidate, so even the largest owner is spread across tasks."""
        seen = materialize(
            lookup(seen, owners.select("owner"), "owner", "left_semi"), "taken"
        )
        labels = owners.select("label").distinct()
        cluster_scores = lookup(self._inside, labels, "label", "left_semi")
        global_scores = self._overall.drop("rank").withColumn("label", lit(_CATALOGUE))
        ranked = _with_global_rank(
            union_all([cluster_scores, global_scores]), "score", "label"
        )
        rank_bounds = ranked.groupBy("label").agg(
            F.min("rank").alias("first"), F.max("rank").alias("last")
        )
        owner_labels = owners.selectExpr(
            "owner", "count", f"explode(array(label, {_CATALOGUE})) AS label"
        )
        ranks = (
            lookup(owner_labels, rank_bounds, "label")
            .withColumn("last", expr(f"least(last, first + count + {limit - 1})"))
            .withColumn(
                "first", expr(f"explode(sequence(first, last, {_RANKS_PER_TASK}))")
            )
            .repartition(get_shuffle_partitions(owners.sparkSession), "owner", "first")
            .withColumn("last", least("last", col("first") + _RANKS_PER_TASK - 1))
            .selectExpr("owner", "explode(sequence(first, last)) AS rank")
        )
        scores = lookup(ranks, ranked, "rank").select("owner", "asin", "score")
        combined = union_all([scores, seen.withColumn("is_taken", lit(True))])
        # Co-locate each owner's candidates so that only the top-k rows are shuffled again.
        candidates = (
            partition_by_key(
                combined, "owner", heat(seen, "owner") > 0, spread_by="asin"
            )
            .groupBy("_part", "owner", "asin")
            .agg(expr("max(score) AS score"), expr("count(is_taken) AS times_taken"))
            .filter("times_taken = 0")
        )
        return top_per_group(candidates, ["owner"], [desc("score"), "asin"], limit)


def _with_global_rank(rows: DataFrame, score_col: str, *group_cols: str) -> DataFrame:
    """Add a global ``rank``, ordered by ``group_cols`` and then by ``score_col`` descending."""
    with_sort_key = rows.withColumn("demerit", -col(score_col))
    return number_rows(with_sort_key, [*group_cols, "demerit", "asin"], "rank").drop(
        "demerit"
    )
