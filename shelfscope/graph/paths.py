"""Directed graph traversals with no depth limit."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfscope.graph.edges import Edges
from shelfscope.operators.normalize import resolved_links
from shelfscope.operators.rankings import better_selling_links
from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import is_small, lookup
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import materialize, materialize_with_count

# Merge the per-level results into one table at this interval.
_LEVELS_PER_MERGE = 8
# A search that reaches this depth is assumed to be traversing long chains, so shortcuts are added.
_LEVELS_BEFORE_SHORTCUTS = 16


def find_reachable_products(
    links: DataFrame, products: DataFrame, asin: str
) -> DataFrame:
    """Return every product reachable from ``asin``, with its shortest distance in ``hops``.

    ``via_asin`` is the product's predecessor on a shortest path; ties go to the minimum ASIN.
    """
    link_edges = resolved_links(links, products).selectExpr(
        "asin AS source", "similar_asin AS target", "1L AS length"
    )
    edges = Edges(link_edges.filter("source <> target"))
    distances = _compute_shortest_distances(
        edges, products.filter(col("asin") == asin).selectExpr("asin AS node")
    )
    predecessors = (
        edges.deliver(distances)
        .groupBy("node")
        .agg(expr("min((hops, source)).source AS via"))
    )
    return (
        distances.join(predecessors, "node", "left")
        .withColumnRenamed("node", "asin")
        .join(products, "asin")
        .selectExpr(
            "asin",
            "int(hops) AS hops",
            "IF(hops > 0, via, NULL) AS via_asin",
            "salesrank",
        )
    )


def _compute_shortest_distances(edges: Edges, start_nodes: DataFrame) -> DataFrame:
    """Return ``(node, hops)`` for every node reachable from ``start_nodes``.

    Only the frontier (nodes whose distance just decreased) is expanded. While it is small, it
    filters the edges and the earlier levels at scan time, so neither is shuffled.
    """

    def get_min_hops(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("hops").alias("hops"))

    frontier, frontier_size = materialize_with_count(
        start_nodes.selectExpr("node", "0L AS hops"), "frontier"
    )
    levels = [frontier]
    for level in count(1):
        if not frontier_size:
            return materialize(get_min_hops(union_all(levels)), "reached")
        if level % _LEVELS_PER_MERGE == 0:
            levels = [materialize(get_min_hops(union_all(levels)), "reached")]
        if level == _LEVELS_BEFORE_SHORTCUTS:
            visited_targets = union_all(levels).selectExpr("node AS target")
            remaining_edges = lookup(edges.rows, visited_targets, "target", "left_anti")
            edges = Edges(
                union_all([edges.rows, *_build_shortcut_edges(remaining_edges)])
            )
        candidates = get_min_hops(
            edges.deliver(frontier).selectExpr("node", "hops + length AS hops")
        )
        visited = union_all(levels).toDF("known", "known_hops")
        if not is_small(visited):
            candidates = materialize(candidates, "offers")
            visited = visited.join(candidates, expr("known = node"), "left_semi")
        improved = candidates.join(
            visited, expr("node = known AND hops >= known_hops"), "left_anti"
        )
        frontier, frontier_size = materialize_with_count(improved, "frontier")
        levels.append(frontier)


def _build_shortcut_edges(edges: DataFrame) -> list[DataFrame]:
    """Build shortcuts for existing paths of 2, 4, 8, ... edges, at most two per length and node.

    Shortcuts preserve distances but allow a chain to be traversed in a logarithmic number of steps.
    """

    def keep_two_per_source(paths: DataFrame) -> tuple[DataFrame, int]:
        top_paths = top_per_group(
            paths.filter("source <> target"), ["source"], ["target"], 2
        )
        return materialize_with_count(top_paths.drop("place"), "shortcuts")

    levels = []
    paths, path_count = keep_two_per_source(edges)
    while 2 ** len(levels) < path_count:
        next_paths = paths.selectExpr("source AS target", "target AS end")
        doubled_paths = lookup(paths, next_paths, "target").selectExpr(
            "source", "end AS target", "2 * length AS length"
        )
        paths, path_count = keep_two_per_source(doubled_paths.distinct())
        levels.append(paths)
    return levels


def best_selling_alternatives(links: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's final alternative by repeatedly following its top better-selling link.

    Sales rank strictly decreases along a path, so every path terminates. Pointer jumping doubles
    the distance covered in each iteration.
    """
    best_links = top_per_group(
        better_selling_links(links, products),
        ["asin"],
        ["similar_salesrank", "similar_asin"],
        1,
    )
    paths, active_count = materialize_with_count(
        best_links.selectExpr(
            "asin",
            "similar_asin AS final_asin",
            "similar_salesrank AS final_salesrank",
            "1 AS step_count",
            "false AS has_ended",
        ),
        "trails",
    )
    while active_count:
        next_paths = paths.selectExpr("asin AS final_asin", "struct(*) AS onward")
        extended_paths = lookup(
            paths.filter("NOT has_ended"), next_paths, "final_asin", "left"
        ).selectExpr(
            "asin",
            "coalesce(onward.final_asin, final_asin) AS final_asin",
            "coalesce(onward.final_salesrank, final_salesrank) AS final_salesrank",
            "step_count + coalesce(onward.step_count, 0) AS step_count",
            "coalesce(onward.has_ended, true) AS has_ended",
        )
        paths, active_count = materialize_with_count(
            extended_paths.unionByName(paths.filter("has_ended")),
            "trails",
            "NOT has_ended",
        )
    return products.join(paths, "asin", "left").selectExpr(
        "asin",
        "coalesce(final_asin, asin) AS final_asin",
        "coalesce(final_salesrank, salesrank) AS final_salesrank",
        "coalesce(step_count, 0) AS step_count",
    )


def category_ancestors(paths: DataFrame) -> DataFrame:
    """Compute the transitive closure of the ``tags`` paths, with each pair's minimum ``distance``.

    Any new shortest path of up to ``2 * depth`` hops is a prefix of exactly ``depth`` hops followed
    by a known path, so each iteration doubles the depth covered without repeatedly deriving a pair.
    """
    candidates = (
        paths.select("tags")
        .distinct()
        .selectExpr("tags", "posexplode(tags) AS (level, ancestor)")
        .selectExpr("ancestor", "get(tags, level + 1) AS descendant", "1 AS distance")
    )
    depth = 1
    while True:
        shortest_paths = (
            candidates.filter("ancestor <> descendant")
            .groupBy("ancestor", "descendant")
            .agg(F.min("distance").alias("distance"))
        )
        closure, prefix_count = materialize_with_count(
            shortest_paths, "ancestors", f"distance = {depth}"
        )
        if not prefix_count:
            return closure
        prefixes = closure.filter(f"distance = {depth}").selectExpr(
            "ancestor", "descendant AS middle"
        )
        extended_paths = lookup(
            closure.withColumnRenamed("ancestor", "middle"), prefixes, "middle"
        )
        candidates = closure.union(
            extended_paths.selectExpr("ancestor", "descendant", f"distance + {depth}")
        )
        depth *= 2
