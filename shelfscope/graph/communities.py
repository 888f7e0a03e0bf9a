"""Community detection by label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfscope.graph.edges import (
    symmetrize_edges,
    label_product_groups,
    build_product_edges,
)
from shelfscope.graph.voting import VotingGraph
from shelfscope.plans.joins import lookup
from shelfscope.plans.ordering import number_rows
from shelfscope.plans.scratch import materialize, materialize_with_count

_STEPS_PER_MODULARITY_CHECK = 4
_MAX_EDGE_VOTES = 4


def product_communities(links: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's community, identified by its minimum ASIN, and the community size.

    In every iteration each product takes the label with the most votes among itself and its
    neighbours. Votes are integers and ties are broken by hash, so the result is deterministic.
    Labels only propagate along edges, so no community spans two connected components. Modularity
    is checked every few iterations, and propagation stops when it no longer improves.
    """
    edges = materialize(
        _build_voting_edges(build_product_edges(links, products)), "edges"
    )
    nodes = edges.groupBy("source", "source_weight").agg(F.max("votes").alias("votes"))
    nodes = number_rows(
        nodes.withColumn("lot", expr("~xxhash64(source)")), ["lot"], "label"
    )
    self_loops = nodes.selectExpr(
        "*", "source AS target", "source_weight AS target_weight"
    )
    voting_graph = VotingGraph(edges.union(self_loops.select(*edges.columns)))
    unweighted_graph = VotingGraph(edges.withColumn("votes", lit(1)))
    labels = nodes.selectExpr(
        "source AS node", "source_weight AS weight", "label", "0L AS volume"
    )
    modularity = -1.0
    while True:
        new_labels = labels
        for _ in range(_STEPS_PER_MODULARITY_CHECK):
            new_labels = voting_graph.winners(
                new_labels, lambda votes, weight, volume: votes
            )
        new_modularity = _compute_modularity(unweighted_graph, new_labels)
        if new_modularity <= modularity:
            return label_product_groups(
                products, labels.select("node", "label"), "community"
            )
        labels, modularity = new_labels, new_modularity


def _compute_modularity(graph: VotingGraph, labels: DataFrame) -> float:
    """Compute modularity from integer sums, so that summation order cannot affect convergence."""
    label_votes = graph.tallies(labels).select("node", "label", "votes")
    internal_degree, total_degree, sum_squared_volumes = (
        labels.select("node", "label", "weight")
        .join(label_votes, ["node", "label"], "left")
        .groupBy("label")
        .agg(expr("sum(coalesce(votes, 0)) AS inside"), expr("sum(weight) AS ends"))
        .selectExpr("sum(inside)", "sum(ends)", "sum(CAST(ends AS decimal(18)) * ends)")
        .first()
    )
    return (
        internal_degree / total_degree - int(sum_squared_volumes) / total_degree**2
        if total_degree
        else -1.0
    )


def _build_voting_edges(undirected_edges: DataFrame) -> DataFrame:
    """Build edges in both directions, with ``votes`` and with endpoint degrees as weights.

    As in modularity, an edge is down-weighted by its probability of occurring by chance, given its
    endpoint degrees. This stops a hub, such as a best seller, flooding the graph with its label.
    """
    undirected_edges, edge_count = materialize_with_count(undirected_edges, "edges")
    edges = edges_with_degrees = symmetrize_edges(undirected_edges)
    degrees = edges.groupBy("source").count()
    for endpoint in ("source", "target"):
        endpoint_degrees = degrees.toDF(endpoint, f"{endpoint}_degree")
        edges_with_degrees = lookup(
            edges_with_degrees, endpoint_degrees, endpoint, keys_from=edges
        )
    edge_probability = (
        f"least(source_degree / {max(2 * edge_count, 1)} * target_degree, 1)"
    )
    return edges_with_degrees.selectExpr(
        "source",
        "target",
        f"int(round({_MAX_EDGE_VOTES} * (1 - {edge_probability}))) AS votes",
        "source_degree AS source_weight",
        "target_degree AS target_weight",
    )
