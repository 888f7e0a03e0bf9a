"""Co-clustering of the bipartite holder-product graph by alternating label propagation.

Each node takes the label with the highest bipartite modularity gain (Barber and Clark, 2009). Each
pass sends one label along every edge, so all edges contribute without generating pairs of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from shelfscope.graph.voting import VotingGraph
from shelfscope.plans.joins import lookup
from shelfscope.plans.scratch import materialize, materialize_with_metric

MIN_MODULARITY_GAIN = 0.005
# Gains are quantized to this step size; ties go to the label of the more popular product.
_GAIN_STEP = 0.25


class CoClusters(NamedTuple):
    """Cluster assignments for holders and products, plus the aggregated holdings per cluster."""

    holders: DataFrame
    """``(holder, label)``."""

    products: DataFrame
    """``(asin, label)``."""

    held: DataFrame
    """One row per ``label`` and ``asin``: the edge weight between cluster and product (``votes``),
    the cluster's total (``volume``) and the product's total (``weight``)."""


def find_co_clusters(holdings: DataFrame, popularity: DataFrame) -> CoClusters:
    """Co-cluster holders and products from distinct ``(holder, asin, weight)`` rows.

    ``popularity`` has each product's total ``weight`` and its ``rank`` by weight, used as its
    initial label. Iteration stops when modularity improves by less than ``MIN_MODULARITY_GAIN``.
    """
    holder_weights = holdings.groupBy("holder").agg(
        F.sum("weight").alias("holder_weight")
    )
    indexed_holders = holder_weights.withColumn(
        "holder_no", monotonically_increasing_id()
    )
    holder_nodes = materialize(indexed_holders, "holders")
    product_nodes = popularity.selectExpr(
        "asin", "weight AS asin_weight", "rank AS asin_no"
    )
    edges = lookup(
        lookup(holdings, holder_nodes, "holder"),
        product_nodes,
        "asin",
        keys_from=holdings,
    )
    edges, total_weight = materialize_with_metric(
        edges.drop("holder", "asin"), "edges", "coalesce(sum(weight), 1)"
    )
    to_holders = _build_voting_graph(edges, "asin", "holder")
    to_products = _build_voting_graph(edges, "holder", "asin")

    def compute_quantized_gain(
        votes: np.ndarray, weight: np.ndarray, volume: np.ndarray
    ) -> np.ndarray:
        """Return the modularity gain in units of ``_GAIN_STEP``, rounding half away from zero."""
        fractional_part, integer_part = np.modf(
            (votes - volume / total_weight * weight) / _GAIN_STEP
        )
        return integer_part + np.trunc(2 * fractional_part)

    modularity_expr = f"round(coalesce(sum(votes - volume / {total_weight} * weight), 0) / {total_weight}, 9)"
    product_states = popularity.selectExpr(
        "rank AS node", "weight", "rank AS label", "weight AS volume"
    )
    modularity = 0.0
    while True:
        holder_labels = to_holders.winners(product_states, compute_quantized_gain)
        product_labels = to_products.winners(
            _with_cluster_volumes(holder_labels), compute_quantized_gain
        )
        new_modularity = product_labels.selectExpr(modularity_expr).first()[0]
        if new_modularity - modularity < MIN_MODULARITY_GAIN:
            break
        product_states = _with_cluster_volumes(product_labels)
        modularity = new_modularity

    holder_lookup = holder_nodes.selectExpr("holder_no AS node", "holder")
    asin_lookup = popularity.selectExpr("rank AS node", "asin")
    cluster_holdings = to_products.tallies(_with_cluster_volumes(holder_labels))
    return CoClusters(
        holder_labels.join(holder_lookup, "node").select("holder", "label"),
        product_labels.join(asin_lookup, "node").select("asin", "label"),
        lookup(
            cluster_holdings,
            asin_lookup,
            "node",
            keys_from=edges.selectExpr("asin_no AS node"),
        ).drop("node"),
    )


def _build_voting_graph(
    edges: DataFrame, source_side: str, target_side: str
) -> VotingGraph:
    endpoint_exprs = f"{source_side}_no AS source", f"{target_side}_no AS target"
    weight_exprs = (
        f"{source_side}_weight AS source_weight",
        f"{target_side}_weight AS target_weight",
    )
    return VotingGraph(
        edges.selectExpr(*endpoint_exprs, "weight AS votes", *weight_exprs)
    )


def _with_cluster_volumes(states: DataFrame) -> DataFrame:
    """Add ``volume``, the total weight of the nodes on one side that share each node's label."""
    volumes = states.groupBy("label").agg(F.sum("weight").alias("volume"))
    return lookup(
        states.select("node", "weight", "label"), volumes, "label", keys_from=states
    )
