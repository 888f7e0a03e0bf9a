"""PageRank over the similar-product links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from shelfscope.graph.edges import Edges
from shelfscope.plans.joins import lookup
from shelfscope.plans.scratch import materialize

_STEPS_PER_CHECKPOINT = 7


def pagerank(
    links: DataFrame, products: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each product's PageRank ``score``. The scores sum to 1.

    Dangling nodes (products without outgoing links) redistribute their score across all products.
    Summing that mass would require a second pass over the scores in every iteration. Instead, a
    virtual node holds the score each product receives in the next iteration regardless of links,
    so an iteration needs only one join and one aggregation.
    """
    out_degrees = links.groupBy("asin").agg(expr("count(*) AS out_links"))
    nodes = products.selectExpr("asin", "product_id AS node").join(
        out_degrees, "asin", "left"
    )
    nodes = materialize(nodes, "nodes")
    node_count, dangling_count, virtual_node = nodes.selectExpr(
        "greatest(count(*), 1)",
        "count_if(out_links IS NULL)",
        "coalesce(min(node), 0) - 1",
    ).first()
    teleport_prob = (1 - damping) / node_count
    is_virtual = col("node") == virtual_node

    edges = Edges(
        _build_transition_weights(links, nodes, virtual_node, damping, node_count)
    )
    initial_score = when(
        is_virtual, teleport_prob + damping * dangling_count / node_count**2
    ).otherwise(1 / node_count)
    next_score = expr("sum(score * weight)") + when(
        is_virtual, teleport_prob
    ).otherwise(0)
    scores = edges.rows.filter(col("source") == virtual_node).selectExpr(
        "target AS node"
    )
    scores = scores.withColumn("score", initial_score)
    for step in range(iterations):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
        scores = edges.deliver(scores).groupBy("node").agg(next_score.alias("score"))
    return scores.join(nodes, "node").select("asin", "score")


def _build_transition_weights(
    links: DataFrame,
    nodes: DataFrame,
    virtual_node: int,
    damping: float,
    node_count: int,
) -> DataFrame:
    """Build edges whose ``weight`` scales the source's contribution to the target's next score."""
    links_with_source = lookup(
        links, nodes.toDF("asin", "source", "source_links"), "asin"
    )
    targets = nodes.toDF("similar_asin", "target", "target_links")
    link_edges = lookup(
        links_with_source, targets, "similar_asin", keys_from=links
    ).select(
        "source",
        "target",
        (damping / col("source_links")).alias("weight"),
        "target_links",
    )
    edges_to_products = link_edges.union(
        nodes.select(lit(virtual_node), "node", lit(1.0), "out_links")
    )
    # Score that reaches a dangling node is redistributed in the following iteration.
    dangling_weight = (
        expr("sum(IF(target_links IS NULL, weight, 0))") * damping / node_count
    )
    edges_to_virtual_node = (
        edges_to_products.filter(
            col("target_links").isNull() | (col("source") == virtual_node)
        )
        .groupBy("source")
        .agg(lit(virtual_node), dangling_weight)
    )
    return edges_to_products.drop("target_links").union(edges_to_virtual_node)
