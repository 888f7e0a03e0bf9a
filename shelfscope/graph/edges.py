"""Edge tables and the message-passing step shared by the iterative graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfscope.plans.joins import lookup
from shelfscope.plans.scratch import materialize


class Edges:
    """A ``(source, target, ...)`` edge table, materialized once for repeated message passing.

    Each step references the previous state only once, so several can be chained into a single Spark
    query that reuses one shuffle or broadcast of the edges. High-degree nodes are salted.
    """

    def __init__(self, edges: DataFrame):
        self.rows = materialize(edges, "edges")

    def deliver(self, states: DataFrame) -> DataFrame:
        """Join each edge to the state of its source, and rename ``target`` to ``node``."""
        source_states = states.withColumnRenamed("node", "source")
        return lookup(self.rows, source_states, "source").withColumnRenamed(
            "target", "node"
        )


def symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *extra_columns
    )


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return distinct undirected edges between different labels, given ``(node, label)`` rows."""
    labelled_edges = edges
    for endpoint in ("source", "target"):
        endpoint_labels = labels.selectExpr(
            f"node AS {endpoint}", f"label AS {endpoint}_label"
        )
        labelled_edges = lookup(
            labelled_edges, endpoint_labels, endpoint, keys_from=edges
        )
    return (
        labelled_edges.filter("source_label <> target_label")
        .selectExpr(
            "least(source_label, target_label) AS source",
            "greatest(source_label, target_label) AS target",
        )
        .distinct()
    )


def build_product_edges(links: DataFrame, products: DataFrame) -> DataFrame:
    """Build one edge per linked pair, keyed by ``product_id`` as it is more compact than ASIN."""
    product_ids = products.selectExpr("asin AS node", "product_id AS label")
    return contract_edges(
        links.selectExpr("asin AS source", "similar_asin AS target"), product_ids
    )


def label_product_groups(
    products: DataFrame, labels: DataFrame, output_column: str
) -> DataFrame:
    """Return the minimum ASIN and size of each product's group; unlabelled ones are singletons."""
    product_labels = labels.withColumnRenamed("node", "product_id")
    members = materialize(
        products.join(product_labels, "product_id", "left").select("asin", "label"),
        "members",
    )
    groups = members.groupBy("label").agg(
        F.min("asin").alias("first"), count("*").alias("size")
    )
    return lookup(members, groups, "label", "left").selectExpr(
        "asin",
        f"coalesce(first, asin) AS {output_column}",
        f"coalesce(size, 1) AS {output_column}_size",
    )
