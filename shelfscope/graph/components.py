"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its leader, the node with the lowest hash within two hops, and
contracts the graph to the edges between leaders. Reseeding the hash each time shrinks any graph,
including long chains, by a constant factor, so the number of iterations is logarithmic and their
cost decreases geometrically.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfscope.graph.edges import (
    symmetrize_edges,
    label_product_groups,
    build_product_edges,
    contract_edges,
)
from shelfscope.plans.joins import lookup
from shelfscope.plans.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame, task_edges: int = 0) -> DataFrame:
    """Return ``(node, label)`` component assignments for undirected ``(source, target)`` edges.

    Once at most ``task_edges`` edges remain, a single-task union-find replaces the last iterations.
    """
    edges, edge_count = materialize_with_count(edges, "edges")
    leader_mappings = []
    while edge_count or not leader_mappings:
        if 0 < edge_count <= task_edges:
            leader_mappings.append(materialize(_run_union_find(edges), "leaders"))
            break
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)), "leaders")
        )
        edges, edge_count = materialize_with_count(
            contract_edges(edges, leader_mappings[-1]), "edges"
        )
    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = lookup(mapping, final_labels, "label", "left").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return labels


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find in one task, linking larger roots to smaller ones with path compression."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in table.columns], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while np.ptp(roots[endpoints], axis=0).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch([nodes, nodes[roots]], schema=table.schema)

    pairs = edges.select("source", "target")
    return (
        pairs.coalesce(1)
        .mapInArrow(label_partition, pairs.schema)
        .toDF("node", "label")
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        label = expr(f"min_by(label, xxhash64({seed}, label)) AS label")
        return candidates.groupBy("node").agg(label)

    endpoints_expr = "stack(2, source, target) AS node"
    symmetric_edges = symmetrize_edges(edges)
    one_hop_labels = select_min_hash_label(
        symmetric_edges.selectExpr(endpoints_expr, "source AS label")
    )
    propagated_labels = lookup(
        symmetric_edges, one_hop_labels.withColumnRenamed("node", "source"), "source"
    )
    return select_min_hash_label(propagated_labels.selectExpr(endpoints_expr, "label"))


def product_components(links: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's weakly connected component and the component size."""
    return label_product_groups(
        products,
        connected_components(build_product_edges(links, products)),
        "component",
    )
