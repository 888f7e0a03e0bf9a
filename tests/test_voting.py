"""Test that block-wise vote aggregation matches a per-edge count."""

import random
from collections import Counter

import pytest

from shelfscope.graph import voting
from shelfscope.graph.coclusters import find_co_clusters
from tests.shuffles import recorded
from tests.support import make_df, collect_rows

EDGES_SCHEMA = (
    "source long, target long, votes int, source_weight long, target_weight long"
)


@pytest.mark.parametrize("block_edges", [100, voting.BLOCK_EDGES])
def test_vote_counts_and_top_labels_with_hubs_and_extreme_ids(
    spark, monkeypatch, block_edges
):
    monkeypatch.setattr(voting, "BLOCK_EDGES", block_edges)
    rng = random.Random(1)
    nodes = [-(2**63), 2**63 - 1, *range(-300, 300, 10)]
    pairs = {tuple(rng.sample(nodes, 2)) for _ in range(80)}
    pairs |= {(hub, node) for hub in nodes[:2] for node in nodes[2:]}
    pairs = sorted(pairs | {pair[::-1] for pair in pairs})
    degrees = Counter(source for source, _ in pairs)
    edges = [(a, b, rng.randrange(3), degrees[a], degrees[b]) for a, b in pairs]
    labels = {node: rng.randrange(9) for node in nodes[:-1]}
    votes = Counter()
    for source, target, count, *_ in edges:
        if source in labels:
            votes[target, labels[source]] += count
    expected = {
        node: label
        for node, label in sorted(votes, key=lambda key: (votes[key], -key[1]))
    }

    graph = voting.VotingGraph(make_df(spark, EDGES_SCHEMA, edges))
    states = [(node, degrees[node], label, 7 * label) for node, label in labels.items()]
    states = make_df(spark, "node long, weight long, label long, volume long", states)
    assert collect_rows(graph.tallies(states)) == sorted(
        (node, label, count, degrees[node], 7 * label)
        for (node, label), count in votes.items()
    )
    top_labels = graph.winners(states, lambda votes, weight, volume: votes)
    assert collect_rows(top_labels, "node", "label") == sorted(expected.items())


def test_label_propagation_does_not_shuffle_one_row_per_edge(spark):
    """Use two disjoint clusters, each with 40 users and 40 products."""
    interactions = spark.range(0, 3200, 1, 2).selectExpr(
        "string(id div 40) AS holder",
        "string(id % 40 + id div 1600 * 40) AS asin",
        "1L AS weight",
    )
    popularity = spark.range(0, 80, 1, 1).selectExpr(
        "string(id) asin", "40L weight", "id + 1 rank"
    )
    with recorded(spark) as metrics:
        product_labels = find_co_clusters(interactions, popularity)[1]
    assert collect_rows(product_labels.groupBy("label").count()) == [(1, 40), (41, 40)]
    assert metrics.rows() < 3 * 3200
