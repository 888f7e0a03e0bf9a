"""Tests for graph algorithms on worst-case topologies: long chains, cycles and hubs."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from shelfscope.graph import paths
from shelfscope.graph.communities import product_communities
from shelfscope.graph.components import connected_components, product_components
from shelfscope.graph.pagerank import pagerank
from shelfscope.schema import SIMILAR_PRODUCTS
from shelfscope.sources.tables import read_tables
from tests.support import make_catalogue, make_df, physical_plan, product, collect_rows

CHAIN = [f"P{i:04d}" for i in random.Random(0).sample(range(2000), 2000)]


def graph(spark, asins, links):
    """Build the link and product DataFrames, giving later ASINs a better sales rank."""
    products = [product(i, asin, salesrank=-i) for i, asin in enumerate(asins)]
    tables = make_catalogue(spark, products=products, similar_products=list(links))
    return tables["similar_products"], tables["products"]


def test_long_chain_forms_single_component(spark):
    links = [*pairwise(CHAIN), ("alone", "alone")]
    components_df = product_components(*graph(spark, [*CHAIN, "alone"], links))
    assert collect_rows(components_df.drop("asin").distinct()) == [
        ("P0000", 2000),
        ("alone", 1),
    ]


def test_connected_components_finishes_contracted_graph_in_single_task(spark):
    edges = [*pairwise(CHAIN[:1200]), *pairwise(CHAIN[1200:]), ("x", "y")]
    labels_df = connected_components(
        make_df(spark, "source string, target string", edges), 900
    )
    assert sorted(Counter(dict(labels_df.collect()).values()).values()) == [
        2,
        800,
        1200,
    ]


def test_hop_counts_on_long_bidirectional_chain(spark):
    links = [*pairwise(CHAIN), *pairwise(CHAIN[::-1]), (CHAIN[700], CHAIN[1500])]
    expected_hops = [min(i, 701 + abs(i - 1500)) for i in range(len(CHAIN))]
    reachable_df = paths.find_reachable_products(*graph(spark, CHAIN, links), CHAIN[0])
    assert collect_rows(reachable_df, "asin", "hops") == sorted(
        zip(CHAIN, expected_hops)
    )
    assert collect_rows(reachable_df.filter(f"asin = '{CHAIN[1499]}'"), "via_asin") == [
        (CHAIN[1500],)
    ]


def test_nothing_is_reachable_from_unknown_product(spark):
    assert paths.find_reachable_products(
        *graph(spark, "AB", [("A", "B")]), "?"
    ).isEmpty()


def test_best_selling_alternatives_traverses_entire_chain(spark):
    alternatives_df = paths.best_selling_alternatives(
        *graph(spark, CHAIN, pairwise(CHAIN))
    )
    assert collect_rows(alternatives_df) == sorted(
        (asin, CHAIN[-1], -1999, steps) for steps, asin in enumerate(CHAIN[::-1])
    )


def test_category_ancestors_handles_cycles(spark):
    tags = CHAIN[:40]
    lines_df = make_df(
        spark, "tags array<string>", zip(map(list, pairwise([*tags, tags[0]])))
    )
    assert collect_rows(paths.category_ancestors(lines_df)) == sorted(
        (a, b, (j - i) % 40)
        for i, a in enumerate(tags)
        for j, b in enumerate(tags)
        if i != j
    )


@pytest.mark.parametrize(
    "links", [[], ["AB", "BC", "CA"]], ids=["no links", "no dead ends"]
)
def test_pagerank_is_uniform_on_symmetric_graph(spark, links):
    scores_df = pagerank(*graph(spark, "ABC", links), iterations=3)
    assert dict(collect_rows(scores_df)) == pytest.approx(dict.fromkeys("ABC", 1 / 3))


def test_pagerank_iterations_reuse_edge_shuffle_with_salted_hub(spark, as_if_large):
    scores_df = pagerank(*graph(spark, CHAIN, pairwise(CHAIN)), iterations=4)
    assert sum(row.score for row in scores_df.collect()) == pytest.approx(1)
    final_plan = physical_plan(scores_df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[source.*_salt", final_plan)) >= 2


def modularity(links, community_by_node):
    edges = {frozenset(link) for link in links if link[0] != link[1]}
    internal_count = sum(community_by_node[a] == community_by_node[b] for a, b in edges)
    degree_sums = Counter(community_by_node[node] for edge in edges for node in edge)
    return internal_count / len(edges) - sum(
        (d / 2 / len(edges)) ** 2 for d in degree_sums.values()
    )


def test_bridged_cliques_are_separate_communities(spark):
    links = [*combinations("ABCDE", 2), *combinations("FGHIJ", 2), "EF", "XY"]
    result_df = product_communities(*graph(spark, "ABCDEFGHIJXYZ", links))
    assert collect_rows(result_df.drop("asin").distinct()) == [
        ("A", 5),
        ("F", 5),
        ("X", 2),
        ("Z", 1),
    ]


@pytest.mark.parametrize("with_hub", [False, True])
def test_communities_have_higher_modularity_than_product_groups(
    spark, data_dir, with_hub
):
    tables = read_tables(spark, data_dir)
    groups = dict(collect_rows(tables["products"], "asin", "product_group"))
    links = set(collect_rows(tables["similar_products"]))
    links |= {(asin, min(groups)) for asin in groups if with_hub}
    result_df = product_communities(
        make_df(spark, SIMILAR_PRODUCTS.ddl, links), tables["products"]
    )
    communities = dict(collect_rows(result_df, "asin", "community"))
    assert modularity(links, communities) >= modularity(links, groups) + 0.1
