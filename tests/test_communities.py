"""Tests for the shuffle cost of community detection."""

from itertools import combinations

from shelfscope.graph.communities import product_communities
from tests.shuffles import recorded
from tests.support import make_catalogue, product, collect_rows


def test_iterations_do_not_shuffle_edges(spark):
    cliques = [[f"{prefix}{i:02d}" for i in range(40)] for prefix in "AB"]
    links = [pair for clique in cliques for pair in combinations(clique, 2)]
    products = [product(i, asin) for i, asin in enumerate(cliques[0] + cliques[1])]
    tables = make_catalogue(spark, products=products, similar_products=links)
    with recorded(spark) as metrics:
        communities_df = product_communities(
            tables["similar_products"], tables["products"]
        )
    assert collect_rows(communities_df.drop("asin").distinct()) == [
        ("A00", 40),
        ("B00", 40),
    ]
    # Each node is shuffled once with its self-vote to initialize its label.
    assert metrics.rows("source", "votes") == len(products)
