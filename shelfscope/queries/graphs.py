"""Queries on the similar-product graph and the category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.graph import paths
from shelfscope.graph.communities import product_communities
from shelfscope.graph.components import product_components
from shelfscope.graph.pagerank import pagerank
from shelfscope.operators.parsing import extract_paths
from shelfscope.queries.dumps import read_record_lines
from shelfscope.queries.workspace import DEFAULT_ASIN
from shelfscope.sources.tables import read_tables


def _read_links_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = read_tables(spark, data_dir)
    return tables["similar_products"], tables["products"]


def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the similar-product graph."""
    return product_components(*_read_links_and_products(spark, data_dir))


def similar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely linked product communities within the connected components."""
    return product_communities(*_read_links_and_products(spark, data_dir))


def similar_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the similar-product graph."""
    return pagerank(*_read_links_and_products(spark, data_dir))


def similar_hops(
    spark: SparkSession, data_dir: str, asin: str = DEFAULT_ASIN
) -> DataFrame:
    """Return every product reachable from ``asin`` with its hop count."""
    return paths.find_reachable_products(
        *_read_links_and_products(spark, data_dir), asin
    )


def best_selling_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each product's chain of best-selling alternatives until no neighbor sells better."""
    return paths.best_selling_alternatives(*_read_links_and_products(spark, data_dir))


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each category's ancestors from the dumps, since a load flattens the hierarchy."""
    return paths.category_ancestors(extract_paths(read_record_lines(spark, data_dir)))
