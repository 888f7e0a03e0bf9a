"""Queries that modify a copy of the store: merges of staged rows, deletes and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import maintenance, staging
from shelfscope.operators import history, normalize
from shelfscope.operators.accounting import mark_new_rows, product_conflicts
from shelfscope.plans.joins import lookup
from shelfscope.plans.ordering import max_id, number_rows
from shelfscope.queries.workspace import save_as_table, copy_store
from shelfscope.schema import REVIEW_FIELDS
from shelfscope.sources.store import Store
from shelfscope.sources.tables import read_table, read_tables

_PRODUCT_COLUMNS = ("asin", "product_id", "title", "product_group", "salesrank")


def _merge_into_store_copy(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    store = copy_store(spark, data_dir)
    staging.merge_products(
        store, read_table(spark, data_dir, "staged_products"), table_names
    )
    return store


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged products with no id or ASIN conflict, tracking lineage in ``source_seq``."""
    products = _merge_into_store_copy(spark, data_dir, "products").read_with(
        "products", staging.SOURCE_SEQ_DDL
    )
    return products.select(*_PRODUCT_COLUMNS, "source_seq")


def skipped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged products and return each skipped row with its conflicting products."""
    merged = _merge_into_store_copy(spark, data_dir, "products").read_with(
        "products", staging.SOURCE_SEQ_DDL
    )
    validated = normalize.validate_products(
        read_table(spark, data_dir, "staged_products")
    )
    return product_conflicts(normalize.accepted_rows(validated), merged)


def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged tags into the categories; ``stored_id`` is null for new categories."""
    categories = _merge_into_store_copy(spark, data_dir, "categories").tables()[
        "categories"
    ]
    existing = read_table(spark, data_dir, "categories").withColumnRenamed(
        "category_id", "stored_id"
    )
    return categories.join(existing, "category_name", "left").select(
        "category_name", "stored_id", "category_id"
    )


def build_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged tags into the bridge table and return all (ASIN, category name) pairs."""
    tables = _merge_into_store_copy(
        spark, data_dir, "products", "categories", "product_categories"
    ).tables()
    bridge = tables["product_categories"]
    pairs = mark_new_rows(bridge, read_table(spark, data_dir, "product_categories"))
    pairs_with_names = lookup(
        pairs, tables["categories"], "category_id", keys_from=bridge
    )
    return pairs_with_names.select("asin", "category_name", "is_new")


def build_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged links whose source and target products both exist, and return all links."""
    links = _merge_into_store_copy(
        spark, data_dir, "products", "similar_products"
    ).tables()["similar_products"]
    return mark_new_rows(links, read_table(spark, data_dir, "similar_products"))


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers from valid staged reviews and return all customers."""
    store = copy_store(spark, data_dir)
    input_tables = read_tables(spark, data_dir)
    staging.add_customers(store, input_tables["staged_reviews"])
    return mark_new_rows(store.tables()["customers"], input_tables["customers"])


def assign_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ids for valid staged reviews in arrival order, after the highest existing id."""
    tables = read_tables(spark, data_dir)
    validated = normalize.validate_reviews(tables["staged_reviews"], tables["products"])
    valid_reviews = normalize.accepted_rows(validated)
    last_id = max_id(tables["reviews"], "review_id")
    return number_rows(valid_reviews.select("seq"), ["seq"], "review_id", last_id)


def append_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid staged reviews, quarantine invalid ones and return all stored reviews."""
    store = copy_store(spark, data_dir)
    staging.append_reviews(store, read_table(spark, data_dir, "staged_reviews"))
    return store.tables()["reviews"]


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-crawled reviews to avoid duplicates; return all reviews with their ``action``."""
    staged = read_table(spark, data_dir, "staged_reviews")
    return staging.upsert_reviews(copy_store(spark, data_dir), staged).selectExpr(
        "IF(action = 'inserted', NULL, review_id) AS stored_id",
        *REVIEW_FIELDS,
        "action",
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest titles, groups and ranks and return all products with their ``action``."""
    staged = read_table(spark, data_dir, "staged_products")
    products = staging.upsert_products(copy_store(spark, data_dir), staged)
    return products.select(*_PRODUCT_COLUMNS, "action")


def salesrank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 sales rank history of the staged products and save it as a table."""
    staged = read_table(spark, data_dir, "staged_products")
    return save_as_table(history.salesrank_history(staged), "salesrank_history")


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and return each table's before, deleted and after row counts."""
    requests = read_table(spark, data_dir, "delete_requests")
    return maintenance.cascade_delete(copy_store(spark, data_dir), requests)


def remove_repeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, keeping the lowest id; ``copies`` is the original occurrence count."""
    return maintenance.deduplicate_reviews(copy_store(spark, data_dir))
