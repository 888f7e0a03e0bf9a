"""Queries that load the dumps into a store and return its resulting contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs.load import LoadOptions, OnFault, load_dumps
from shelfscope.jobs.reporting import dumps_to_reports, stack_reports
from shelfscope.operators.accounting import mark_new_products, product_inventory
from shelfscope.plans.scratch import new_path
from shelfscope.queries.workspace import (
    DEFAULT_ASIN,
    restore_dump_files,
    create_empty_store,
    copy_store,
)
from shelfscope.sources.store import Store
from shelfscope.sources.tables import Tables, read_table


def _load(
    store: Store,
    data_dir: str,
    options: LoadOptions = LoadOptions(),
    compression: str = "none",
) -> Tables:
    dumps = restore_dump_files(store.spark, data_dir, compression)
    load_dumps(store.spark, dumps, store.root.path(), options=options)
    return store.tables()


def load_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps into an empty store and return a summary of each product."""
    return product_inventory(_load(create_empty_store(spark), data_dir))


def load_dump_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gzip-compressed dumps into an empty store and return its reviews table."""
    return _load(create_empty_store(spark), data_dir, compression="gzip")["reviews"]


def load_dump_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps into a copy of the populated store; ``is_new`` flags inserted products."""
    product_summary = product_inventory(_load(copy_store(spark, data_dir), data_dir))
    return mark_new_products(product_summary, read_table(spark, data_dir, "products"))


def load_dump_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records, quarantine invalid ones and return each record's outcome."""
    options = LoadOptions(OnFault.QUARANTINE_RECORD, outcomes=True)
    return _load(create_empty_store(spark), data_dir, options)["record_outcomes"]


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load and return parsed, submitted, inserted and stored row counts."""
    return _load(copy_store(spark, data_dir), data_dir, LoadOptions(summary=True))[
        "load_summary"
    ]


def dump_to_reports(
    spark: SparkSession, data_dir: str, asin: str = DEFAULT_ASIN
) -> DataFrame:
    """Load the dumps into a new store, export the seven reports and return the exported rows."""
    dumps = restore_dump_files(spark, data_dir)
    store_root = new_path(spark, "store")
    output_dir = new_path(spark, "reports")
    return stack_reports(dumps_to_reports(spark, dumps, store_root, output_dir, asin))
