"""Where queries write: new folders under ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.scratch import new_path, write_table
from shelfscope.sources.dump_files import write_dump_files
from shelfscope.sources.store import Store
from shelfscope.sources.tables import read_table

DEFAULT_ASIN = "ZX00000001"
"""Default ASIN for single-product queries."""


def create_empty_store(spark: SparkSession) -> Store:
    return Store.create(spark, new_path(spark, "store"))


def copy_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a writable copy of the store tables in ``data_dir``."""
    return Store.copy_of(spark, data_dir, new_path(spark, "store"))


def restore_dump_files(
    spark: SparkSession, data_dir: str, compression: str = "none"
) -> str:
    """Restore the dumps in the ``dump_lines`` table as text files and return their directory."""
    output_dir = new_path(spark, "dumps")
    write_dump_files(read_table(spark, data_dir, "dump_lines"), output_dir, compression)
    return output_dir


def save_as_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table and return that table."""
    return write_table(df, new_path(df.sparkSession, name))
