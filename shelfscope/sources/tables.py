"""Read named tables as DataFrames using their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from shelfscope.plans.buckets import BucketedTable, all_rows
from shelfscope.schema import TABLES

Tables = Mapping[str, DataFrame]
"""DataFrames by table name, backed by a Parquet folder, a store, a database or a plain dict."""


class LazyTables(dict[str, DataFrame]):
    """Opens each table on first access, so that a job never lists the files of unused tables."""

    def __init__(self, open_table: Callable[[str], DataFrame | BucketedTable]):
        super().__init__()
        self.as_laid_out = cache(open_table)

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, all_rows(self.as_laid_out(name)))


def get_bucketed_or_plain(tables: Tables, name: str) -> DataFrame | BucketedTable:
    """Return a ``BucketedTable`` for bucket-aware jobs if available, otherwise a DataFrame."""
    return tables.as_laid_out(name) if isinstance(tables, LazyTables) else tables[name]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema to skip schema inference."""
    return spark.read.schema(TABLES[name].ddl).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Lazily read the tables in ``data_dir``, each stored as a ``<name>.parquet`` file or folder."""
    return LazyTables(lambda name: read_table(spark, data_dir, name))


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{ddl}>) AS row) LIMIT 0"
    )


def literal_table(template: DataFrame, rows: Sequence[Row]) -> DataFrame:
    """Build a single-partition DataFrame from a few collected rows, preserving their order.

    Column names and types are taken from ``template``.
    """
    if not rows:
        return empty_table(template.sparkSession, to_ddl(template))
    literals = (
        [lit(row[name]).cast(dtype) for name, dtype in template.dtypes] for row in rows
    )
    inlined = inline(array(*map(struct, literals)))
    return (
        template.sparkSession.range(1, numPartitions=1)
        .select(inlined)
        .toDF(*template.columns)
    )


def to_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string, with all columns nullable."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
