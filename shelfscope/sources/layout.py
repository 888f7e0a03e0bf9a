"""Physical Parquet layout of tables, designed to maximize data skipping and minimize shuffles.

Every file is sorted by ASIN and has a Bloom filter on it. Sorting confines a product to a few
pages of a file, and the filter skips files whose min/max range covers an ASIN they do not contain.

A table can also be bucketed by ASIN. Each write then creates two partitions: ``hot=true`` for the
hot keys that would skew a bucket, and ``hot=false`` for all other products.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.plans.buckets import BucketedTable
from shelfscope.plans.compose import union_all
from shelfscope.plans.scratch import scratch_path
from shelfscope.sources.files import Folder, unique_name
from shelfscope.sources.tables import to_ddl, empty_table

FILE_COLUMN = "_file"
"""Name of the optional column that holds the URI of each row's source file."""

# The writer picks the smallest candidate size (each half the last) that fits a row group's ASINs.
# It omits the filter if the column is fully dictionary-encoded, as readers use the dictionary.
BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#asin": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#asin": 8,
    "parquet.bloom.filter.max.bytes": 2**22,
}

_EVEN, _HOT = "hot=false", "hot=true"


class Buckets(TypedDict):
    """A table's bucket count and the hot ASINs that are stored separately."""

    count: int
    hot: list[str]


def prepare_for_write(rows: DataFrame, buckets: Buckets | None) -> DataFrame:
    """Sort or rebalance rows for :func:`write_files`. Only bucketed writes need a shuffle."""
    if buckets:
        # Spark coalesces this shuffle's small partitions and splits those skewed by hot keys.
        return _with_hot_key_flag(
            rows.hint("rebalance", buckets["count"], "asin"), buckets
        )
    return rows.sortWithinPartitions("asin") if "asin" in rows.columns else rows


def write_files(
    rows: DataFrame, path: str, buckets: Buckets | None, **options: object
) -> None:
    """Write the output of :func:`prepare_for_write` to a new folder."""
    writer = rows.write.options(**options)
    if not buckets:
        writer.parquet(path)
        return
    with _temp_external_table(rows.sparkSession) as table_name:
        writer = (
            writer.partitionBy("hot").bucketBy(buckets["count"], "asin").sortBy("asin")
        )
        writer.saveAsTable(table_name, "parquet", path=path)


def read_files(
    spark: SparkSession, schema: str, paths: Sequence[str], with_file: bool = False
) -> DataFrame:
    """Read the given Parquet folders and individual files into one DataFrame."""
    if not paths:
        return empty_table(
            spark, f"{schema}, {FILE_COLUMN} string" if with_file else schema
        )
    return _with_file_path(spark.read.schema(schema).parquet(*paths), with_file)


def read_buckets(
    spark: SparkSession,
    schema: str,
    paths: Sequence[str],
    buckets: Buckets,
    with_file: bool,
) -> BucketedTable:
    """Read bucketed data like :func:`read_files`, preserving its bucketing."""
    hot_paths, files_by_folder = [], defaultdict(list)
    for path in chain.from_iterable(
        _list_partition_paths(spark, path) for path in paths
    ):
        parent, name = posixpath.split(path)
        if name == _EVEN:
            files_by_folder[path] = []
        elif parent.endswith(_EVEN):
            files_by_folder[parent].append(name)
        else:
            hot_paths.append(path)
    scans = [
        _with_file_path(
            _scan_buckets(spark, schema, folder, names, buckets["count"]), with_file
        )
        for folder, names in files_by_folder.items()
    ]
    # A union preserves bucketing only if each input re-aliases the key; new metadata forces that.
    scans = [scan.withMetadata("asin", {"buckets": buckets["count"]}) for scan in scans]
    scans = scans or [read_files(spark, schema, [], with_file)]
    hot_df = read_files(spark, schema, hot_paths, with_file)
    return BucketedTable(union_all(scans), hot_df, buckets["hot"], buckets["count"])


def materialize_buckets(table: BucketedTable, label: str) -> BucketedTable:
    """Materialize a bucketed table in the shared folder. Each task writes its own bucket."""
    df = table.rows()
    buckets = Buckets(count=table.bucket_count, hot=list(table.hot_asins))
    path = scratch_path(df.sparkSession, label)
    write_files(_with_hot_key_flag(df, buckets), path, buckets)
    return read_buckets(df.sparkSession, to_ddl(df), [path], buckets, with_file=False)


def materialize_by_key(rows: DataFrame, key: str, count: int, label: str) -> DataFrame:
    """Materialize ``rows`` in ``count`` buckets so that grouping by ``key`` needs no shuffle."""
    spark = rows.sparkSession
    writer = rows.repartition(count, key).write.bucketBy(count, key)
    with _temp_external_table(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, label))
        return spark.table(table_name)


def _with_hot_key_flag(rows: DataFrame, buckets: Buckets) -> DataFrame:
    return rows.withColumn("hot", col("asin").isin(*buckets["hot"]).eqNullSafe(True))


def _list_partition_paths(spark: SparkSession, path: str) -> list[str]:
    """List a write's partition folders; a partition folder or a file in one is returned as is."""
    if {_EVEN, _HOT} & set(path.split("/")[-2:]):
        return [path]
    return [
        f"{path}/{name}"
        for name in Folder(spark, path).entries()
        if name in (_EVEN, _HOT)
    ]


def _scan_buckets(
    spark: SparkSession, schema: str, folder: str, file_names: Sequence[str], count: int
) -> DataFrame:
    location = folder.replace("\\", r"\\").replace("'", r"\'")
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY (asin) INTO {count} BUCKETS LOCATION '{location}'"
        )
        df = spark.table(table_name)
    return df.filter(col("_metadata.file_name").isin(*file_names)) if file_names else df


def _with_file_path(scan: DataFrame, with_file: bool) -> DataFrame:
    return (
        scan.withColumn(FILE_COLUMN, col("_metadata.file_path")) if with_file else scan
    )


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its files.
    """
    table_name = unique_name("shelfscope").replace("-", "_")
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
