"""Jobs that rebuild, shrink or repair a store. Each takes effect in one commit."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.jobs.load import JOURNAL_TABLES, ORPHAN_TABLES
from shelfscope.operators.deletion import DeletionFilter, keys_to_delete
from shelfscope.operators.integrity import dangling_keys
from shelfscope.operators.normalize import conform_to_schema
from shelfscope.operators.upserts import possible_repeats, without_repeats
from shelfscope.plans.buckets import hot_asins
from shelfscope.plans.compose import run_concurrently, union_all
from shelfscope.plans.joins import lookup
from shelfscope.plans.ordering import number_rows
from shelfscope.plans.scratch import scratch_scope
from shelfscope.schema import CHILD_TABLES, PARENT_TABLES, REVIEWS, STORE_TABLES, Table
from shelfscope.sources.layout import FILE_COLUMN, Buckets
from shelfscope.sources.store import Transaction, Store
from shelfscope.sources.tables import Tables

MAX_ROWS_PER_FILE = 10_000_000


class ForeignKeyViolationError(RuntimeError):
    """Raised instead of committing when rows would reference a parent that does not exist."""


def restore_tables(spark: SparkSession, root: str, backup: Tables) -> Store:
    """Drop and recreate the six tables at ``root``, then populate them from ``backup``."""
    store = Store.create(spark, root)
    change = store.change()
    for table_group in (PARENT_TABLES, CHILD_TABLES):
        change.write_together(
            append={
                table.name: conform_to_schema(backup[table.name], table)
                for table in table_group
            }
        )
    change.commit()
    return store


def cascade_delete(store: Store, requests: DataFrame, verify: bool = True) -> DataFrame:
    """Delete the requested products, customers and categories and all rows that reference them.

    Only files containing an affected row are rewritten. The keys are also purged from the journal
    and orphan tables, so a later job cannot restore them. ``verify`` rescans all foreign keys and
    aborts the commit on a dangling reference, which can only be a pre-existing violation.

    Returns each table's ``rows_before``, ``rows_deleted`` and ``rows_after``. The replaced files
    remain until they are cleaned up; see ``Store.unused_folders``.
    """
    change = store.change()
    before = change.before
    deletion = DeletionFilter(
        change.stage("doomed_keys", keys_to_delete(requests, before["categories"]))
    )
    table_names = [
        *(table.name for table in STORE_TABLES),
        *JOURNAL_TABLES,
        *ORPHAN_TABLES,
    ]
    purge = partial(
        change.rewrite, affected=deletion.doomed_rows, revised=deletion.surviving_rows
    )
    run_concurrently(
        store.spark,
        [partial(purge, name) for name in table_names if change.has_table(name)],
    )
    if verify and (violations := dangling_keys(change.after()).take(5)):
        raise ForeignKeyViolationError(
            f"rows would point to missing keys, such as {violations}"
        )
    change.commit()
    after = store.tables()
    return union_all(
        before[table.name]
        .selectExpr(f"'{table.name}' AS table_name", "count(*) AS rows_before")
        .withColumn("rows_after", after[table.name].selectExpr("count(*)").scalar())
        for table in STORE_TABLES
    ).selectExpr(
        "* EXCEPT (rows_after)",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def deduplicate_reviews(store: Store) -> DataFrame:
    """Deduplicate the reviews table and return it with each row's original number of ``copies``.

    Only files containing a duplicated review, such as those from a load that ran twice, are grouped
    and rewritten. For all other rows, only a hash is shuffled.
    """
    change = store.change()
    with scratch_scope(store.spark):
        read_unchanged = change.rewrite("reviews", possible_repeats, without_repeats)
    change.commit()
    unique_reviews = read_unchanged().selectExpr(*REVIEWS.columns, "1L AS copies")
    return union_all([unique_reviews, *change.written.values()]).select(
        *unique_reviews.columns
    )


def compact(
    store: Store,
    tables: Sequence[Table] | None = None,
    max_rows: int = MAX_ROWS_PER_FILE,
) -> None:
    """Rewrite tables range-partitioned by ASIN; defaults to those fragmented by multiple writes.

    No file holds more than ``max_rows`` rows, and the file count is less than twice the minimum for
    that limit. A report on one product then reads only the few files that contain it. The range key
    also includes the table's key, so even the most reviewed product is split across tasks. Every
    column is kept. A bucketed table is rebucketed instead, with its hot products recomputed.
    """
    change = store.change()

    def compact_table(table: Table) -> None:
        if bucket_spec := change.buckets(table.name):
            _rebucket_table(change, table, bucket_spec["count"], max_rows)
            return
        df = change.before_in_full[table.name]
        leading_columns = (
            ["asin"] if "asin" in table.columns and "asin" not in table.key else []
        )
        num_partitions = max(math.ceil(df.count() / max_rows), 1)
        change.replace(
            table.name,
            df.repartitionByRange(num_partitions, *leading_columns, *table.key),
            max_rows,
        )

    if tables is None:
        tables = [
            table for table in STORE_TABLES if change.folder_count(table.name) > 1
        ]
    run_concurrently(store.spark, [partial(compact_table, table) for table in tables])
    change.commit()


def bucket_by_product(
    store: Store, num_buckets: int, max_rows: int = MAX_ROWS_PER_FILE
) -> None:
    """Bucket the four tables that have an ASIN by that column; ``num_buckets=0`` removes bucketing.

    Joins and aggregations by product then need no shuffle. Every later write preserves the buckets
    at the cost of shuffling its own rows once. One task reads one bucket, so use about one bucket
    per ``MAX_ROWS_PER_FILE`` reviews. Hot products too large for a bucket are stored separately
    and split across tasks.
    """
    change = store.change()
    tables = [table for table in STORE_TABLES if "asin" in table.columns]
    rewrites = [
        partial(_rebucket_table, change, table, num_buckets, max_rows)
        for table in tables
    ]
    run_concurrently(store.spark, rewrites)
    change.commit()


def _rebucket_table(
    change: Transaction, table: Table, count: int, max_rows: int
) -> None:
    df = change.before[table.name]
    bucket_spec = Buckets(count=count, hot=hot_asins(df, count)) if count else None
    change.rearrange(table.name, bucket_spec, max_rows)


def read_rows_with_file_no(store: Store, table: Table) -> DataFrame:
    """Read all columns of a table plus each row's ``file_no``, numbering files by ASIN range."""
    df = store.full_tables_of(store.listing(), with_file=True)[table.name]
    df = df.withColumnRenamed(FILE_COLUMN, "file")
    # Spark uses a sort aggregate for string min/max, so pre-aggregate by file and product first.
    product_counts = df.groupBy("file", "asin").count()
    file_ranges = product_counts.groupBy("file").agg(
        F.min("asin").alias("first"),
        F.max("asin").alias("last"),
        F.sum("count").alias("size"),
    )
    numbered = number_rows(file_ranges, ["first", "last", "file"], "file_no")
    file_numbers = numbered.selectExpr("file", "int(file_no) AS file_no")
    return lookup(df, file_numbers, "file", salt=False).drop("file")
