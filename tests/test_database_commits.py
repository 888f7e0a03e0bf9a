"""Tests for task recovery, constraint errors and atomicity of database writes on synthetic data."""

import re
import time
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lower

from shelfscope.jobs import load
from shelfscope.schema import CUSTOMERS, REVIEWS, STORE_TABLES
from shelfscope.sources.database import SETTINGS_PREFIX, Database
from tests.support import (
    make_catalogue,
    changed_settings,
    make_df,
    review,
    collect_rows,
)


@pytest.fixture(scope="module")
def server(spark):
    return Database.embedded(spark)


@pytest.fixture
def database(server):
    return server.in_new_schema()


@pytest.fixture
def repeated_task(monkeypatch):
    """Commit some rows ahead of the first write to simulate a task lost after its commit."""
    original_write = Database._write
    partial_writes = []

    def write_with_replay(self, table, df, batch_size):
        if not partial_writes:
            partial_writes.append(
                original_write(self, table, df.orderBy(*table.key).limit(3), batch_size)
            )
        original_write(self, table, df, batch_size)

    monkeypatch.setattr(Database, "_write", write_with_replay)


@pytest.fixture
def write_sizes(monkeypatch):
    """Record the row count of each write attempt."""
    original_write, sizes = Database._write, []

    def count_and_write(self, table, df, batch_size):
        sizes.append(df.count())
        original_write(self, table, df, batch_size)

    monkeypatch.setattr(Database, "_write", count_and_write)
    return sizes


def find_blocked_task(spark):
    """Wait for a task to block on a lock in the embedded database and return its ID."""
    deadline = time.monotonic() + 45
    while time.monotonic() < deadline:
        for thread, stack in spark._jvm.java.lang.Thread.getAllStackTraces().items():
            task_match = re.search(r"TID (\d+)", thread.getName())
            if task_match and any(
                frame.getMethodName() == "waitForGrant" for frame in stack
            ):
                return int(task_match[1])
    raise TimeoutError("no task came to wait")


def row_counts(database):
    return [database.row_count(table) for table in STORE_TABLES]


def table_names(database):
    query = (
        "(SELECT * FROM sys.systables JOIN sys.sysschemas USING (schemaid)) AS names"
    )
    all_tables_df = database.spark.read.jdbc(database.url, query)
    schema_tables_df = all_tables_df.filter(lower("schemaname") == database.schema)
    return {name.lower() for (name,) in collect_rows(schema_tables_df, "tablename")}


def test_insert_recovers_from_task_killed_during_commit(spark, database, write_sizes):
    customers = [(f"c{n:03}",) for n in range(200)]
    database.create([CUSTOMERS])
    with ThreadPoolExecutor() as pool, database._transaction() as blocking_txn:
        # An uncommitted row blocks one task in its last batch, past its final cancellation check.
        blocking_txn.executeUpdate(
            f"INSERT INTO {database.schema}.customers VALUES ('c199')"
        )
        future = pool.submit(
            database.insert, CUSTOMERS, make_df(spark, CUSTOMERS.ddl, customers)
        )
        assert spark._jsc.sc().killTaskAttempt(find_blocked_task(spark), False, "lost")
        blocking_txn.getConnection().rollback()
    future.result()
    assert len(write_sizes) > 1 and collect_rows(database.read(CUSTOMERS)) == customers


def test_transaction_rows_is_a_setting_not_a_connection_property(spark):
    with changed_settings(spark, {f"{SETTINGS_PREFIX}transaction_rows": "500"}):
        configured_db = Database.from_settings(spark, "jdbc:derby:unopened")
    assert (configured_db.transaction_rows, configured_db.properties) == (500, {})


def test_foreign_key_violation_rolls_back_all_tables(spark, database):
    database.create(STORE_TABLES)
    tables = make_catalogue(
        spark, customers=[("c",)], reviews=[review(1, "unknown", "c")]
    )
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.insert_together(
            {t: tables[t.name] for t in (REVIEWS, CUSTOMERS)}, receipt="it's"
        )
    assert row_counts(database) == [0] * 6 and not database.has_receipt("it's")
