"""Read and write the catalogue in a relational database over parallel JDBC connections."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from hashlib import sha256

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace

from shelfscope.plans.compose import run_concurrently
from shelfscope.plans.scratch import materialize, new_path, scratch_scope
from shelfscope.schema import (
    RATING_RANGE,
    SERIAL_IDS,
    STORE_TABLES,
    TABLES,
    TEXT_LIMITS,
    Table,
)
from shelfscope.session import is_local_mode
from shelfscope.sources.files import unique_name
from shelfscope.sources.tables import LazyTables, Tables

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.shelfscope.jdbc."
DEFAULT_BATCH_SIZE = 50_000
TRANSACTION_ROWS = 2_000_000

_DERBY_LONGEST_VARCHAR = 32_672
_TEXT_KEYS = ("asin", "similar_asin", "customer_id", "category_name")
_RECEIPTS = Table("shelfscope_receipts", {"receipt": "string"}, key=("receipt",))
# SQLSTATE classes for data errors, constraint violations, failed logins and syntax/access errors.
_NON_RETRYABLE_SQLSTATE_CLASSES = ("22", "23", "28", "42")
_UNIQUE_VIOLATION = "23505"


class KeyConflictError(ValueError):
    """Raised when an incoming row shares a unique key with a different existing or incoming row."""


@dataclass(frozen=True)
class Database:
    """A JDBC database: PostgreSQL or the Derby version bundled with Spark.

    ``properties`` are connection properties (``user``, ``password``, ...). ``connections`` limits
    the concurrent read or write tasks per table, and each :meth:`insert` task commits up to roughly
    ``transaction_rows`` rows. Tables belong to ``schema``, or to the default schema if unset.
    If ``staging`` is set, they are staging tables with that name prefix and no foreign keys.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    schema: str | None = None
    staging: str = ""
    transaction_rows: int = TRANSACTION_ROWS

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Return the database at ``url`` or ``spark.shelfscope.jdbc.url``, else :meth:`embedded`.

        ``connections``, ``transaction_rows`` and ``schema`` can be set under the same prefix.
        Other settings with that prefix, such as ``user``, become connection properties.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        configured_url = settings.pop("url", None)
        url = url or configured_url
        schema = settings.pop("schema", None)
        limits = {
            name: settings.pop(name, None)
            for name in ("connections", "transaction_rows")
        }
        database = cls(spark, url, settings) if url else cls.embedded(spark)
        overrides = {name: int(limit) for name, limit in limits.items() if limit}
        return replace(database, schema=schema, **overrides)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in the driver JVM. Remote executors cannot reach it."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        db_path = (
            spark._jvm.org.apache.hadoop.fs.Path(new_path(spark, "derby"))
            .toUri()
            .getPath()
        )
        defaults = {
            "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
            "derby.storage.pageCacheSize": "20000",
            # Parallel writers would block each other if row locks escalated to table locks.
            "derby.locks.escalationThreshold": str(2**31 - 1),
        }
        for name, value in defaults.items():
            spark._jvm.java.lang.System.getProperties().putIfAbsent(name, value)
        # Derby writers contend for the same pages, so more than a few reduce throughput.
        return cls(spark, f"jdbc:derby:{db_path};create=true", connections=4)

    def in_new_schema(self) -> Database:
        """Create an empty schema and return a copy of this instance that uses it."""
        schema = unique_name("shelfscope").replace("-", "_")
        with self._statement() as statement:
            statement.executeUpdate(f"CREATE SCHEMA {schema}")
        return replace(self, schema=schema)

    def drop(self, tables: Sequence[Table]) -> None:
        """Drop the tables if they exist; raise if a remaining table references any of them."""
        with self._statement() as statement:
            existing = [
                table for table in STORE_TABLES if self._has_table(statement, table)
            ]
            to_drop = [table for table in existing if table in tables]
            for table in existing:
                if table not in to_drop and any(
                    fk.parent in to_drop for fk in table.foreign_keys
                ):
                    raise ValueError(
                        f"{table.name} refers to a table that would be dropped"
                    )
            for table in reversed(to_drop):
                statement.executeUpdate(f"DROP TABLE {self._name(table)}")

    def create(self, tables: Sequence[Table], with_constraints: bool = True) -> None:
        """Create the tables if they do not exist. Parent tables must be listed first."""
        with self._statement() as statement:
            for table in tables:
                if not self._has_table(statement, table):
                    for ddl in self.create_statements(table, with_constraints):
                        statement.executeUpdate(ddl)

    def create_statements(
        self, table: Table, with_constraints: bool = True
    ) -> list[str]:
        """Build a table's DDL. Without constraints, the key is still indexed for parallel reads."""
        definitions = [
            f"{name} {self._column_type(name, data_type)}{' NOT NULL' * (name in table.required)}"
            for name, data_type in table.columns.items()
        ]
        definitions += self._constraints(table) if with_constraints else []
        index_ddl = f"CREATE INDEX {table.name}_key ON {self._name(table)} ({', '.join(table.key)})"
        table_ddl = f"CREATE TABLE {self._name(table)} ({', '.join(definitions)})"
        return [table_ddl] if with_constraints else [table_ddl, index_ddl]

    def insert(
        self,
        table: Table,
        df: DataFrame,
        batch_size: int = DEFAULT_BATCH_SIZE,
        max_attempts: int = 3,
    ) -> None:
        """Insert into a table with key constraints in parallel batches, one transaction per task.

        Large inputs are written in waves of one task per connection, which bounds the transaction
        size and the work lost on failure. Each wave is tried up to ``max_attempts`` times.

        A task lost just after committing is rerun and conflicts with its own rows. The wave is
        then retried with :meth:`missing_rows`, so only a real key conflict fails it. Non-retryable
        errors, such as foreign key violations, are raised immediately.
        """
        with scratch_scope(self.spark):
            for wave_df in self._waves(table, df):
                self._insert_wave(table, wave_df, batch_size, max_attempts)

    def fill(
        self,
        table: Table,
        df: DataFrame,
        batch_size: int = DEFAULT_BATCH_SIZE,
        max_attempts: int = 3,
    ) -> None:
        """Bulk load all rows, including duplicates, into an empty table without key constraints.

        A retried task can insert its rows twice, so the row count is validated after the write.
        On a mismatch, the table is truncated and reloaded.
        """
        if self.row_count(table):
            raise ValueError(f"{table.name} is not empty")
        for _ in range(max_attempts):
            self._write(table, df, batch_size)
            if self.row_count(table) == df.count():
                return
            with self._statement() as statement:
                statement.executeUpdate(f"TRUNCATE TABLE {self._name(table)}")
        raise RuntimeError(f"{table.name} kept receiving other rows than were given")

    def insert_together(
        self,
        dfs_by_table: Mapping[Table, DataFrame],
        batch_size: int = DEFAULT_BATCH_SIZE,
        receipt: str | None = None,
        before_commit: Callable[[], None] = lambda: None,
    ) -> None:
        """Insert into multiple tables atomically.

        Parallel tasks cannot share a transaction, so they write to staging tables. One transaction
        then copies the rows within the database, parents first and with all constraints enforced.
        It also records ``receipt``, an idempotency key, so :meth:`has_receipt` can confirm whether
        it committed. The staging tables are dropped on both success and failure.
        """
        staging = replace(self, staging=f"staged_{uuid.uuid4().hex[:12]}_")
        tables = [table for table in STORE_TABLES if table in dfs_by_table]
        insert_statements = [
            f"INSERT INTO {self._name(table)} ({', '.join(table.columns)}) "
            f"SELECT * FROM {staging._name(table)}"
            for table in tables
        ]
        if receipt:
            self.create([_RECEIPTS])
            insert_statements.append(
                f"INSERT INTO {self._name(_RECEIPTS)} VALUES ({_sha256_literal(receipt)})"
            )
        try:
            staging.create(tables)
            load_jobs = [
                partial(staging.insert, table, dfs_by_table[table], batch_size)
                for table in tables
            ]
            run_concurrently(self.spark, load_jobs)
            with self._transaction() as statement:
                for sql in insert_statements:
                    statement.executeLargeUpdate(sql)
                before_commit()
        finally:
            staging.drop(tables)

    def has_receipt(self, receipt: str) -> bool:
        """Return whether :meth:`insert_together` has committed with this idempotency key."""
        query = f"SELECT receipt FROM {self._name(_RECEIPTS)} WHERE receipt = {_sha256_literal(receipt)}"
        with self._statement() as statement:
            return self._has_table(statement, _RECEIPTS) and bool(
                _fetch_first_row(statement, query)
            )

    def missing_rows(self, table: Table, df: DataFrame) -> DataFrame:
        """Return distinct rows with no exact match in the table, materialized before any write.

        Raises :class:`KeyConflictError` if they share a unique key with existing rows or each other.
        """
        existing_df = self.read(table)
        if table.unique_keys == [(id_column := SERIAL_IDS.get(table.name),)]:
            # Unlike strings, numbers sort the same in every database, so a range filter is safe.
            min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
            existing_df = existing_df.filter(col(id_column).between(min_id, max_id))
        existing_df = materialize(existing_df, "stored_rows")
        missing_df = materialize(
            df.select(*table.columns).subtract(existing_df), "missing"
        )
        for key in table.unique_keys:
            counts_df = (
                existing_df.select(*key)
                .union(missing_df.select(*key))
                .groupBy(*key)
                .count()
            )
            if conflicts := counts_df.filter("count > 1").drop("count").take(5):
                raise KeyConflictError(
                    f"different rows of {table.name} share keys, such as {conflicts}"
                )
        return missing_df

    def absent_rows(self, table: Table, df: DataFrame) -> DataFrame:
        """Anti-join ``df`` with the table on each unique key, materializing before any write."""
        keys = [list(key) for key in table.unique_keys]
        existing_keys_df = materialize(
            self.read(table).select(*sum(keys, [])), "stored_keys"
        )
        for key in keys:
            df = df.join(existing_keys_df.select(*key), key, "left_anti")
        return materialize(df, "absent")

    def read(self, table: Table) -> DataFrame:
        """Read a table in disjoint key ranges, with predicate pushdown and column pruning."""
        predicates = self._key_ranges(table)
        df = self.spark.read.jdbc(
            self.url,
            self._name(table),
            predicates=predicates,
            properties=self._options(),
        )
        return self._respell(df.select(*table.columns).toDF(*table.columns), r"~\z", "")

    def tables(self) -> Tables:
        """Return lazily loaded tables, which every job re-reads from the database."""
        return LazyTables(lambda name: self.read(TABLES[name]))

    def snapshot(self, tables: Sequence[Table] = STORE_TABLES) -> dict[str, DataFrame]:
        """Materialize tables to the shared directory to avoid repeated database reads."""
        read_jobs = [
            partial(materialize, self.read(table), table.name) for table in tables
        ]
        return dict(
            zip(
                (table.name for table in tables),
                run_concurrently(self.spark, read_jobs),
            )
        )

    def highest_key(self, table: Table) -> int:
        """Return the maximum value of a table's numeric key, or 0 if the table is empty."""
        return self._figure(table, f"max({table.key[0]})")

    def row_count(self, table: Table) -> int:
        """Count a table's committed rows in the database, using a separate connection."""
        return self._figure(table, "count(*)")

    def _figure(self, table: Table, agg_expr: str) -> int:
        with self._statement() as statement:
            [value] = _fetch_first_row(
                statement, f"SELECT {agg_expr} FROM {self._name(table)}"
            )
        return int(value or 0)

    def _name(self, table: Table) -> str:
        name = self.staging + table.name
        return f"{self.schema}.{name}" if self.schema else name

    def _respell(self, df: DataFrame, pattern: str, replacement: str) -> DataFrame:
        """Escape or unescape string keys for Derby, which ignores trailing spaces in comparisons.

        Keys ending in a space or ``~`` are stored with an extra ``~``.
        """
        keys = [name for name in df.columns if name in _TEXT_KEYS and self._is_derby]
        return df.withColumns(
            {key: regexp_replace(key, pattern, replacement) for key in keys}
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _options(self) -> dict[str, str]:
        return {"fetchsize": "10000", **self.properties}

    def _column_type(self, name: str, data_type: str) -> str:
        if data_type != "string":
            return data_type.upper()
        if not self._is_derby:
            return f"VARCHAR({TEXT_LIMITS[name]})" if name in TEXT_LIMITS else "TEXT"
        if name in TEXT_LIMITS:
            # Derby measures length in UTF-16 code units, and a code point can take two.
            return f"VARCHAR({2 * TEXT_LIMITS[name]})"
        return "CLOB" if name == "title" else f"VARCHAR({_DERBY_LONGEST_VARCHAR})"

    def _waves(self, table: Table, df: DataFrame) -> list[DataFrame]:
        """Split ``df`` into ascending key ranges, each sized for one transaction per connection."""
        num_waves = math.ceil(df.count() / (self.connections * self.transaction_rows))
        if num_waves <= 1:
            return [df] * num_waves
        num_partitions = num_waves * self.connections
        partitioned_df = df.select(*table.columns).repartitionByRange(
            num_partitions, *table.key
        )
        waves_df = partitioned_df.withColumn(
            "wave", expr(f"spark_partition_id() div {self.connections}")
        )
        materialized_df = materialize(waves_df, "waves", partition_by=["wave"])
        return [materialized_df.filter(f"wave = {wave}") for wave in range(num_waves)]

    def _insert_wave(
        self, table: Table, df: DataFrame, batch_size: int, max_attempts: int
    ) -> None:
        pending_df = df
        for attempt in range(1, max_attempts + 1):
            try:
                return self._write(table, pending_df, batch_size)
            except Py4JJavaError as error:
                if attempt == max_attempts or self._would_recur(error):
                    raise
                log.warning(
                    "inserting into %s failed; trying its missing rows", table.name
                )
            pending_df = self.missing_rows(table, df)

    def _would_recur(self, error: Py4JJavaError) -> bool:
        """Return whether the SQLSTATE is non-retryable, ruling out a lost task or connection."""
        cause = error.java_exception
        while cause is not None:
            if is_instance_of(
                self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
            ):
                if (state := cause.getSQLState() or "").startswith(
                    _NON_RETRYABLE_SQLSTATE_CLASSES
                ):
                    return state != _UNIQUE_VIOLATION
            cause = cause.getCause()
        return False

    def _write(self, table: Table, df: DataFrame, batch_size: int) -> None:
        subsets = [self._respell(df.select(*table.columns), r"[ ~]\z", "$0~")]
        if self._is_derby and "review_time" in table.columns:
            # Spark binds null strings as CLOBs, which Derby rejects; omit the column to store null.
            null_time_df = subsets[0].filter("review_time IS NULL").drop("review_time")
            subsets = [subsets[0].filter("review_time IS NOT NULL"), null_time_df]
        for subset_df in subsets:
            # Each connection writes a separate range of the key index, in sorted order.
            partitioned_df = subset_df.repartitionByRange(self.connections, *table.key)
            writer = partitioned_df.sortWithinPartitions(*table.key).write.option(
                "batchsize", batch_size
            )
            writer.jdbc(self.url, self._name(table), "append", self._options())

    def _key_ranges(self, table: Table) -> list[str]:
        """Build JDBC partition predicates that cover each row exactly once under any collation."""
        bounds = self._key_quantiles(table)
        lower_bounds = [
            "1 = 1",
            *(_build_key_predicate(table.key, ">=", bound) for bound in bounds),
        ]
        upper_bounds = [
            *(_build_key_predicate(table.key, "<", bound) for bound in bounds),
            "1 = 1",
        ]
        return [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]

    def _key_quantiles(self, table: Table) -> list[list[str]]:
        """Return evenly spaced key quantiles as SQL literals, using one pass over the index.

        This balances partitions despite gaps in the IDs and can split the rows of a hot product.
        """
        key_columns, bounds = ", ".join(table.key), []
        stride = (
            math.ceil(self.row_count(table) / self.connections)
            if self.connections > 1
            else 0
        )
        with self._statement() as statement:
            while stride and len(bounds) < self.connections - 1:
                where_clause = (
                    f"WHERE {_build_key_predicate(table.key, '>=', bounds[-1])}"
                    if bounds
                    else ""
                )
                values = _fetch_first_row(
                    statement,
                    f"SELECT {key_columns} FROM {self._name(table)} {where_clause} ORDER BY {key_columns} "
                    f"OFFSET {stride} ROWS FETCH FIRST ROW ONLY",
                )
                if not values:
                    break
                bounds.append(
                    list(
                        map(_to_sql_literal, values, map(table.columns.get, table.key))
                    )
                )
        return bounds

    def _constraints(self, table: Table) -> list[str]:
        constraints = [f"PRIMARY KEY ({', '.join(table.key)})"]
        constraints += [f"UNIQUE ({name})" for name in table.unique]
        if self.staging:
            return constraints
        constraints += [
            f"FOREIGN KEY ({fk.column}) REFERENCES {self._name(fk.parent)} ON DELETE CASCADE"
            for fk in table.foreign_keys
        ]
        if "rating" in table.columns:
            constraints.append("CHECK (rating BETWEEN {} AND {})".format(*RATING_RANGE))
        return constraints

    def _has_table(self, statement, table: Table) -> bool:
        connection = statement.getConnection()
        metadata = connection.getMetaData()
        normalize_case = (
            str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
        )
        schema = normalize_case(self.schema) if self.schema else connection.getSchema()
        result_set = metadata.getTables(
            None, schema, normalize_case(self.staging + table.name), None
        )
        try:
            return result_set.next()
        finally:
            result_set.close()

    @contextmanager
    def _statement(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.update(self.properties)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()

    @contextmanager
    def _transaction(self) -> Iterator:
        with self._statement() as statement:
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                yield statement
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _fetch_first_row(statement, query: str) -> list[str | None]:
    """Return a query's first row as strings, or an empty list if there are no rows."""
    result_set = statement.executeQuery(query)
    num_columns = result_set.getMetaData().getColumnCount() if result_set.next() else 0
    return [result_set.getString(index + 1) for index in range(num_columns)]


def _to_sql_literal(value: str, data_type: str) -> str:
    return "'{}'".format(value.replace("'", "''")) if data_type == "string" else value


def _sha256_literal(text: str) -> str:
    return _to_sql_literal(sha256(text.encode()).hexdigest(), "string")


def _build_key_predicate(
    key: Sequence[str], operator: str, bound: Sequence[str]
) -> str:
    """Build a lexicographic key comparison that can use an index in any database."""
    if len(key) == 1:
        return f"{key[0]} {operator} {bound[0]}"
    strict_op = operator[0]
    tail_predicate = _build_key_predicate(key[1:], operator, bound[1:])
    return f"{key[0]} {strict_op}= {bound[0]} AND ({key[0]} {strict_op} {bound[0]} OR {tail_predicate})"
