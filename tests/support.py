"""Helpers that build small tables and compare results."""

from contextlib import contextmanager
from datetime import date

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscope.schema import TABLES
from shelfscope.sources.tables import LazyTables, table_path

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def make_df(spark, ddl, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_catalogue(spark, **rows):
    """Create catalogue tables from the given rows, leaving unspecified tables empty."""
    return LazyTables(lambda name: make_df(spark, TABLES[name].ddl, rows.get(name, [])))


def write_catalogue(output_dir, **rows):
    """Write all tables as Parquet (empty if unspecified) and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, table in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(table.ddl))
        records = [
            dict(zip(table.columns, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def product(product_id, asin, salesrank=None, group="Book", title="A title"):
    return (product_id, asin, title, group, salesrank)


def review(
    review_id, asin, customer, day=date(2020, 1, 1), rating=5, votes=0, helpful=0
):
    return (review_id, asin, customer, day, "00:00:00", rating, votes, helpful)


def collect_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(df, sql, data_dir, ordered=False):
    """Assert that the DataFrame's columns, types and rows match DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [_SQL_TYPES[str(data_type)] for data_type in relation.types]
        assert df.dtypes == list(zip(relation.columns, types))
        expected = relation.fetchall()
    assert_same_rows([tuple(row) for row in df.collect()], expected, ordered)


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = _sort_rows(actual)
        expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            pytest.approx(val, rel=1e-9) if isinstance(val, float) else val
            for val in expected_row
        )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(executed_df, column):
    """Count the rows output by scans of ``column``. The query must have run without AQE."""
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    scans = [scan for scan in scans if column in scan.schema().fieldNames()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def changed_settings(spark, values):
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _sort_rows(rows):
    def sort_key(row):
        return [
            (val is None, round(val, 9) if isinstance(val, float) else val)
            for val in row
        ]

    return sorted(rows, key=sort_key)
