"""Command-line interface: ``python -m shelfscope <command> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import exchange, maintenance, quality, reporting
from shelfscope.jobs.load import LoadOptions, OnFault, load_dumps, repair_dumps
from shelfscope.jobs.moderation import moderate_queue
from shelfscope.jobs.withdrawal import withdraw_load
from shelfscope.operators import dump_checks, parsing
from shelfscope.operators.reconciliation import store_differences
from shelfscope.plans.scratch import materialize_with_count, scratch_scope, write_table
from shelfscope.schema import DELETE_REQUESTS, QUEUED_REVIEWS
from shelfscope.session import build_session
from shelfscope.sources.csv_files import read_csv, write_csv
from shelfscope.sources.database import DEFAULT_BATCH_SIZE, Database
from shelfscope.sources.dump_files import read_dump_files
from shelfscope.sources.store import Store
from shelfscope.sources.tables import Tables
from shelfscope.streaming.ingest import load_arriving_dumps

PREVIEW_ROWS = 20

_OPTIONS = {
    "input": {"help": "a dump file, a folder of dumps or a glob; plain or gzip"},
    "store": {"help": "the store's root folder"},
    "source": {"help": "a store's root folder, or a JDBC URL"},
    "other": {"help": "a second store's root folder or JDBC URL"},
    "output": {"help": "the folder to write to"},
    "url": {
        "help": "a JDBC URL; credentials come from spark.shelfscope.jdbc.* settings"
    },
    "statement": {"help": "SQL over the store tables, with :name markers"},
    "requests": {"help": "a CSV file with the columns entity and entity_key"},
    "load_id": {"help": "the --load-id of a finished load"},
    "queue": {"help": "a Parquet table of the reviews that wait for moderation"},
    "buckets": {"type": int, "help": "about one per ten million reviews; 0 for none"},
    "--output": {"help": "also export the result as CSV to this folder"},
    "--asin": {"help": "also run the three reports on this product"},
    "--load-id": {"help": "a name under which a stopped load can be restarted"},
    "--on-fault": {
        "choices": [policy.value for policy in OnFault],
        "default": OnFault.REFUSE_FILE.value,
    },
    "--param": {"action": "append", "default": [], "metavar": "NAME=VALUE"},
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "rows per insert",
    },
    "--max-rows": {
        "type": int,
        "default": maintenance.MAX_ROWS_PER_FILE,
        "help": "rows per file",
    },
    "--keep": {
        "action": "store_true",
        "help": "keep the tables and add only absent rows",
    },
    "--every": {"help": "keep running and look this often, such as '1 minute'"},
}


def create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an empty store, dropping any existing store tables."""
    Store.create(spark, args.store)


def validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """List validation errors in dumps without loading them; exits with 1 if there are any."""
    parsed = parsing.with_review_fields(
        parsing.locate_lines(read_dump_files(spark, args.input))
    )
    errors = dump_checks.dump_faults(dump_checks.validate_records(parsed))
    errors, error_count = materialize_with_count(errors, "faults")
    if args.output:
        write_csv(errors, args.output)
    _show_preview(f"{error_count} faults", errors)
    return int(error_count > 0)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load dumps into a store."""
    options = LoadOptions(OnFault(args.on_fault))
    _print_row_counts(load_dumps(spark, args.input, args.store, args.load_id, options))


def insert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load dumps into a populated database; rejected or quarantined data is kept in the store."""
    database = Database.from_settings(spark, args.url)
    _print_row_counts(
        exchange.load_into_database(
            args.input, database, args.store, args.batch_size, args.load_id
        )
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy dumps, dropping invalid records."""
    repair_dumps(spark, args.input, args.output)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the dumps that have arrived in a folder since the last run."""
    load_arriving_dumps(
        Store(spark, args.store), args.input, args.every
    ).awaitTermination()


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the standard reports as CSV."""
    tables = _load_tables(spark, args.source, fetch_once=True)
    exports = reporting.export_reports(tables, args.output, args.asin)
    for name, df in exports.items():
        _show_preview(name, df)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an SQL statement over the store tables."""
    parameters = dict(parameter.split("=", 1) for parameter in args.param)
    tables = _load_tables(spark, args.source)
    _show_preview(
        "result", reporting.run_sql(tables, args.statement, parameters, args.output)
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the rows that violate a schema constraint; exits with 1 if there are any."""
    violated_rules = quality.audit_store(
        _load_tables(spark, args.source), args.output
    ).filter("violations > 0")
    _show_preview("broken rules", violated_rules)
    return int(not violated_rules.isEmpty())


def reconcile(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the keys at which two copies of the catalogue differ; exits with 1 if there are any."""
    differences = store_differences(
        _load_tables(spark, args.source), _load_tables(spark, args.other)
    )
    differences = write_table(differences, args.output)
    _show_preview("differences", differences)
    return int(not differences.isEmpty())


def delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete products, customers and categories, cascading to all rows that reference them."""
    requests = read_csv(spark, args.requests, DELETE_REQUESTS.ddl)
    _show_preview(
        "deleted", maintenance.cascade_delete(Store.open(spark, args.store), requests)
    )


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a load, leaving the store as if the load had never run."""
    changes = withdraw_load(Store.open(spark, args.store), args.load_id)
    _show_preview("products", changes.groupBy("change").count())


def moderate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish queued reviews; reject invalid or duplicate ones and hold those from review rings."""
    queue = spark.read.schema(QUEUED_REVIEWS.ddl).parquet(args.queue)
    outcomes = moderate_queue(Store.open(spark, args.store), queue)
    _show_preview("reviews", outcomes.groupBy("outcome").count())


def bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bucket the tables by product, so that reports join and group them without a shuffle."""
    maintenance.bucket_by_product(
        Store.open(spark, args.store), args.buckets, args.max_rows
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact fragmented tables and list the folders that are no longer in use."""
    store = Store.open(spark, args.store)
    maintenance.compact(store, max_rows=args.max_rows)
    print(*store.unused_folders(), sep="\n")


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the catalogue as dump files."""
    exchange.export_dump(_load_tables(spark, args.source), args.output)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the six tables to a relational database, overwriting existing ones."""
    tables = Store.open(spark, args.store).tables()
    database = Database.from_settings(spark, args.url)
    exchange.publish(
        tables, database, batch_size=args.batch_size, keep_existing=args.keep
    )


_COMMANDS: dict[
    Callable[[SparkSession, argparse.Namespace], int | None], Sequence[str]
] = {
    create: ["store"],
    validate: ["input", "--output"],
    load: ["input", "store", "--load-id", "--on-fault"],
    insert: ["input", "url", "store", "--batch-size", "--load-id"],
    repair: ["input", "output"],
    watch: ["input", "store", "--every"],
    report: ["source", "output", "--asin"],
    sql: ["source", "statement", "--param", "--output"],
    audit: ["source", "output"],
    reconcile: ["source", "other", "output"],
    delete: ["store", "requests"],
    withdraw: ["store", "load_id"],
    moderate: ["store", "queue"],
    bucket: ["store", "buckets", "--max-rows"],
    compact: ["store", "--max-rows"],
    export: ["source", "output"],
    publish: ["store", "url", "--batch-size", "--keep"],
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="shelfscope")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfscope").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        return args.command(spark, args) or 0


def _load_tables(spark: SparkSession, source: str, fetch_once: bool = False) -> Tables:
    if source.startswith("jdbc:"):
        database = Database.from_settings(spark, source)
        return database.snapshot() if fetch_once else database.tables()
    return Store.open(spark, source).tables()


def _print_row_counts(row_counts: dict[str, int]) -> None:
    for table, row_count in sorted(row_counts.items()):
        print(f"{table}: {row_count} rows added")


def _show_preview(title: str, df: DataFrame) -> None:
    print(title)
    df.show(PREVIEW_ROWS, truncate=60)
