"""Queries that read, validate and export product dumps without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.dump_grammar import ASIN, ID, PATH
from shelfscope.jobs import exchange
from shelfscope.operators import dump_checks, normalize, parsing
from shelfscope.plans.scratch import materialize, new_path
from shelfscope.queries.workspace import restore_dump_files, save_as_table
from shelfscope.sources.dump_files import block_table_lines, read_dump_files
from shelfscope.sources.tables import read_table, read_tables


def read_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``dump_lines`` table and assign each line to its record."""
    return parsing.locate_lines(
        block_table_lines(read_table(spark, data_dir, "dump_lines"))
    )


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.with_review_fields(read_record_lines(spark, data_dir))


def scan_dump(
    spark: SparkSession, data_dir: str, compression: str = "none"
) -> DataFrame:
    """Split dump files into one row per multi-line product record."""
    lines = read_dump_files(spark, restore_dump_files(spark, data_dir, compression))
    return parsing.record_texts(parsing.locate_lines(lines))


def scan_dump_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split gzip-compressed dump files into records without decompressing them to disk."""
    return scan_dump(spark, data_dir, "gzip")


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's id, ASIN, title, group and sales rank without applying defaults."""
    return parsing.extract_products(read_record_lines(spark, data_dir))


def extract_salesrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's sales rank, even if zero or negative; null if missing or malformed."""
    return extract_products(spark, data_dir).select(
        *parsing.RECORD_KEY, "asin", "salesrank"
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with the defaults a load applies to a missing title or group."""
    return normalize.fill_defaults(extract_products(spark, data_dir))


def extract_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the directed similar-product links from the dumps."""
    return parsing.extract_links(read_record_lines(spark, data_dir)).drop("record_no")


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each product's category paths into one tag per level."""
    record_lines = read_record_lines(spark, data_dir)
    filtered_lines = materialize(
        record_lines.filter(record_lines["label"].isin(ID, ASIN, PATH)), "paths"
    )
    return parsing.extract_tags(
        filtered_lines, parsing.extract_products(filtered_lines)
    ).drop("record_no")


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dumps' review lines into typed rows with their product's ASIN."""
    return parsing.extract_reviews(_read_parsed_lines(spark, data_dir)).drop(
        "record_no", "line_no"
    )


def review_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the review lines that a load skips for an invalid date to a table and return them."""
    rejects = parsing.review_rejects(_read_parsed_lines(spark, data_dir))
    return save_as_table(rejects, "review_rejects").drop("line_no")


def validate_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation error that would prevent a dump file from loading."""
    return dump_checks.dump_faults(
        dump_checks.validate_records(_read_parsed_lines(spark, data_dir))
    )


def dump_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose declared link, path or review counts differ from the parsed counts."""
    return dump_checks.count_mismatches(_read_parsed_lines(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dumps with stored products and return the changes a load would ignore."""
    products = read_table(spark, data_dir, "products")
    return dump_checks.catalog_changes(extract_products(spark, data_dir), products)


def export_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as loadable dump files and return each product's record."""
    return exchange.export_dump(read_tables(spark, data_dir), new_path(spark, "dumps"))
