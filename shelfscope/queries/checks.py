"""Queries that validate staged rows against the store's constraints before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs.quality import check_staged
from shelfscope.operators.integrity import STAGED_CHECKS, violation_counts
from shelfscope.plans.compose import union_all
from shelfscope.plans.scratch import new_path
from shelfscope.sources.tables import read_tables


def _get_violations(spark: SparkSession, data_dir: str, check: str) -> DataFrame:
    return check_staged(
        read_tables(spark, data_dir), check, new_path(spark, "findings")
    ).violations


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NOT NULL violations in staged products and reviews."""
    return _get_violations(spark, data_dir, "not_null").drop("rule")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that would have duplicates if staged products, tags and links were loaded."""
    violations = _get_violations(spark, data_dir, "unique")
    return violations.drop("table_name").withColumnRenamed("rule", "key_name")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing products, customers and categories referenced by staged rows."""
    return _get_violations(spark, data_dir, "foreign_keys").drop("table_name")


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged reviews whose rating is outside the range 1 to 5."""
    return _get_violations(spark, data_dir, "rating_range").drop("table_name", "rule")


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged values that exceed the length or numeric range of the store's columns."""
    return _get_violations(spark, data_dir, "widths").drop("rule")


def staged_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of all five staged-row checks by table and rule."""
    tables = read_tables(spark, data_dir)
    return violation_counts(
        union_all(
            check(tables).select("table_name", "rule")
            for check in STAGED_CHECKS.values()
        )
    )
