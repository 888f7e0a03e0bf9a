"""Data-quality jobs that write violating rows and report violation counts per rule."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shelfscope.operators.integrity import (
    STAGED_CHECKS,
    audit,
    violating_rows,
    violation_counts,
)
from shelfscope.plans.compose import run_concurrently
from shelfscope.plans.scratch import scratch_scope, write_table
from shelfscope.schema import STORE_TABLES, Table
from shelfscope.sources.tables import Tables


@dataclass(frozen=True)
class CheckResult:
    """The result of one check: its ``violations``, and their ``counts`` per table and rule."""

    violations: DataFrame
    counts: DataFrame


def check_staged(tables: Tables, check: str, output: str) -> CheckResult:
    """Run one of the ``STAGED_CHECKS``, writing results to the new folder ``<output>/<check>``."""
    violations = write_table(
        STAGED_CHECKS[check](tables), f"{output}/{check}/violations"
    )
    counts = write_table(violation_counts(violations), f"{output}/{check}/counts")
    return CheckResult(violations, counts)


def audit_store(tables: Tables, output: str) -> DataFrame:
    """Audit any six tables with the store's schema and return the violations per table and rule.

    The violating rows of each table are written to the new folder ``<output>/<table>``.
    """

    def write_violations(table: Table) -> tuple[str, DataFrame]:
        return table.name, write_table(
            violating_rows(tables, table), f"{output}/{table.name}"
        )

    writes = [partial(write_violations, table) for table in STORE_TABLES]
    spark = tables["products"].sparkSession
    with scratch_scope(spark):
        return audit(dict(run_concurrently(spark, writes)))
