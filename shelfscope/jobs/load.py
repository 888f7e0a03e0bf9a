"""Load job: parse product dumps, validate them and append them to a store.

The dumps are parsed once and staged in the shared folder. All input is validated before the first
catalogue table is written. Each write then starts as soon as its upstream tables are ready, and all
writes become visible in one commit. Besides the six catalogue tables, a load maintains these side
tables in the store:

========================  ==============================================================
``refused_files``         files rejected entirely, with their validation errors
``quarantined_records``   lines of rejected records, each with its record's errors
``review_rejects``        review lines with an invalid calendar date
``orphan_tags``           tags of records whose ASIN matches no product
``orphan_reviews``        reviews of such records
``orphan_links``          links with a missing endpoint (``retry_orphans`` only)
``load_summary``          rows parsed, submitted, inserted and stored (``summary`` only)
``record_outcomes``       the outcome of every record (``outcomes`` only)
========================  ==============================================================

A load with an id can be rolled back later. To support that, its rows carry its ``load_no``, and
four ``journal_`` tables store its records, tags, links and orphan reviews.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shelfscope.operators import normalize, parsing
from shelfscope.operators.accounting import load_summary, record_outcomes
from shelfscope.operators.dump_checks import validate_records, dump_faults
from shelfscope.operators.parsing import RECORD_KEY
from shelfscope.plans.compose import Step, run_dag, union_all
from shelfscope.plans.joins import KeyFilter, coalesce_if_small, is_small, lookup
from shelfscope.plans.scratch import materialize, scratch_scope
from shelfscope.schema import STORE_TABLES, TABLES
from shelfscope.sources.dump_files import (
    DumpLines,
    fingerprint_files,
    read_dump_files,
    write_dump_files,
)
from shelfscope.sources.store import Transaction, Store

log = logging.getLogger(__name__)

# The milestones that a load reports to its ``on_progress`` callback, in order.
VALIDATED = "validated"
PARENTS_WRITTEN = "products and categories written"
ALL_WRITTEN = "all tables written"

ORPHAN_TABLES = ("orphan_tags", "orphan_links", "orphan_reviews")
JOURNAL_TABLES = ("journal_records", "journal_tags", "journal_links", "journal_reviews")

_TAG_COLUMNS = ("asin", "category_name")


class OnFault(Enum):
    """How a load handles an invalid record."""

    FAIL = "fail"
    REFUSE_FILE = "refuse-file"
    QUARANTINE_RECORD = "quarantine-record"


class InvalidDumpError(ValueError):
    """Raised when an all-or-nothing load fails validation, before any table is written."""

    def __init__(self, errors: DataFrame):
        super().__init__(f"the dumps have faults, such as {errors.take(5)}")
        self.faults = errors


@dataclass(frozen=True)
class LoadOptions:
    """How a load handles invalid and incomplete input, and which audit tables it writes."""

    on_fault: OnFault = OnFault.REFUSE_FILE

    retry_orphans: bool = False
    """Also insert orphan tags, links and reviews from earlier loads whose product now exists."""

    summary: bool = False
    """Write the ``load_summary`` table."""

    outcomes: bool = False
    """Write the ``record_outcomes`` table."""


def load_dumps(
    spark: SparkSession,
    input_path: str,
    store_root: str,
    load_id: str | None = None,
    options: LoadOptions = LoadOptions(),
    on_progress: Callable[[str], None] = log.info,
) -> dict[str, int]:
    """Load the dumps at ``input_path`` and return the number of rows written to each table.

    A load with a ``load_id`` can be resumed under that id: it skips completed writes, unless its
    files or options have changed since, and is a no-op once committed. Loading the same files
    under a new id counts as a new load and appends their reviews again.
    """
    store = Store(spark, store_root)
    txn_name = None if load_id is None else get_change_name(load_id)
    if txn_name and store.has_applied(txn_name):
        log.info("%s is already finished", txn_name)
        return {}
    fingerprint = (
        f"{fingerprint_files(spark, input_path)} {options}" if txn_name else ""
    )
    txn = store.change(txn_name, inputs=fingerprint)
    load_no = txn.notes.setdefault(txn_name, txn.version) if txn_name else None
    write_load(txn, read_dump_files(spark, input_path), options, on_progress, load_no)
    txn.commit()
    log.info("rows written: %s", txn.row_counts)
    return txn.row_counts


def get_change_name(load_id: str) -> str:
    """Return the transaction name under which a store records a load and its ``load_no``."""
    return f"load {load_id}"


def write_load(
    txn: Transaction,
    lines: DumpLines,
    options: LoadOptions = LoadOptions(),
    on_progress: Callable[[str], None] = log.info,
    load_no: int | None = None,
) -> DataFrame:
    """Write all rows that the dump ``lines`` add to a store; the caller must commit.

    Returns the parsed lines, which stay readable until the commit. If ``load_no`` is given, the
    journal tables are written too.
    """
    with scratch_scope(txn.store.spark):
        load = _LoadAttempt(txn, lines, options)
        on_progress(VALIDATED)
        run_dag(txn.store.spark, load.steps(on_progress, load_no))
        on_progress(ALL_WRITTEN)
    return load.parsed


def repair_dumps(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Copy dumps to ``output_path``, dropping invalid records and preambles and keeping the rest."""
    with scratch_scope(spark):
        lines = materialize(
            parsing.locate_raw_lines(read_dump_files(spark, input_path)), "lines"
        )
        records = validate_records(parsing.with_review_fields(lines))
        errors = materialize(dump_faults(records), "faults")
        valid_lines = lookup(lines, errors, RECORD_KEY, "left_anti", salt=False)
        write_dump_files(
            valid_lines.select("file_name", "line_no", "line_text"), output_path
        )


class _LoadAttempt:
    """A single load attempt. The constructor parses and validates the input."""

    def __init__(self, txn: Transaction, lines: DumpLines, options: LoadOptions):
        self.change = txn
        self.options = options
        self.quarantines = options.on_fault is OnFault.QUARANTINE_RECORD
        self.parsed = parsed = txn.stage("parsed_lines", lambda: self._parse(lines))
        self.all_records = txn.stage("records", lambda: validate_records(parsed))
        if (
            options.on_fault is OnFault.FAIL
            and not dump_faults(self.all_records).isEmpty()
        ):
            raise InvalidDumpError(dump_faults(self.all_records))
        rejected_keys = self._quarantine(parsed) if self.quarantines else self._refuse()
        filter_valid = partial(
            KeyFilter(rejected_keys).lacking, on=rejected_keys.columns, salt=False
        )
        if is_small(rejected_keys):
            self.records = filter_valid(self.all_records)
            self.lines = filter_valid(parsed)
        else:
            # Filtering to the valid rows requires a shuffle, so stage them once for all tables.
            self.records = txn.stage(
                "sound_records", partial(filter_valid, self.all_records)
            )
            self.lines = txn.stage("sound_lines", partial(filter_valid, parsed))

    def steps(
        self, on_progress: Callable[[str], None], load_no: int | None
    ) -> dict[str, Step]:
        """Build the DAG of writes, giving each step only the dependencies it needs."""
        append = self.change.append
        replace = self.change.replace
        write_orphans = replace if self.options.retry_orphans else append
        steps: dict[str, Step] = {}

        def add_step(
            write: Callable, table: str, build_df: Callable[[], DataFrame], *deps: str
        ) -> None:
            def with_load_no() -> DataFrame:
                return build_df().withColumn("load_no", lit(load_no).cast("bigint"))

            needs_load_no = load_no and (table in TABLES or table in JOURNAL_TABLES)
            steps[table] = Step(
                partial(write, table, with_load_no if needs_load_no else build_df), deps
            )

        add_step(append, "products", self._products)
        add_step(append, "categories", self._categories)
        add_step(append, "review_rejects", partial(parsing.review_rejects, self.lines))
        steps["parents"] = Step(
            partial(on_progress, PARENTS_WRITTEN), ["products", "categories"]
        )
        steps["offers"] = Step(lambda: (self._tags, self._reviews, self._links))
        steps["unknown"] = Step(lambda: self._unknown, ["products", "offers"])
        add_step(append, "similar_products", self._new_links, "products", "offers")
        add_step(append, "reviews", self._new_reviews, "unknown")
        add_step(append, "customers", self._new_customers, "unknown")
        add_step(append, "product_categories", self._new_tags, "unknown", "categories")
        add_step(
            write_orphans, "orphan_tags", lambda: self._orphaned(self._tags), "unknown"
        )
        add_step(
            write_orphans,
            "orphan_reviews",
            lambda: self._orphaned(self._reviews),
            "unknown",
        )
        if self.options.retry_orphans:
            add_step(replace, "orphan_links", self._loose_links, "products", "offers")
        if load_no:
            add_step(append, "journal_records", lambda: self.records.drop("faults"))
            add_step(
                append,
                "journal_tags",
                lambda: self._tags.select(*_TAG_COLUMNS).distinct(),
                "offers",
            )
            add_step(append, "journal_links", lambda: self._links, "offers")
            add_step(
                append,
                "journal_reviews",
                lambda: self._orphaned(self._reviews),
                "unknown",
            )
        if self.options.outcomes:
            add_step(replace, "record_outcomes", self._outcomes, "products")
        if self.options.summary:
            add_step(
                replace,
                "load_summary",
                self._summary,
                *(table.name for table in STORE_TABLES),
            )
        return steps

    def _parse(self, lines: DumpLines) -> DataFrame:
        parsed = parsing.with_review_fields(parsing.locate_lines(lines))
        if self.quarantines:
            return parsing.drop_preamble(parsed)
        # Review lines make up most of a dump, and their raw text is only needed for quarantining.
        return parsed.withColumn("text", expr("IF(review_date IS NULL, text, NULL)"))

    def _refuse(self) -> DataFrame:
        """Record files with validation errors in ``refused_files`` and return their names."""
        invalid_files = (
            dump_faults(coalesce_if_small(self.all_records))
            .groupBy("file_name")
            .agg(
                expr("sort_array(collect_set(fault)) AS faults"),
                expr("min(record_no) AS first_faulty_record"),
            )
        )
        return self.change.append("refused_files", invalid_files).select("file_name")

    def _quarantine(self, parsed: DataFrame) -> DataFrame:
        """Quarantine invalid records with their raw text and return their keys."""
        invalid_records = self.change.stage(
            "faulty_records",
            self.all_records.filter("size(faults) > 0").select(*RECORD_KEY, "faults"),
        )
        lines = parsed.select(*RECORD_KEY, "line_no", "text")
        self.change.append(
            "quarantined_records", lambda: lookup(lines, invalid_records, RECORD_KEY)
        )
        return invalid_records.select(*RECORD_KEY)

    def _products(self) -> DataFrame:
        inserted = normalize.new_products(
            self.change.before["products"], self.records, RECORD_KEY
        )
        return inserted.drop(*RECORD_KEY)

    def _categories(self) -> DataFrame:
        tags = parsing.explode_paths(parsing.extract_paths(self.lines))
        last_id = self.change.last_id("categories")
        return normalize.new_categories(self.change.before["categories"], tags, last_id)

    def _new_links(self) -> DataFrame:
        existing = self.change.before["similar_products"]
        products = self.change.after()["products"]
        return normalize.new_links(existing, self._links, products)

    def _loose_links(self) -> DataFrame:
        return normalize.dangling_links(self._links, self.change.after()["products"])

    def _new_reviews(self) -> DataFrame:
        last_id = self.change.last_id("reviews")
        return normalize.new_dump_reviews(self._placed(self._reviews), last_id)

    def _new_customers(self) -> DataFrame:
        return normalize.new_customers(
            self.change.before["customers"], self._placed(self._reviews)
        )

    def _new_tags(self) -> DataFrame:
        existing = self.change.before["product_categories"]
        categories = self.change.after()["categories"]
        return normalize.new_product_categories(
            existing, self._placed(self._tags), categories
        )

    def _outcomes(self) -> DataFrame:
        before = self.change.before["products"]
        after = self.change.after()["products"]
        return record_outcomes(
            self.all_records, self.records, self.lines, before, after
        )

    def _summary(self) -> DataFrame:
        return load_summary(
            self.records, self.lines, self.change.after(), self.change.row_counts
        )

    @cached_property
    def _tags(self) -> DataFrame:
        return self._offered(
            "orphan_tags", parsing.extract_single_asin_tags(self.lines, self.records)
        )

    @cached_property
    def _reviews(self) -> DataFrame:
        return self._offered("orphan_reviews", parsing.extract_reviews(self.lines))

    @cached_property
    def _links(self) -> DataFrame:
        return self._offered(
            "orphan_links", parsing.extract_links(self.lines).drop(*RECORD_KEY)
        )

    def _offered(self, orphan_table: str, df: DataFrame) -> DataFrame:
        """Return this load's rows, plus orphans from earlier loads if ``retry_orphans`` is set."""
        return (
            self.change.with_stored(orphan_table, df)
            if self.options.retry_orphans
            else df
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return self._unknown.lacking(df, "asin", keys_from=self.lines)

    def _orphaned(self, df: DataFrame) -> DataFrame:
        return self._unknown.having(df, "asin", keys_from=self.lines)

    @cached_property
    def _unknown(self) -> KeyFilter:
        """ASINs with no product. There are few, so filtering on them avoids a shuffle by ASIN."""
        sources = [self.records]
        if self.options.retry_orphans:
            orphan_tables = filter(
                self.change.has_table, ("orphan_tags", "orphan_reviews")
            )
            sources += [self.change.before[name] for name in orphan_tables]
        # One compressed column looks small even for a million records, so it is never coalesced.
        asins = union_all(source.select("asin") for source in sources)
        find_unmatched = partial(
            normalize.absent, asins, self.change.after()["products"].select("asin")
        )
        return KeyFilter(self.change.stage("unknown_asins", find_unmatched))
