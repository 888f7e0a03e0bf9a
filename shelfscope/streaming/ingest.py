"""Streaming ingestion of dumps and reviews into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfscope.jobs.load import LoadOptions, write_load
from shelfscope.jobs.staging import SOURCE_SEQ_DDL, write_appended_reviews
from shelfscope.plans.joins import join_selection
from shelfscope.schema import REVIEW_FIELDS
from shelfscope.sources.dump_files import block_file_lines, stream_dump_files
from shelfscope.sources.store import Transaction, Store
from shelfscope.streaming.sink import write_to_store

DISTINCT_REVIEWS = "distinct_reviews"
PROCESSED_DUMPS = "taken_dumps"


def load_arriving_dumps(
    store: Store, input_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Load each dump that is moved into ``input_dir``, rejecting invalid ones.

    Orphaned tags, links and reviews are held until a later dump supplies their product, so the
    result matches a single load of all files regardless of batching. A dump must arrive complete:
    if another part of a processed dump appears, the stream fails and commits nothing further.
    """

    def load_batch(txn: Transaction, lines: DataFrame) -> None:
        parsed = write_load(
            txn, block_file_lines(lines, input_dir), LoadOptions(retry_orphans=True)
        )
        batch_dumps = txn.append(PROCESSED_DUMPS, parsed.select("file_name").distinct())
        if txn.has_table(PROCESSED_DUMPS):
            if duplicates := batch_dumps.intersect(txn.before[PROCESSED_DUMPS]).take(5):
                raise ValueError(
                    f"more lines have arrived of dumps that were taken: {duplicates}"
                )

    return write_to_store(
        stream_dump_files(store.spark, input_dir),
        store,
        "dumps",
        load_batch,
        trigger_interval,
    )


def append_arriving_reviews(
    store: Store, staged_reviews: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid reviews and their authors to the store, and quarantine invalid reviews."""

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        write_appended_reviews(txn, txn.stage("arrivals", batch_df))

    return write_to_store(
        staged_reviews, store, "reviews", append_batch, trigger_interval
    )


def review_outcomes(store: Store) -> DataFrame:
    """Return each ingested staged review with its outcome: ``accepted`` or a rejection reason."""
    stored = store.read_with("reviews", SOURCE_SEQ_DDL).filter("source_seq IS NOT NULL")
    accepted = stored.selectExpr(
        "source_seq AS seq", "'accepted' AS outcome", *REVIEW_FIELDS
    )
    quarantined = store.tables()["quarantined_reviews"]
    return accepted.union(quarantined.select("seq", "problem", *REVIEW_FIELDS))


def append_distinct_reviews(
    result_store: Store,
    staged_reviews: DataFrame,
    reviews: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate complete reviews and append those not in ``reviews`` to ``distinct_reviews``.

    Duplicates can arrive arbitrarily late, so there is no watermark: state keeps every review seen.
    """

    def append_new_reviews(txn: Transaction, batch_df: DataFrame) -> None:
        incoming = txn.stage("arrivals", batch_df)
        # The batch is small relative to the stored reviews, so scan them without shuffling them.
        existing = reviews.select(*REVIEW_FIELDS).to(incoming.schema)
        duplicates = join_selection(
            existing, incoming, REVIEW_FIELDS, "left_semi"
        ).distinct()
        txn.append(
            DISTINCT_REVIEWS,
            incoming.join(duplicates, list(REVIEW_FIELDS), "left_anti"),
        )

    deduplicated = staged_reviews.select(*REVIEW_FIELDS).dropna().dropDuplicates()
    return write_to_store(
        deduplicated,
        result_store,
        DISTINCT_REVIEWS,
        append_new_reviews,
        trigger_interval,
    )
