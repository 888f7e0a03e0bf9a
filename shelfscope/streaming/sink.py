"""Exactly-once streaming sink for a store.

Each micro-batch is one transaction, which also records the batch ID. When Spark replays a batch
after a failure, the transaction is either resumed or skipped as already committed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shelfscope.plans.ranking import latest_per_key
from shelfscope.sources.store import Transaction, Store

log = logging.getLogger(__name__)

MAX_UPDATE_FOLDERS = 32

# State grows with the data, so keep it on disk in RocksDB instead of on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No-data batches change no results here; the next batch with data evicts expired state.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def write_to_store(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the stream ``name``, passing each batch's new or updated rows to ``write_batch``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query keeps running. Otherwise it
    processes the available data and stops; restarting with the same name resumes from its checkpoint.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_applied(name, batch_id):
            _drain(batch_df)
            return
        txn = store.change(name, batch_id)
        if txn.is_resumed:
            _drain(batch_df)
        write_batch(txn, batch_df)
        txn.commit()

    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", store.stream_checkpoint(name))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    with _apply_default_settings(store.spark, _STATE_DEFAULTS):
        return writer.start()


def monitor_stream(query: StreamingQuery) -> int:
    """Wait for a query to terminate, warning for each batch in which the watermark drops late rows.

    Returns the total dropped. Spark counts rows after partial aggregation, per group and window.
    """
    dropped_by_batch: dict[int, int] = {}
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(10)
        for progress in query.recentProgress:
            late_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if late_count and progress.batchId not in dropped_by_batch:
                log.warning(
                    "batch %d dropped %d rows that came too late",
                    progress.batchId,
                    late_count,
                )
                dropped_by_batch[progress.batchId] = late_count
    return sum(dropped_by_batch.values())


def upsert_rows(
    txn: Transaction, table: str, keys: Sequence[str], updates: DataFrame
) -> DataFrame:
    """Upsert into an auxiliary table read by :func:`get_latest_rows`; return the written updates.

    Updates are appended, so a batch's cost is proportional to the rows it changes. Once the table
    has ``MAX_UPDATE_FOLDERS`` folders, it is compacted to remove superseded rows.
    """
    versioned = updates.withColumn("batch", lit(txn.batch).cast("bigint"))
    if txn.folder_count(table) < MAX_UPDATE_FOLDERS:
        return txn.append(table, versioned)
    versioned = txn.stage("updates", versioned)
    txn.replace(
        table, latest_per_key(txn.with_stored(table, versioned), keys, ["batch"])
    )
    return versioned


def get_latest_rows(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key in a table written by :func:`upsert_rows`."""
    return latest_per_key(updates, keys, ["batch"]).drop("batch")


def _drain(batch_df: DataFrame) -> None:
    """Run an already written batch into a no-op sink; Spark saves state only if the batch runs."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings unset in the session, so a starting query inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
