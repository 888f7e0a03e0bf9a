"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch is converted to signed entries: +1 for each new count and -1 for each count it replaces
or deletes. The entries are appended to a journal and their sums are added to the previous totals,
so texts are never recounted and totals never recomputed. A batch is committed atomically by a small
versioned commit file that records its tables and id. Commits are therefore idempotent: replaying a
batch, even after a crash, is a no-op.

The next commit moves that id to its own receipt file, so no commit has to read or write the ids of
all previous batches, or list their files.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfscope.plans.joins import KeyFilter
from shelfscope.plans.scratch import materialize, scratch_scope, write_table
from shelfscope.sources.files import Folder, unique_name
from shelfscope.sources.tables import empty_table

GROUP_COLUMNS = ["source", "lang", "tokenizer"]

_KEY = ["doc_id", "tokenizer"]
_COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, tokens bigint"
)
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)


class TokenLedger:
    """A single-writer ledger stored in a shared folder, which is created on the first commit."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def totals(self) -> DataFrame:
        """Return the ``documents`` and ``tokens`` totals for each non-empty group."""
        return self._read(self._state()["totals"], _TOTALS_SCHEMA)

    def counts(self) -> DataFrame:
        """Return the current token count for each document and tokenizer."""
        counts_df = _net_entries(self._journal(self._state()))
        return counts_df.withColumn("sign", expr("explode(sequence(1, sign))")).drop(
            "sign"
        )

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        First, all counts for each ``doc_id`` in ``deleted`` are removed. Then the rows of
        ``counts``, as returned by :func:`~shelfscope.llm.tokenizing.count_tokens`, are upserted.
        Rows are deduplicated by document and tokenizer, keeping the largest count. Null is a valid
        source, language or tokenizer, and null token counts are treated as 0. Each row with a null
        id is a separate document that can never be updated or deleted. Extra columns and unknown
        ids in ``deleted`` are ignored. An empty batch leaves the totals unchanged.
        """
        state = self._state()
        if batch_id in state["batches"] or self._folder.exists(_receipt_file(batch_id)):
            return False
        empty_df = empty_table(self._spark, _COUNTS_SCHEMA)
        with scratch_scope(self._spark):
            entries_df = _entries(
                self._journal(state),
                empty_df if counts is None else counts.to(empty_df.schema),
                empty_df if deleted is None else deleted,
            )
            journal_table = unique_name("journal")
            totals_table = unique_name("totals")
            entries_df = entries_df.sortWithinPartitions("doc_id")
            deltas_df = write_table(
                entries_df, self._folder.path(journal_table)
            ).selectExpr(*GROUP_COLUMNS, "sign AS documents", "sign * tokens AS tokens")
        totals_df = (
            self._read(state["totals"], _TOTALS_SCHEMA)
            .unionByName(deltas_df)
            .groupBy(*GROUP_COLUMNS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        )
        write_table(totals_df.filter("documents > 0"), self._folder.path(totals_table))
        for previous_batch_id in state["batches"]:
            if not self._folder.exists(_receipt_file(previous_batch_id)):
                self._folder.publish_json(
                    _receipt_file(previous_batch_id), previous_batch_id
                )
        journal_tables = [*state["journal"], journal_table]
        self._publish(
            state, batches=[batch_id], journal=journal_tables, totals=[totals_table]
        )
        return True

    def compact(self) -> None:
        """Compact the journal into one table of current counts. Old tables remain on disk."""
        state = self._state()
        journal_table = unique_name("journal")
        write_table(
            _net_entries(self._journal(state)).orderBy("doc_id"),
            self._folder.path(journal_table),
        )
        self._publish(state, journal=[journal_table])

    def _state(self) -> dict:
        if version := self._folder.last_numbered(_commit_file):
            return self._folder.read_json(_commit_file(version))
        return {"version": 0, "batches": [], "journal": [], "totals": []}

    def _publish(self, state: dict, **updates: list[str]) -> None:
        state = state | updates | {"version": state["version"] + 1}
        self._folder.publish_json(_commit_file(state["version"]), state)

    def _journal(self, state: dict) -> DataFrame:
        return self._read(state["journal"], f"{_COUNTS_SCHEMA}, sign bigint")

    def _read(self, tables: list[str], schema: str) -> DataFrame:
        if not tables:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*map(self._folder.path, tables))


def _commit_file(version: int) -> str:
    return f"log/{version:012d}.json"


def _receipt_file(batch_id: str) -> str:
    return f"receipts/{sha256(batch_id.encode()).hexdigest()}.json"


def _entries(journal_df: DataFrame, counts: DataFrame, deleted: DataFrame) -> DataFrame:
    """Compute the signed journal entries for a batch. Unchanged counts cancel out."""
    count_expr = "struct(coalesce(tokens, 0) AS tokens, source, lang)"
    upserts_df = materialize(
        counts.groupBy(*_KEY, expr(f"IF(doc_id IS NULL, {count_expr}, NULL)"))
        .agg(
            expr(f"max({count_expr}) AS chosen"),
            expr("IF(doc_id IS NULL, count(*), 1) AS sign"),
        )
        .select(*_KEY, "chosen.*", "sign"),
        "counts",
    )
    deleted_ids_df = materialize(deleted.select("doc_id").distinct(), "deleted")
    affected_ids_df = materialize(
        upserts_df.select("doc_id").union(deleted_ids_df).distinct(), "touched"
    )
    journal_df = materialize(
        _entries_for_documents(journal_df, affected_ids_df), "earlier"
    )
    stale_df = journal_df.join(deleted_ids_df, "doc_id", "left_semi").unionByName(
        journal_df.join(deleted_ids_df, "doc_id", "left_anti")
        .alias("old")
        .join(
            upserts_df.alias("new"),
            expr("old.doc_id = new.doc_id AND old.tokenizer <=> new.tokenizer"),
            "left_semi",
        )
    )
    return _net_entries(
        upserts_df.unionByName(stale_df.withColumn("sign", -col("sign")))
    )


def _entries_for_documents(journal_df: DataFrame, doc_ids_df: DataFrame) -> DataFrame:
    """Return the journal entries for the given document ids.

    Journal files are sorted by id, so filtering on a few ids or a new id range skips most data.
    """
    min_id, max_id = doc_ids_df.agg(F.min("doc_id"), F.max("doc_id")).first()
    in_range_df = journal_df.filter(col("doc_id").between(min_id, max_id))
    return KeyFilter(doc_ids_df).having(in_range_df, "doc_id", salt=False)


def _net_entries(entries_df: DataFrame) -> DataFrame:
    net_df = entries_df.groupBy("doc_id", *GROUP_COLUMNS, "tokens").agg(
        F.sum("sign").alias("sign")
    )
    return net_df.filter("sign <> 0")
