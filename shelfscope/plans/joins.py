"""Join helpers that broadcast only after a size check and salt hot keys in larger joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_csv,
    when,
    xxhash64,
)

from shelfscope.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.02
# A key is hot once it reaches half an average shuffle partition or this fraction of all rows.
ALWAYS_HOT_SHARE = 0.05
MAX_IN_LIST_KEYS = 1000
COSTLY_TASK_BYTES = 2**18
FULL_TASK_BYTES = 2**25

_sampled: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], list[int]]] = (
    WeakKeyDictionary()
)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file-based for scans, heavily inflated after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows)


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition so aggregations and sorts need no shuffle."""
    return rows.coalesce(1) if is_small(rows) else rows


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so compute-heavy work runs in parallel even on small inputs.

    Inputs too large for the session's shuffle partitions get one task per ``FULL_TASK_BYTES``.
    """
    shuffle_partitions = get_shuffle_partitions(rows.sparkSession)
    if not is_small(rows):
        tasks = _scanned_bytes(rows) // FULL_TASK_BYTES + 1
        return (
            rows.repartition(tasks, *keys)
            if tasks > shuffle_partitions
            else rows.repartition(*keys)
        )
    tasks = estimated_bytes(rows) // COSTLY_TASK_BYTES + 1
    return rows.repartition(min(tasks, shuffle_partitions), *keys)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    salt: bool = True,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    - A small table is left for Spark to broadcast.
    - If only ``rows`` is small, the table is prefiltered by its keys, so a small batch never
      triggers a shuffle of a large table.
    - Otherwise hot keys are salted, and their table rows are replicated for every salt value.
      AQE skew join handling cannot do this when one side is an aggregate, as it often is here.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to
    compute, set ``keys_from`` to a table containing all its keys with a similar distribution.
    Hot-key detection takes an extra pass over that input; use ``salt=False`` to skip it when keys
    are unique or neither side is an aggregate.
    """
    keys = _join_key_names(on)
    key_source = rows if keys_from is None else keys_from
    if is_small(key_source):
        if how != "inner" and not is_small(table):
            table = table.join(key_source.select(*keys).distinct(), keys, "left_semi")
    elif salt and not is_small(table) and _hot_key_hashes(key_source, keys):
        return _salted_join(rows, table, keys, how, heat(key_source, keys) > 0)
    return rows.join(table, keys, how)


def join_selection(
    table: DataFrame, selection: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table to a narrow DataFrame that is usually, but not always, small.

    Spark cannot estimate filter selectivity and would shuffle the whole table. ``selection`` is
    therefore measured first, and broadcast if its size is within the session's threshold.
    """
    if is_small(table) or is_small(selection):
        return table.join(selection, _join_key_names(on), how)
    row_bytes = octet_length(to_csv(struct("*"))) + 8 * (len(selection.columns) + 1)
    if (selection.select(F.sum(row_bytes)).first()[0] or 0) <= _broadcast_threshold(
        selection
    ):
        return table.join(broadcast(selection), _join_key_names(on), how)
    return lookup(table, selection, on, how)


class KeyFilter:
    """Filters rows against a materialized key table that is usually, but not always, small.

    Up to ``MAX_IN_LIST_KEYS`` single-column keys are collected once into an IN predicate, which
    avoids a join and lets scans skip non-matching row groups. Larger key sets fall back to a join.
    """

    def __init__(self, keys: DataFrame):
        self._keys, self._listed = keys.dropna(), None
        if len(keys.columns) == 1 and is_small(keys):
            key_rows = self._keys.coalesce(1).take(MAX_IN_LIST_KEYS + 1)
            self._listed = (
                [key for (key,) in key_rows]
                if len(key_rows) <= MAX_IN_LIST_KEYS
                else None
            )
        self._is_listed = cache(lambda column: col(column).isin(self._listed))

    def having(
        self, rows: DataFrame, on: str | Sequence[str], **lookup_kwargs: Any
    ) -> DataFrame:
        """Return rows where ``on`` matches a key. Passes ``lookup_kwargs`` to :func:`lookup`."""
        if self._listed is None:
            return lookup(
                rows,
                self._keys.toDF(*_join_key_names(on)),
                on,
                "left_semi",
                **lookup_kwargs,
            )
        return rows.filter(self._is_listed(*_join_key_names(on)))

    def narrowed(self, rows: DataFrame, on: str) -> DataFrame:
        """Filter to matching rows if no join is needed; otherwise return ``rows`` unchanged."""
        return rows if self._listed is None else self.having(rows, on)

    def lacking(
        self, rows: DataFrame, on: str | Sequence[str], **lookup_kwargs: Any
    ) -> DataFrame:
        """Return rows that match no key, including those with a null in ``on``."""
        if self._listed is None:
            return lookup(
                rows,
                self._keys.toDF(*_join_key_names(on)),
                on,
                "left_anti",
                **lookup_kwargs,
            )
        return rows.filter(
            ~self._is_listed(*_join_key_names(on)) | isnull(*_join_key_names(on))
        )


def heat(rows: DataFrame, on: str | Sequence[str]) -> Column:
    """Build a column that ranks hot keys from 1 by ascending frequency and is 0 for other keys."""
    keys = _join_key_names(on)
    hot_hashes = (
        ""
        if is_small(rows)
        else ", ".join(f"{key}L" for key in _hot_key_hashes(rows, keys))
    )
    if not hot_hashes:
        return lit(0)
    hash_expr = f"xxhash64({', '.join(keys)})"
    return expr(
        f"IF({hash_expr} IN ({hot_hashes}), array_position(array({hot_hashes}), {hash_expr}), 0)"
    )


def partition_by_key(
    rows: DataFrame, key: str, is_hot: Column, spread_by: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``key``, salting hot keys with a hash of the ``spread_by`` column.

    Adds ``_part``; aggregations and windows whose keys include it need no further shuffle. Set
    ``tasks`` if the row count grows downstream, which Spark cannot predict.
    """
    salt = pmod(
        xxhash64(spread_by), lit(tasks or get_shuffle_partitions(rows.sparkSession))
    )
    salted = rows.withColumn("_part", xxhash64(key, when(is_hot, salt)))
    return salted.repartition(tasks, "_part") if tasks else salted.repartition("_part")


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _scanned_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the plan's leaves. Unlike the plan estimate, joins can't inflate it."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, is_hot: Column
) -> DataFrame:
    """Join with hot keys salted by input partition id, which is stable across task retries."""
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated = table.withColumn("_salt", explode(salt_values))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _hot_key_hashes(rows: DataFrame, keys: list[str]) -> list[int]:
    """Detect hot keys by sampling and return their hashes in ascending order of frequency.

    The threshold limits the result to two keys per shuffle partition or ``1 / ALWAYS_HOT_SHARE``
    keys, whichever is larger. Results are cached per DataFrame and key columns. False positives
    and false negatives affect performance, but never correctness.
    """
    cached_hashes = _sampled.setdefault(rows, {})
    if tuple(keys) not in cached_hashes:
        min_share = min(
            0.5 / get_shuffle_partitions(rows.sparkSession), ALWAYS_HOT_SHARE
        )
        sample = rows.sample(SAMPLE_FRACTION, seed=0).select(
            xxhash64(*keys).alias("hash")
        )
        counts = (
            sample.rollup("hash")
            .count()
            .orderBy(desc("count"))
            .limit(int(1 / min_share) + 1)
        )
        counts_by_hash = dict(counts.collect())
        min_count = min_share * counts_by_hash.pop(None, 0)
        cached_hashes[tuple(keys)] = [
            key for key, count in reversed(counts_by_hash.items()) if count >= min_count
        ]
    return cached_hashes[tuple(keys)]


def _join_key_names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
