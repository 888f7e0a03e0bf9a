"""First-wins deduplication across multiple unique keys.

A row is accepted unless it shares a key with an earlier *accepted* row. Rejected rows do not block
later ones, so given ``(1, A), (1, B), (2, B)``, the first and third are accepted. Deduplicating by
one key at a time gets this wrong, and these conflict chains can be arbitrarily long.

There are three phases, each handling the rows that the previous one left unresolved:

1. Iterative aggregation. Among rows with identical keys, only the earliest is a candidate. It is
   accepted if it is the earliest for every key, and rows that conflict with it are rejected.
   Rounds continue while each halves the pending rows, and resolve hot keys without shuffling
   their rows to a single partition.
2. Connected components. Rows that share no key, directly or transitively, are independent. The
   pending rows are therefore split into components, and the small ones are folded in parallel by
   a SQL expression. No Python worker starts up to this point, regardless of input size.
3. Range scans. Large components are split into bounded ranges in arrival order and scanned in
   parallel. A row stays unresolved only if it depends on an earlier range, so a chain needs one
   pass per ``range_rows`` rows rather than one per conflict.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, sort_array, struct

from shelfscope.graph.components import connected_components
from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import coalesce_if_small, is_small, lookup
from shelfscope.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from shelfscope.session import get_shuffle_partitions

RANGE_ROWS = 1_000_000
# Maximum rows per fold. Each row is compared with all earlier accepted rows, which is quadratic.
FOLD_ROWS = 1000


def deduplicate_first_wins(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Deduplicate as if inserting rows in ``order`` with a unique constraint on each of ``keys``.

    ``order`` must uniquely identify a row, and keys must be non-null.
    """
    sequenced = rows.withColumn("_arrival", struct(*order))
    if not is_small(sequenced):
        return _winning_rows(sequenced, keys, range_rows).drop("_arrival")
    evaluated = _resolve_round_in_one_task(sequenced, keys)
    decisions, pending_count = materialize_with_count(
        evaluated, "claims", "_won IS NULL"
    )
    accepted, pending = (
        decisions.filter(condition).drop("_won")
        for condition in ("_won", "_won IS NULL")
    )
    if pending_count > min(FOLD_ROWS, range_rows):
        accepted = accepted.unionByName(_winning_rows(pending, keys, range_rows))
    elif pending_count:
        accepted = accepted.unionByName(_fold(pending.coalesce(1), keys))
    return accepted.drop("_arrival")


def _resolve_round_in_one_task(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_won`` (null if unresolved) to a small batch, using window functions to avoid joins."""
    first_conditions = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY _arrival) = 1" for key in keys
    )
    is_accepted = " AND ".join(first_conditions)
    is_duplicate = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _arrival) > 1"
    )
    has_conflict = " OR ".join(
        [is_duplicate, *(f"any(_won) OVER (PARTITION BY {key})" for key in keys)]
    )
    flagged = rows.coalesce(1).withColumn("_won", expr(is_accepted))
    return flagged.withColumn("_won", expr(f"IF(_won OR {has_conflict}, _won, NULL)"))


def _winning_rows(rows: DataFrame, keys: Sequence[str], range_rows: int) -> DataFrame:
    """Resolve conflicts using only the keys and ``_arrival``, then semi-join to get full rows."""
    candidates = (
        coalesce_if_small(rows).groupBy(*keys).agg(F.min("_arrival").alias("_arrival"))
    )
    accepted = union_all(
        df.select("_arrival") for df in _resolve_by_rounds(candidates, keys, range_rows)
    )
    return rows.join(accepted, "_arrival", "left_semi")


def _resolve_by_rounds(
    pending: DataFrame, keys: Sequence[str], range_rows: int
) -> Iterator[DataFrame]:
    """Yield the rows accepted in each aggregation round, followed by those from later phases."""
    max_fold_rows = min(FOLD_ROWS, range_rows)
    prev_pending_count = math.inf
    is_accepted = " AND ".join(f"first_{key}" for key in keys)
    while True:
        evaluated = _with_first_flags(pending, keys).selectExpr(
            "_arrival", *keys, f"{is_accepted} AS won"
        )
        accepted, pending, pending_count = _apply_decisions(evaluated, keys)
        yield accepted
        if pending_count > max_fold_rows:
            pending, pending_count = materialize_with_count(pending, "open_claims")
        if not pending_count:
            return
        if pending_count <= max_fold_rows:
            yield _fold(pending.coalesce(1), keys)
            return
        if pending_count > prev_pending_count / 2:
            yield from _resolve_by_components(pending, keys, range_rows)
            return
        prev_pending_count = pending_count


def _resolve_by_components(
    pending: DataFrame, keys: Sequence[str], range_rows: int
) -> Iterator[DataFrame]:
    num_partitions = get_shuffle_partitions(pending.sparkSession)
    candidates = materialize(_with_component(pending, keys), "components")
    sizes = (
        candidates.groupBy("_component")
        .count()
        .filter(f"count > {min(FOLD_ROWS, range_rows)}")
    )
    large_components, (num_large, pending_count) = materialize_with_metric(
        sizes, "long_components", "array(count(*), sum(count))"
    )
    small_component_rows = (
        lookup(candidates, large_components, "_component", "left_anti")
        if num_large
        else candidates
    )
    # Set the partition count explicitly, or Spark would coalesce these narrow rows into few tasks.
    yield _fold(
        small_component_rows.repartition(num_partitions, "_component"),
        keys,
        "_component",
    )
    if num_large:
        pending = lookup(candidates, large_components, "_component", "left_semi")
        ranges = min(num_large, num_partitions)
        while pending_count:
            evaluated = _walk(
                pending, keys, max(ranges, math.ceil(pending_count / range_rows))
            )
            (accepted, pending, pending_count), ranges = (
                _apply_decisions(evaluated, keys),
                1,
            )
            yield accepted


def _apply_decisions(
    evaluated: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Return accepted rows, non-conflicting pending rows, and an upper bound on pending rows."""
    decisions, unresolved_count = materialize_with_count(
        evaluated, "claims", "won IS NULL"
    )
    accepted = decisions.filter("won")
    pending = decisions.filter("won IS NULL").drop("won")
    for key in keys:
        pending = pending.join(accepted.select(key), key, "left_anti")
    return accepted, pending, unresolved_count


def _with_component(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_component``, treating key values as nodes connected by the rows that contain them.

    Hash collisions only merge components and do not affect correctness.
    """
    source_hash, *target_hashes = (
        f"xxhash64({index}, {key})" for index, key in enumerate(keys)
    )
    edges = candidates.selectExpr(
        f"{source_hash} source", f"explode(array({', '.join(target_hashes)})) target"
    )
    labels = materialize(
        connected_components(edges).toDF("_node", "_component"), "labels"
    )
    return lookup(
        candidates.withColumn("_node", expr(source_hash)), labels, "_node"
    ).drop("_node")


def _with_first_flags(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``first_<key>`` flags (true or null), joining on ``_arrival`` to avoid hot-key skew."""
    flagged = candidates
    for key in keys:
        first_arrivals = candidates.groupBy(key).agg(
            F.min("_arrival").alias("_arrival")
        )
        flags = first_arrivals.selectExpr("_arrival", f"true AS first_{key}")
        flagged = flagged.join(flags, "_arrival", "left")
    return flagged


def _fold(pending: DataFrame, keys: Sequence[str], *groups: str) -> DataFrame:
    """Return each group's accepted rows using SQL ``aggregate``. Group sizes must be bounded."""
    has_conflict = " OR ".join(
        f"array_contains(won.{key}, claim.{key})" for key in keys
    )
    merge_expr = f"(won, claim) -> IF({has_conflict}, won, array_append(won, claim))"
    row_struct = struct("_arrival", *pending.drop("_arrival").columns)
    return (
        pending.groupBy(*groups)
        .agg(sort_array(collect_list(row_struct)).alias("claims"))
        .selectExpr(f"inline(aggregate(claims, slice(claims, 1, 0), {merge_expr}))")
    )


def _walk(pending: DataFrame, keys: Sequence[str], ranges: int) -> DataFrame:
    """Scan each sorted range once and add ``won``, which is null for rows needing another pass."""
    order = "_component", "_arrival"
    if ranges == 1:
        flagged = pending.withColumns({f"first_{key}": lit(True) for key in keys})
        flagged = flagged.coalesce(1) if is_small(flagged) else flagged.repartition(1)
    else:
        flagged = _with_first_flags(pending, keys).repartitionByRange(ranges, *order)
    flagged = flagged.withColumn("won", lit(True)).sortWithinPartitions(*order)
    evaluated = flagged.mapInArrow(
        _make_range_resolver(list(keys)), flagged.schema.toNullable()
    )
    return evaluated.select(*order, *keys, "won")


def _make_range_resolver(keys: list[str]) -> Callable[[Iterator], Iterator]:
    """Build the function that resolves one range, as a closure so executors don't need the package."""
    available, uncertain, taken = range(3)

    def resolve_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_states: dict[tuple, int] = {}

        def resolve_row(row: dict) -> bool | None:
            row_state = max(
                key_states.setdefault(
                    (key, row[key]), available if row[f"first_{key}"] else uncertain
                )
                for key in keys
            )
            if row_state == taken:
                return False
            key_states.update(
                {
                    (key, row[key]): taken if row_state == available else uncertain
                    for key in keys
                }
            )
            return True if row_state == available else None

        for batch in batches:
            candidates = batch.drop_columns(["_arrival", "won"]).to_pylist()
            decisions = pa.array([resolve_row(row) for row in candidates], pa.bool_())
            yield batch.set_column(
                batch.schema.get_field_index("won"), "won", decisions
            )

    return resolve_range
