"""One label propagation step: nodes send their labels along edges, and the votes are aggregated.

Nodes are partitioned into blocks, whose number grows with the graph. The edges are written once,
bucketed by their source's block, so no step shuffles them. Votes from one block to another are sent
as one compressed *message* instead of one row each. A hub's work is spread across all blocks,
whether it is the source or the target of an edge.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import materialize, materialize_with_count
from shelfscope.sources.layout import materialize_by_key

# Pickle these functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_EDGES = 2**19

GainFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
"""Scores candidate labels from their votes, the receiving node's weight, and their volume."""

# Taking ids modulo a large prime first avoids skew even if all are, say, multiples of ten.
_PRIME = 1_000_003
_MESSAGE_DDL = "block bigint, size bigint, packed binary"
_MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int64(), "size": pa.int64(), "packed": pa.binary()}
)
_EDGE_COLUMNS = ("source", "target", "votes", "target_weight")
_STATE_COLUMNS = ("node", "label", "volume")
_TALLY_COLUMNS = ("node", "label", "votes", "weight", "volume")


class VotingGraph:
    """Materialized integer edges ``(source, target, votes, source_weight, target_weight)``.

    A node's weight is the same on all its edges, and at least its degree.
    *States* are rows ``(node, weight, label, volume)``. Labels are ranks starting at 0 or 1, and
    ``volume`` is an arbitrary integer attribute of the label that is propagated along with it.
    """

    def __init__(self, edges: DataFrame):
        block_edges = BLOCK_EDGES
        self._blocks = edges.count() // block_edges + 1
        self._hub_weight = block_edges // 4

        def pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _coalesce_batches(batches, block_edges):
                yield from _pack_messages(
                    rows["block"].to_numpy(), _columns(rows, _EDGE_COLUMNS)
                ).to_batches()

        block_expr = self._block(
            f"IF(source_weight > {self._hub_weight}, xxhash64(target), source)"
        )
        packed_edges = edges.selectExpr(
            f"{block_expr} AS block", *_EDGE_COLUMNS
        ).mapInArrow(pack_edges, _MESSAGE_DDL)
        self._edges = materialize_by_key(packed_edges, "block", self._blocks, "edges")

    def tallies(self, states: DataFrame) -> DataFrame:
        """Return one state per node and candidate label, with the summed ``votes``."""
        return self._count(states, None).drop("merit")

    def winners(self, states: DataFrame, gain_fn: GainFunction) -> DataFrame:
        """Return each node's highest-gain row of :meth:`tallies`, breaking ties by lowest label."""
        is_hub = f"weight > {self._hub_weight}"
        best, hub_row_count = materialize_with_count(
            self._count(states, gain_fn), "labels", is_hub
        )
        if hub_row_count:
            best_per_hub = top_per_group(
                best.filter(is_hub), ["node"], [desc("merit"), "label"], 1
            )
            best = best.filter(f"NOT {is_hub}").union(
                materialize(best_per_hub.drop("place"), "labels")
            )
        return best.drop("merit")

    def _block(self, node: str) -> str:
        return f"pmod(pmod({node}, {_PRIME}L), {self._blocks})"

    def _count(self, states: DataFrame, gain_fn: GainFunction | None) -> DataFrame:
        """Return all tallies or, given ``gain_fn``, the best one per node and block.

        A hub's labels are counted in several blocks.
        """
        num_blocks = self._blocks
        hub_weight = self._hub_weight

        def send_votes(senders: pa.Table, edges: pa.Table) -> pa.Table:
            if not len(senders) or not len(edges):
                return _MESSAGE_SCHEMA.empty_table()
            nodes, labels, volumes = _columns(senders.sort_by("node"), _STATE_COLUMNS)
            sources, targets, votes, weights = _unpack_messages(
                edges, len(_EDGE_COLUMNS)
            )
            source_idx = np.searchsorted(nodes, sources).clip(max=len(nodes) - 1)
            candidates = np.stack(
                [targets, labels[source_idx], votes, weights, volumes[source_idx]]
            )
            candidates = _sum_votes(
                candidates.compress(nodes[source_idx] == sources, axis=1)
            )
            targets, labels, _, weights, _ = candidates
            return _pack_messages(
                (targets + labels * (weights > hub_weight)) % _PRIME % num_blocks,
                candidates,
            )

        def aggregate_votes(messages: pa.Table) -> pa.Table:
            tallies = _sum_votes(_unpack_messages(messages, len(_TALLY_COLUMNS)))
            gains = (gain_fn(*tallies[2:]) if gain_fn else tallies[2]).astype(
                np.float64
            )
            scored = pa.table([*tallies, gains], names=[*_TALLY_COLUMNS, "merit"])
            return (
                scored.take(_argmax_per_node(tallies[0], gains)) if gain_fn else scored
            )

        all_blocks = f"sequence(0L, {num_blocks - 1}L)"
        node_block = f"array({self._block('node')})"
        block_expr = (
            f"explode(IF(weight > {hub_weight}, {all_blocks}, {node_block})) AS block"
        )
        senders = states.selectExpr(block_expr, *_STATE_COLUMNS).groupBy("block")
        vote_messages = senders.cogroup(self._edges.groupBy("block")).applyInArrow(
            send_votes, _MESSAGE_DDL
        )
        schema = ", ".join(
            [*(f"{name} bigint" for name in _TALLY_COLUMNS), "merit double"]
        )
        return vote_messages.groupBy("block").applyInArrow(aggregate_votes, schema)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= size:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _columns(rows: pa.Table, names: tuple[str, ...]) -> np.ndarray:
    return np.array([rows[name].to_numpy() for name in names], np.int64)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=~values[:1]))


def _sum_votes(candidates: np.ndarray) -> np.ndarray:
    """Sum the votes per ``(node, label)`` and return the tallies sorted by that key."""
    nodes, labels, votes, *_ = candidates
    group_keys = (
        np.unique(nodes, return_inverse=True)[1] * (labels.max(initial=0) + 1) + labels
    )
    order = np.argsort(group_keys)
    starts = _run_starts(group_keys[order])
    tallies = candidates.take(order[starts], axis=1)
    tallies[2] = np.add.reduceat(votes[order], starts)
    return tallies


def _argmax_per_node(nodes: np.ndarray, gains: np.ndarray) -> np.ndarray:
    starts = _run_starts(nodes)
    max_gains = np.maximum.reduceat(gains, starts).repeat(
        np.diff(starts, append=len(nodes))
    )
    max_indices = np.flatnonzero(gains == max_gains)
    return max_indices[_run_starts(nodes[max_indices])]


def _pack_messages(blocks: np.ndarray, columns: np.ndarray) -> pa.Table:
    """Pack the columns into one compressed message per block.

    The first column is delta-encoded and the values are byte-shuffled to improve compression.
    """
    order = np.lexsort((columns[0], blocks))
    messages = []
    for start, end in pairwise([*_run_starts(blocks[order]), len(order)]):
        chunk = columns.take(order[start:end], axis=1)
        chunk[0] = np.diff(chunk[0], prepend=0)
        packed = pa.compress(
            chunk.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
        )
        messages.append(
            {"block": blocks[order[start]], "size": chunk.nbytes, "packed": packed}
        )
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _unpack_messages(messages: pa.Table, width: int) -> np.ndarray:
    chunks = []
    for packed, size in zip(
        messages["packed"].to_pylist(), messages["size"].to_pylist()
    ):
        byte_planes = np.frombuffer(
            pa.decompress(packed, size, "zstd"), np.uint8
        ).reshape(8, -1)
        chunk = np.stack(list(byte_planes), axis=1).view(np.int64).reshape(width, -1)
        chunk[0] = chunk[0].cumsum()
        chunks.append(chunk)
    return np.concatenate(chunks, axis=1)
