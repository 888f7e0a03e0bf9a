"""Hash-partitioned n-gram tables with batched updates and lookups from blocks of text.

Shuffling one row per token would cost many times the corpus size. Instead, a block of about a
million tokens sends each shard one message with its distinct n-grams and their increments, and the
shard responds with the totals in the same order (following Brants et al., 2007). Each n-gram is
shuffled once per block regardless of its frequency. Messages use varints, with delta-encoded keys.

Block and shard counts both grow with the corpus, so above ``2 ** FAN_OUT_BITS`` shards a block
writes to only that many shard groups. Each relay serves one group and a subset of the blocks: it
aggregates their messages, queries the shards as a block would, and forwards the responses. This
keeps messages large.

A key is a hash with 48 bits in addition to its shard prefix, so about one lookup in a billion
collides with another n-gram's entry.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfscope.llm.batches import (
    Batches,
    column_to_numpy,
    counts_to_offsets,
    find_run_starts,
    runs,
)
from shelfscope.plans.scratch import materialize
from shelfscope.session import get_shuffle_partitions

SHARD_KEYS = 2**19
FAN_OUT_BITS = 13
SHARDS_PER_TASK = 32
# Varint data has few repeated sequences, so only a codec with entropy coding compresses it.
COMPRESSION = "zstd"
MESSAGE_DDL = "n int, shard long, block long, size long, keys binary, values binary"
"""A block/shard message of ``size`` n-grams of order ``n``; a null block marks a stored shard."""

_MESSAGE_SCHEMA = pa.schema(
    {
        "n": pa.int32(),
        "shard": pa.int64(),
        "block": pa.int64(),
        "size": pa.int64(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)


def choose_shard_bits(tokens: int, num_partitions: int) -> int:
    """Choose the shard prefix width so that shards fit in a task and use the whole cluster."""
    return max(tokens // SHARD_KEYS, num_partitions).bit_length()


def choose_task_count(rows: DataFrame, shard_bits: int) -> int:
    """Choose a task count that limits each to about ``SHARDS_PER_TASK`` shards' worth of tokens."""
    return max(
        get_shuffle_partitions(rows.sparkSession), 2**shard_bits // SHARDS_PER_TASK
    )


def hashes_to_keys(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    return hashes >> np.uint64(max(16 - shard_bits, 0))


def requests(
    block: int,
    n: int,
    keys: np.ndarray,
    values: np.ndarray,
    shard_bits: int,
    direct: bool = False,
) -> pa.RecordBatch:
    """Build a block's requests from its sorted, distinct ``keys`` and the ``values`` to add.

    Above the fan-out limit, requests go to shard groups unless ``direct`` is set, as relays do.
    """
    grouped_bits = 0 if direct else max(shard_bits - FAN_OUT_BITS, 0)
    shards = (keys >> np.uint64(min(48, 64 - shard_bits) + grouped_bits)).view(np.int64)
    run_starts = find_run_starts(shards)
    sizes = np.diff(np.append(run_starts, len(keys)))
    return _messages(
        n, shards[run_starts], np.full(len(run_starts), block), sizes, keys, values
    )


def exchange(
    messages: DataFrame,
    shard_bits: int,
    finish: Callable[[np.ndarray], np.ndarray] = np.ravel,
    stored: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Sum the messages by key and return the responses and the table, partitioned by ``n``.

    ``finish`` reduces each key's row of totals to one value, which is sent in the response and, if
    nonzero, stored in the table. To look up keys in a ``stored`` table, send zero-valued requests.
    """
    tasks = choose_task_count(messages, shard_bits)
    if shard_bits <= FAN_OUT_BITS:
        return _aggregate_by_shard(messages, tasks, finish, stored)

    def map_by_relay(rows: DataFrame, func: Callable[[Batches], Batches]) -> DataFrame:
        addressed = rows.withColumn("address", expr("shiftleft(relay, 8) + n"))
        partitioned = addressed.repartition(tasks, "address")
        return partitioned.sortWithinPartitions("address", "shard").mapInArrow(
            func, MESSAGE_DDL
        )

    relays_per_group = 2 ** (shard_bits - FAN_OUT_BITS)
    relay = expr(
        f"shard * {relays_per_group} + pmod(xxhash64(block), {relays_per_group})"
    )
    relay_requests = materialize(
        messages.withColumn("relay", relay), "requests", compression=COMPRESSION
    )
    forwarded = map_by_relay(relay_requests, partial(_forward, shard_bits=shard_bits))
    shard_responses, table = _aggregate_by_shard(forwarded, tasks, finish, stored)
    responses = map_by_relay(
        relay_requests.unionByName(shard_responses.withColumn("relay", col("block"))),
        _relay_responses,
    )
    return materialize(responses, "answers", compression=COMPRESSION), table


def _aggregate_by_shard(
    messages: DataFrame,
    tasks: int,
    finish: Callable[[np.ndarray], np.ndarray],
    stored: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    store = stored is None
    aggregated = (
        (messages if store else messages.unionByName(stored))
        .withColumn("address", expr("shiftleft(shard, 8) + n"))
        .repartition(tasks, "address")
        .sortWithinPartitions("address")
        .mapInArrow(partial(_answer_requests, finish=finish, store=store), MESSAGE_DDL)
        .withColumn("kind", expr("IF(block IS NULL, 'table', 'answers')"))
    )
    materialized = materialize(
        aggregated, "ngrams", partition_by=["kind", "n"], compression=COMPRESSION
    )
    responses, table = (
        materialized.filter(col("kind") == kind).select(*_MESSAGE_SCHEMA.names)
        for kind in ("answers", "table")
    )
    return responses, table


def encode(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Encode unsigned integers as LEB128 varints, with ``sizes[i]`` of them in element ``i``."""
    values = values.astype(np.uint64)
    max_bytes = max(-(-int(values.max(initial=0)).bit_length() // 7), 1)
    encoded = np.empty((len(values), max_bytes), np.uint8)
    used_mask = np.ones((len(values), max_bytes), bool)
    lengths = np.ones(len(values), np.uint8)
    for byte_idx in range(max_bytes):
        low_bits = values.astype(np.uint8) & 127
        values >>= np.uint64(7)
        has_more = values > 0
        encoded[:, byte_idx] = low_bits | has_more.view(np.uint8) << 7
        if byte_idx + 1 < max_bytes:
            used_mask[:, byte_idx + 1] = has_more
            lengths += has_more
    offsets = counts_to_offsets(lengths)[counts_to_offsets(sizes)].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded[used_mask])]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def decode(encoded: pa.Array) -> np.ndarray:
    """Decode a binary array of LEB128 varints into one flat integer array."""
    if not len(encoded):
        return np.zeros(0, np.uint64)
    encoded = encoded.cast(pa.large_binary())
    offsets = np.frombuffer(encoded.buffers()[1], np.int64)[encoded.offset :]
    data = np.frombuffer(encoded.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[len(encoded)]
    ]
    ends = np.flatnonzero(data < 128)
    lengths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.uint64)
    pending = np.flatnonzero(lengths > 1)
    for offset_from_end in range(1, lengths.max(initial=0)):
        values[pending] = (
            values[pending] << np.uint64(7)
            | data[ends[pending] - offset_from_end] & 127
        )
        pending = pending[lengths[pending] > offset_from_end + 1]
    return values


def _messages(
    n: int,
    shards: np.ndarray | pa.Array,
    blocks: np.ndarray | pa.Array,
    sizes: np.ndarray,
    keys: np.ndarray | None,
    values: np.ndarray,
) -> pa.RecordBatch:
    encoded_keys = pa.nulls(len(sizes), pa.binary())
    if keys is not None:
        deltas = np.diff(keys, prepend=np.uint64(0))
        starts = counts_to_offsets(sizes)[:-1]
        deltas[starts] = keys[starts]
        encoded_keys = encode(deltas, sizes)
    encoded_values = encode(values.ravel(), sizes * int(np.prod(values.shape[1:])))
    columns = [
        np.full(len(sizes), n, np.int32),
        shards,
        blocks,
        sizes,
        encoded_keys,
        encoded_values,
    ]
    return pa.record_batch(columns, _MESSAGE_SCHEMA)


class _RequestGroup:
    """Messages addressed to the same shard or relay, with their sorted, distinct ``keys``."""

    def __init__(self, messages: pa.RecordBatch):
        self._messages = messages
        self.n = messages["n"][0].as_py()
        self._sizes = sizes = column_to_numpy(messages["size"])
        keys = np.cumsum(decode(messages["keys"]))
        keys[sizes[0] :] -= np.repeat(keys[np.cumsum(sizes)[:-1] - 1], sizes[1:])
        self._order = np.argsort(keys, kind="stable")
        self._heads = find_run_starts(keys[self._order])
        self.keys = keys[self._order[self._heads]]

    def totals(self) -> np.ndarray:
        values = decode(self._messages["values"]).reshape(len(self._order), -1)
        return np.add.reduceat(values[self._order], self._heads)

    def replies(self, values: np.ndarray) -> pa.RecordBatch:
        """Build a response to each block's request, containing the values for its keys."""
        response_values = np.empty(len(self._order), np.uint64)
        response_values[self._order] = np.repeat(
            values, np.diff(self._heads, append=len(response_values))
        )
        shards = self._messages["shard"]
        blocks = self._messages["block"]
        responses = _messages(
            self.n, shards, blocks, self._sizes, None, response_values
        )
        return responses.filter(blocks.is_valid())


def _answer_requests(
    batches: Batches, finish: Callable[[np.ndarray], np.ndarray], store: bool
) -> Batches:
    for _, chunks in runs(batches, "address"):
        messages = pa.concat_batches(list(chunks))
        group = _RequestGroup(messages)
        values = finish(group.totals())
        yield group.replies(values)

        nonzero_idx = np.flatnonzero(values)
        if store and len(nonzero_idx):
            size = np.array([len(nonzero_idx)])
            null_block = pa.nulls(1, pa.int64())
            shard = messages["shard"][:1]
            yield _messages(
                group.n,
                shard,
                null_block,
                size,
                group.keys[nonzero_idx],
                values[nonzero_idx],
            )


def _forward(batches: Batches, shard_bits: int) -> Batches:
    for address, chunks in runs(batches, "address"):
        group = _RequestGroup(pa.concat_batches(list(chunks)))
        yield requests(
            address >> 8, group.n, group.keys, group.totals(), shard_bits, direct=True
        )


def _relay_responses(batches: Batches) -> Batches:
    """Forward shard responses to the requesting blocks.

    Only requests have keys. Responses are sorted by shard, so they align with the relay's keys.
    """
    for _, chunks in runs(batches, "address"):
        messages = pa.concat_batches(list(chunks))
        response_values = decode(messages["values"].filter(messages["keys"].is_null()))
        yield _RequestGroup(messages.filter(messages["keys"].is_valid())).replies(
            response_values
        )
