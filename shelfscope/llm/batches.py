"""Executor-side helpers for Arrow record batch streams and their underlying flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20


def slices_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of whole texts, each about ``slice_bytes`` or one longer text.

    Intermediate arrays use many times the memory of their text, so tasks process batches in slices.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    slice_starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // slice_bytes)
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(texts)])]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split batches so that each holds a bounded amount of text."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_bytes(batch[column])
    )


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[int, Batches]]:
    """Group by a sorted integer column, yielding each key with a lazy stream of its rows."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise([*find_run_starts(keys), len(keys)]):
                yield int(keys[start]), batch[start:end]

    for value, group in groupby(split_by_key(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - counts_to_offsets(counts)[:-1], counts
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def build_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array in which row ``i`` holds the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def flatten(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's parent row index and the elements."""
    counts = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), counts), column.flatten()


def column_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column that has no nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return each row's offset into a list column's flattened elements, plus the end offset."""
    return counts_to_offsets(column_to_numpy(pc.list_value_length(column).fill_null(0)))


def texts_to_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their ``n + 1`` byte offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def buffer_to_texts(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
