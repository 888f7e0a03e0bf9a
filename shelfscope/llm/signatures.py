"""Build bit-sliced Bloom signatures of documents and use them to compute score upper bounds.

A document's signature is a Bloom filter of its terms, each inserted once per term frequency tier
it reaches. Signatures of the same size are stored transposed, as a block of slices: slice ``i``
holds bit ``i`` of every document (Goodwin et al., SIGIR 2017). ANDing a term's few slices gives a
bitmap of the documents in the block that may contain it. There can be false positives but no false
negatives, so the weighted sum of the bitmaps is an upper bound on each document's score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfscope.llm.batches import (
    Batches,
    build_list_array,
    column_to_numpy,
    find_run_starts,
    split_text_batches,
)
from shelfscope.llm.words import ALPHANUMERIC, Words, combine_hashes

# Term frequency thresholds. A term is inserted once for each threshold it reaches.
TIERS = (1, 2, 3, 5, 9, 17)
# Minimum filter bits per entry and bits set per entry, for a false positive rate below 1%.
BITS_PER_ENTRY, PROBES = 10, 6

INDEX_SCHEMA = pa.schema(
    {
        "keys": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "slices": pa.binary(),
        "frequencies": pa.list_(pa.struct({"term": pa.int64(), "df": pa.int64()})),
    }
)
"""Each row holds either a block of documents or partial document frequencies for a set of terms."""

_BLOCK_BITS, _BLOCK_DOCUMENTS = 2**22, 2**11
_PENDING_POSTINGS, _ROW_TERMS = 2**22, 2**15
_STEP_QUERIES = _STEP_TERMS = 256


@dataclass(frozen=True)
class Postings:
    """Row index, term hash and term frequency for each distinct term of each text, in row order."""

    rows: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray
    """Number of terms in each text, including duplicates."""

    @staticmethod
    def of(texts: pa.Array) -> Postings:
        words = Words(texts, ALPHANUMERIC)
        representatives, term_ids = words.kinds()
        packed_pairs = np.sort(words.owners() << 32 | term_ids)
        run_starts = find_run_starts(packed_pairs)
        terms = words.hashes[
            representatives[packed_pairs[run_starts] & 2**32 - 1]
        ].view(np.int64)
        return Postings(
            packed_pairs[run_starts] >> 32,
            terms,
            np.diff(run_starts, append=len(packed_pairs)),
            words.counts,
        )


def index_rows(batches: Batches) -> Batches:
    """Yield ``INDEX_SCHEMA`` rows from ``key`` and ``text`` columns, skipping texts without terms."""
    buffers: dict[int, _SignatureBuffer] = defaultdict(_SignatureBuffer)
    pending_terms: list[np.ndarray] = []
    for batch in split_text_batches(batches):
        postings = Postings.of(batch["text"])
        keys = column_to_numpy(batch["key"])
        for rows, bits in _build_signatures(postings):
            yield from buffers[len(bits)].add(keys[rows], postings.lengths[rows], bits)
        pending_terms.append(postings.terms)
        if sum(map(len, pending_terms)) >= _PENDING_POSTINGS:
            yield from _frequency_rows(pending_terms)
            pending_terms = []
    yield from _frequency_rows(pending_terms)
    for buffer in buffers.values():
        yield from buffer.close()


class QueryBatch:
    """Queries given as ``(query, term, weight)`` rows. ``names`` holds the sorted query ids."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("query")
        self.names, self._owners = np.unique(
            column_to_numpy(rows["query"]), return_inverse=True
        )
        self.firsts = rows.take(find_run_starts(self._owners))
        self._terms = column_to_numpy(rows["term"])
        self._weights = column_to_numpy(rows["weight"])

    def bounds(self, blocks: Batches) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield a query range, a block's keys, and a score upper bound for each query-key pair.

        A block's ``ceilings`` give, for each document and tier, the maximum score of a unit-weight
        term whose frequency reaches no higher tier.
        """
        probes = [_bit_positions(self._terms, tier) for tier in range(len(TIERS))]
        for batch in blocks:
            for keys, max_scores, slices in zip(
                batch["keys"], batch["ceilings"], batch["slices"]
            ):
                keys = column_to_numpy(keys.values)
                score_deltas = np.diff(
                    column_to_numpy(max_scores.values).reshape(len(keys), -1), prepend=0
                ).T
                slices = np.frombuffer(slices.as_buffer(), np.uint8).reshape(
                    -1, -(-len(keys) // 8)
                )
                for offset in range(0, len(self.names), _STEP_QUERIES):
                    query_range = slice(
                        offset, min(offset + _STEP_QUERIES, len(self.names))
                    )
                    yield query_range, keys, self._slice_sums(
                        query_range, probes, slices, score_deltas
                    )

    def _slice_sums(
        self,
        query_range: slice,
        probes: list[np.ndarray],
        slices: np.ndarray,
        score_deltas: np.ndarray,
    ) -> np.ndarray:
        n_docs = score_deltas.shape[1]
        sums = np.zeros((query_range.stop - query_range.start, n_docs), np.int64)
        start, end = self._owners.searchsorted([query_range.start, query_range.stop])
        for offset in range(start, end, _STEP_TERMS):
            term_indices = np.arange(offset, min(offset + _STEP_TERMS, end))
            bitmaps = np.uint8(255)
            for tier_probes, tier_deltas in zip(probes, score_deltas):
                bitmaps = bitmaps & np.bitwise_and.reduce(
                    slices[tier_probes[:, term_indices] % len(slices)]
                )
                has_match = bitmaps.any(axis=1)
                term_indices = term_indices[has_match]
                bitmaps = bitmaps[has_match]
                weighted = (
                    np.unpackbits(bitmaps, axis=1, count=n_docs)
                    * self._weights[term_indices, None]
                )
                query_indices = self._owners[term_indices] - query_range.start
                run_starts = find_run_starts(query_indices)
                sums[query_indices[run_starts]] += (
                    np.add.reduceat(weighted, run_starts) * tier_deltas
                )
        return sums


class _SignatureBuffer:
    """Buffers signatures of the same size and flushes them as a bit-sliced block when full."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, ...]] = []
        self._width = 0

    def add(self, keys: np.ndarray, lengths: np.ndarray, bits: np.ndarray) -> Batches:
        capacity = min(max(_BLOCK_BITS // len(bits), 8), _BLOCK_DOCUMENTS)
        for start, end in pairwise(
            [0, *range(capacity - self._width, len(keys), capacity), len(keys)]
        ):
            self._parts.append(
                (keys[start:end], lengths[start:end], bits[:, start:end])
            )
            self._width += end - start
            if self._width == capacity:
                yield from self.close()

    def close(self) -> Batches:
        if self._parts:
            keys, lengths, bits = map(np.hstack, zip(*self._parts))
            self._parts, self._width = [], 0
            row = {
                "keys": keys,
                "lengths": lengths,
                "slices": np.packbits(bits, axis=1).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], INDEX_SCHEMA)


def _build_signatures(postings: Postings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a bit matrix (one column per text) for each power-of-two filter size."""
    tier_masks = [postings.frequencies >= threshold for threshold in TIERS]
    rows = np.concatenate([postings.rows[mask] for mask in tier_masks])
    probes = np.hstack(
        [
            _bit_positions(postings.terms[mask], tier)
            for tier, mask in enumerate(tier_masks)
        ]
    )
    entry_counts = np.bincount(rows, minlength=len(postings.lengths))
    exponents = np.frexp(entry_counts * BITS_PER_ENTRY)[1]
    for exponent in np.unique(exponents[entry_counts > 0]).tolist():
        group_rows = np.flatnonzero(exponents == exponent)
        in_group = exponents[rows] == exponent
        bits = np.zeros((2**exponent, len(group_rows)), bool)
        bits[
            probes[:, in_group] % len(bits), group_rows.searchsorted(rows[in_group])
        ] = True
        yield group_rows, bits


def _bit_positions(terms: np.ndarray, tier: int) -> np.ndarray:
    """Return a tier's bit positions, one column per term, before reduction modulo the filter size."""
    base_hash, stride = (
        combine_hashes(terms.view(np.uint64), np.uint64(tier))
        .view(np.uint32)
        .reshape(-1, 2)
        .T
    )
    return base_hash + np.arange(PROBES, dtype=np.uint32)[:, None] * (stride | 1)


def _frequency_rows(term_arrays: list[np.ndarray]) -> Batches:
    sorted_terms = np.sort(np.concatenate([np.zeros(0, np.int64), *term_arrays]))
    run_starts = find_run_starts(sorted_terms)
    doc_frequencies = [
        sorted_terms[run_starts],
        np.diff(run_starts, append=len(sorted_terms)),
    ]
    doc_frequencies = pa.StructArray.from_arrays(doc_frequencies, ["term", "df"])
    for offset in range(0, len(doc_frequencies), _ROW_TERMS):
        chunk = doc_frequencies[offset : offset + _ROW_TERMS]
        columns = {field.name: pa.nulls(1, field.type) for field in INDEX_SCHEMA}
        yield pa.record_batch(
            columns | {"frequencies": build_list_array(np.array([len(chunk)]), chunk)}
        )
