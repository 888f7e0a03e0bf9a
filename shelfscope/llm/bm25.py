"""An in-memory BM25 index that finds all matches above a threshold using block-max WAND.

Documents are split into aligned blocks, and the index stores each term's maximum score per block
(Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). A query prunes the blocks whose
upper bound is below the threshold and runs WAND with the block maxima on the rest. Pruning assumes
that a document's most common terms match, so a query never visits a block with which it shares only
those terms. Queries are processed in batches, so every step is a vectorized array operation.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from shelfscope.llm.batches import counts_to_offsets, concat_ranges, find_run_starts

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4
# Common terms that are assumed to match contribute at most this fraction of the threshold.
_GIVEN_SHARE = 0.4
# Block maxima are quantized to this many bits for pruning, rounding up.
_SCORE_BITS = 16
_FULL_SCORE = 2**_SCORE_BITS - 1
# Batch sizes: the approximate number of maxima to sum, and the (query, block) pairs per WAND run.
_STEP_CELLS, _STEP_LANES = 2**16, 2**12
# Tolerance for rounding error in the sums of block maxima.
_SLACK = 1e-4
# Round scores so they are independent of summation order, which varies with the block layout.
_DIGITS = 9


class CollectionStats(NamedTuple):
    """Collection-wide document and word counts, for an index that holds only one shard."""

    entries: int
    words: int
    holders: np.ndarray
    """Collection-wide document frequency of each term in the index, in ascending term order."""


class InvertedIndex:
    """An inverted index built from word occurrences: ``hashes[i]`` occurs in ``doc_ids[i]``.

    BM25 scores are normalized by the document's score against itself, so one ``threshold`` suits
    both long and short documents. Indexes that share ``collection_stats`` score like a single index.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        hashes: np.ndarray,
        threshold: float,
        collection_stats: CollectionStats | None = None,
    ):
        vocabulary, term_ids = np.unique(hashes, return_inverse=True)
        doc_lengths = np.bincount(doc_ids)
        self._blocks = len(doc_lengths) // BLOCK_ENTRIES + 1
        stride = self._blocks * BLOCK_ENTRIES
        postings, tf = np.unique(term_ids * stride + doc_ids, return_counts=True)
        posting_terms, posting_docs = np.divmod(postings, stride)

        num_docs, num_words, doc_freqs = collection_stats or (
            len(doc_lengths),
            len(hashes),
            np.bincount(posting_terms),
        )
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * doc_lengths * num_docs / num_words)
        scores = idf[posting_terms] * tf * (K1 + 1) / (tf + length_norm[posting_docs])
        scores /= np.bincount(posting_docs, scores)[posting_docs]

        self._threshold = threshold
        self._terms = pd.Index(vocabulary)
        self._postings = np.append(postings, np.iinfo(np.int64).max)
        self._scores = scores
        cells, self._maxima = _block_max_scores(postings, scores)
        self._cells = pd.Index(cells)

        is_common = _common_term_mask(
            posting_docs, doc_freqs[posting_terms], scores, _GIVEN_SHARE * threshold
        )
        common_bounds = (
            np.bincount(posting_docs, scores * is_common, stride)
            .reshape(self._blocks, -1)
            .max(axis=1)
        )
        self._missing = (threshold - _SLACK - common_bounds) * _FULL_SCORE
        cells, maxima = _block_max_scores(postings[~is_common], scores[~is_common])
        quantized = np.minimum(np.ceil(maxima * _FULL_SCORE), _FULL_SCORE).astype(
            np.int64
        )
        self._rare_cells = cells % self._blocks << _SCORE_BITS | quantized
        self._first_rare = np.searchsorted(
            cells, np.arange(len(vocabulary) + 1) * self._blocks
        )

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is not in the index."""
        return self._terms.get_indexer(hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return every ``(query_id, doc_id, score)`` at or above the threshold.

        Queries are given as parallel arrays: ``term_ids[i]`` occurs in ``query_ids[i]``.
        """
        if not len(term_ids):
            return []
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[find_run_starts(pairs)]
        query_ids, term_ids = pairs >> 32, pairs & 2**32 - 1
        query_starts = find_run_starts(query_ids)
        cell_offsets = counts_to_offsets(
            self._first_rare[term_ids + 1] - self._first_rare[term_ids]
        )[query_starts]
        batch_ranges = pairwise(
            [*query_starts[find_run_starts(cell_offsets // _STEP_CELLS)], len(term_ids)]
        )
        candidates = np.concatenate(
            [self._live_blocks(query_ids[a:b], term_ids[a:b]) for a, b in batch_ranges]
        )

        hits = []
        for batch_start in range(0, len(candidates), _STEP_LANES):
            lane_queries, blocks = np.divmod(
                candidates[batch_start : batch_start + _STEP_LANES], self._blocks
            )
            starts = query_ids.searchsorted(lane_queries)
            ends = query_ids.searchsorted(lane_queries, "right")
            lanes = np.repeat(np.arange(len(lane_queries)), ends - starts)
            query_terms = term_ids[concat_ranges(starts, ends - starts)]
            results = self._wand(
                lanes, query_terms, blocks[lanes], self._threshold - _SLACK
            )
            lane, offset, score = (
                column[results[2] >= self._threshold] for column in results
            )
            doc_ids = blocks[lane] * BLOCK_ENTRIES + offset
            hits += zip(lane_queries[lane].tolist(), doc_ids.tolist(), score.tolist())
        return hits

    def _live_blocks(self, query_ids: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return the candidate blocks, encoded as ``query * blocks + block``.

        A block qualifies if its rare-term maxima plus its common-term bound reach the threshold.
        """
        cell_counts = self._first_rare[term_ids + 1] - self._first_rare[term_ids]
        packed_cells = self._rare_cells[
            concat_ranges(self._first_rare[term_ids], cell_counts)
        ]
        packed_cells += np.repeat(query_ids * self._blocks << _SCORE_BITS, cell_counts)
        packed_cells.sort()
        keys = packed_cells >> _SCORE_BITS
        key_starts = find_run_starts(keys)
        keys = keys[key_starts]
        bounds = np.add.reduceat(packed_cells & _FULL_SCORE, key_starts)
        return keys[bounds >= self._missing[keys % self._blocks]]

    def _wand(
        self,
        lanes: np.ndarray,
        term_ids: np.ndarray,
        blocks: np.ndarray,
        min_score: float,
    ) -> list[np.ndarray]:
        """Return ``(lane, offset in block, score)`` per pivot; a lane is a (query, block) pair.

        A lane's pivot is the first document at which the cursors' cumulative block maxima reach
        the threshold. No earlier document can qualify, so the cursors skip to the pivot.
        """
        cells = term_ids * self._blocks + blocks
        cell_indices = self._cells.get_indexer(cells)
        matched = np.flatnonzero(cell_indices >= 0)
        lanes, maxima, bases = (
            lanes[matched],
            self._maxima[cell_indices[matched]],
            cells[matched] * BLOCK_ENTRIES,
        )
        cursors = np.searchsorted(self._postings, bases)
        results = [(lanes[:0], lanes[:0], np.zeros(0))]
        while True:
            offsets = self._postings[cursors] - bases
            order = np.flatnonzero(offsets < BLOCK_ENTRIES)
            if not len(order):
                return [np.concatenate(column) for column in zip(*results)]
            order = order[
                np.argsort((lanes * BLOCK_ENTRIES + offsets)[order], kind="stable")
            ]
            lanes, maxima, bases, cursors, offsets = (
                column[order] for column in (lanes, maxima, bases, cursors, offsets)
            )
            lane_starts = find_run_starts(lanes)
            counts = np.diff(np.append(lane_starts, len(lanes)))
            bounds = np.cumsum(maxima)
            bounds -= np.repeat(bounds[lane_starts] - maxima[lane_starts], counts)
            pivots = np.minimum.reduceat(
                np.where(bounds >= min_score, offsets, BLOCK_ENTRIES), lane_starts
            )

            targets = bases + np.repeat(pivots, counts)
            cursors = np.maximum(cursors, np.searchsorted(self._postings, targets))
            on_pivot = self._postings[cursors] == targets
            scores = np.add.reduceat(
                self._scores.take(cursors, mode="clip") * on_pivot, lane_starts
            )
            in_block = pivots < BLOCK_ENTRIES
            results.append(
                (
                    lanes[lane_starts][in_block],
                    pivots[in_block],
                    scores[in_block].round(_DIGITS),
                )
            )
            cursors += on_pivot


def _block_max_scores(
    postings: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells (one term's postings in one block) and the maximum score of each."""
    cells = postings // BLOCK_ENTRIES
    cell_starts = find_run_starts(cells)
    return cells[cell_starts], np.maximum.reduceat(scores, cell_starts)


def _common_term_mask(
    doc_ids: np.ndarray, doc_freqs: np.ndarray, scores: np.ndarray, score_budget: float
) -> np.ndarray:
    """Flag the postings of each document's most common terms, up to a total of ``score_budget``."""
    order = np.lexsort((-doc_freqs, doc_ids))
    starts = find_run_starts(doc_ids[order])
    cumulative = np.cumsum(scores[order])
    cumulative -= np.repeat(
        cumulative[starts] - scores[order[starts]], np.diff([*starts, len(order)])
    )
    mask = np.empty(len(order), bool)
    mask[order] = cumulative <= score_budget
    return mask
