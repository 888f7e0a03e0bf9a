"""Detect periodic runs of words, such as generation loops or repeated navigation menus.

A run is a maximal span of words that repeats at its smallest period and is at least two periods
long. Periods are bucketed into octaves, from ``P`` to ``2 P - 1``. For each octave, boundaries are
spaced so that the matches of every run include one of them, and a tile of words is built around
each boundary. Tiles overlap and are self-contained, so they are repartitioned across all tasks.
Two Z-functions compute how far each period extends on either side of the boundary (Main and
Lorentz, 1984). The resulting fragments are then shuffled by document and period, and merged.

Two kinds of tile provably contain no fragment and are pruned during the scan: those where a few
probes show that no period extends far enough, and those fully contained in a run of a lower
octave. A long run is therefore shuffled for about one octave rather than for every higher one too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfscope.llm.batches import (
    Batches,
    build_list_array,
    counts_to_offsets,
    concat_ranges,
    split_text_batches,
)
from shelfscope.llm.documents import keyed_texts
from shelfscope.llm.excision import remove_spans
from shelfscope.llm.words import Words
from shelfscope.session import get_shuffle_partitions

MIN_WORDS = 12

_TILE_SCHEMA = (
    "doc_id long, key long, octave long, spacing long, boundary long, words array<int>"
)
_FRAGMENT_SCHEMA = "doc_id long, key long, period long, start long, end long"
_STEP_FRAGMENTS = 2**16
# Co-locate the tiles of each range of this many words, so their overlaps compress to almost nothing.
_STRETCH_WORDS = 2**12


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``(doc_id, key, start, length, period)`` for each run of at least ``min_words`` words.

    Word positions are zero-based and words are compared without normalization. Runs may overlap or
    be nested. Each text is searched in full for all periods, regardless of its length. Null and
    empty texts have no runs, runs from duplicate rows are deduplicated, and ``key`` distinguishes
    different texts that share an id.
    """
    tiles = keyed_texts(docs).mapInArrow(
        partial(_build_tiles, min_words=min_words), _TILE_SCHEMA
    )
    boundary_bucket = expr(f"boundary div {_STRETCH_WORDS}")
    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(docs.sparkSession), "key", boundary_bucket
    )
    runs = _merge_adjacent_fragments(
        partitioned_tiles.mapInArrow(_find_fragments, _FRAGMENT_SCHEMA)
    )
    return runs.filter(f"length >= greatest({min_words}, 2 * period)")


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Collapse each run by removing its words after the first period.

    Adds ``n_words``, ``n_removed`` and ``runs``, an array of ``(start, length, period)`` relative
    to the original text, sorted by start and period. Null texts and texts without runs are
    unchanged. Duplicate rows are each collapsed identically, and empty input gives empty output.
    """
    sorted_runs_expr = "sort_array(collect_list(struct(start, period, length)))"
    runs_by_key = (
        find_runs(docs, min_words)
        .groupBy("key")
        .agg(
            expr(
                f"transform({sorted_runs_expr}, r -> struct(r.start, r.length, r.period)) AS runs"
            ),
            expr(
                "collect_list(struct(start + period AS start, start + length AS end)) AS spans"
            ),
        )
    )
    return remove_spans(
        docs.drop("runs", "n_words", "n_removed"), runs_by_key
    ).selectExpr(
        "row.*", "coalesce(runs, array()) AS runs", "cut.n_words", "cut.n_removed"
    )


def _build_tiles(batches: Batches, min_words: int) -> Batches:
    """Yield candidate tiles, each with all the words needed to find matches around its boundary.

    A word *matches* if it recurs one period later.
    """
    for batch in split_text_batches(batches):
        words = Words(batch["text"])
        max_words = int(words.counts.max())
        word_ids = np.append(words.kinds()[1], np.full(max_words, -1, np.int32))
        for octave in (2**bit for bit in range((max_words // 2).bit_length())):
            spacing = _min_matches(octave, min_words)
            counts = np.where(
                words.counts >= octave + spacing, words.counts - octave, 0
            )
            counts = -(-counts // spacing)
            rows = np.repeat(np.arange(len(counts)), counts)
            boundaries = concat_ranges(np.zeros_like(counts), counts) * spacing
            selected, period_gcds = _find_candidate_tiles(
                word_ids, words.bounds[rows] + boundaries, octave, spacing
            )
            rows = rows[selected]
            boundaries = boundaries[selected]

            starts = boundaries - np.minimum(boundaries, spacing - 1)
            sizes = (
                np.minimum(boundaries + 2 * octave - 1 + spacing, words.counts[rows])
                - starts
            )
            starts += words.bounds[rows]
            selected = ~_has_shorter_period(
                word_ids, starts, sizes, period_gcds, octave
            )
            rows = rows[selected]
            boundaries = boundaries[selected]
            starts = starts[selected]
            sizes = sizes[selected]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "key": batch["key"].take(rows),
                    "octave": np.full(len(rows), octave),
                    "spacing": np.full(len(rows), spacing),
                    "boundary": boundaries,
                    "words": build_list_array(
                        sizes, word_ids[concat_ranges(starts, sizes)]
                    ),
                }
            )


def _min_matches(octave: int, min_words: int) -> int:
    """Return the minimum number of consecutive matches in a run whose period is in this octave."""
    period = min(max(min_words // 2, octave), 2 * octave - 1)
    return max(period, min_words - period)


def _find_candidate_tiles(
    word_ids: np.ndarray, boundaries: np.ndarray, octave: int, spacing: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of tiles that may contain a run, and each one's GCD of candidate periods.

    A run's matches cover a boundary and half the spacing on one side, so that range is probed.
    """
    recurs = (
        sliding_window_view(word_ids, octave)[boundaries + octave]
        == word_ids[boundaries, None]
    )
    candidates = np.nonzero(recurs)
    radius = spacing // 2
    period_gcds = np.zeros(len(boundaries), np.int64)
    for direction in (1, -1):
        tiles = candidates[0]
        periods = candidates[1] + octave
        for distance in sorted(
            {min(step, radius) for step in (1, 2, 3, radius // 2, radius)}
        ):
            positions = boundaries[tiles] + direction * distance
            matches = word_ids.take(positions, mode="clip") == word_ids.take(
                positions + periods, mode="clip"
            )
            tiles, periods = tiles[matches], periods[matches]
        np.gcd.at(period_gcds, tiles, periods)
    return np.flatnonzero(period_gcds), period_gcds[period_gcds > 0]


def _has_shorter_period(
    word_ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    period_gcds: np.ndarray,
    octave: int,
) -> np.ndarray:
    """Return a mask of tiles whose period GCD is below the octave and a period of the whole tile.

    A fragment in such a tile would have both periods, and hence their GCD (Fine and Wilf, 1965).
    """
    is_eligible = (period_gcds < octave) & (period_gcds < sizes)
    n_comparisons = np.where(is_eligible, sizes - period_gcds, 0)
    positions = concat_ranges(starts, n_comparisons)
    mismatches = np.flatnonzero(
        word_ids[positions]
        != word_ids[positions + np.repeat(period_gcds, n_comparisons)]
    )
    return is_eligible & (
        np.diff(mismatches.searchsorted(counts_to_offsets(n_comparisons))) == 0
    )


def _find_fragments(batches: Batches) -> Batches:
    for batch in batches:
        tile_params = zip(
            *(batch[name].to_pylist() for name in ("octave", "spacing", "boundary"))
        )
        fragments = (
            (row, *fragment)
            for row, (words, params) in enumerate(zip(batch["words"], tile_params))
            for fragment in _find_tile_fragments(
                words.values.to_numpy().tolist(), *params
            )
        )
        while chunk := list(islice(fragments, _STEP_FRAGMENTS)):
            rows, period, start, end = map(pa.array, zip(*chunk))
            id_columns = {name: batch[name].take(rows) for name in ("doc_id", "key")}
            yield pa.record_batch(
                {**id_columns, "period": period, "start": start, "end": end}
            )


def _find_tile_fragments(
    words: list[int], octave: int, spacing: int, boundary: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, start, end)`` for matches around the boundary, up to the adjacent ones.

    Non-primitive periods are skipped, since the smallest period that divides them covers the run.
    """
    offset = min(boundary, spacing - 1)
    limit = min(2 * octave, len(words) - offset)
    z_forward = _z_function(words[offset:], limit)
    # Read backwards from the boundary, then from one maximum period past it.
    reversed_words = [*words[:offset][::-1], None, *words[: offset + limit - 1][::-1]]
    z_backward = _z_function(reversed_words, offset + 1 + limit - octave)

    multiples: set[int] = set()
    for base_period in range(1, octave):
        if z_forward[base_period] >= base_period and base_period not in multiples:
            multiples.update(
                range(
                    2 * base_period,
                    min(base_period + z_forward[base_period] + 1, limit),
                    base_period,
                )
            )
    for period in range(octave, limit):
        if z_forward[period] and period not in multiples:
            n_before = z_backward[offset + limit - period]
            n_after = min(z_forward[period], spacing)
            if n_before + n_after >= spacing:
                yield period, boundary - n_before, boundary + n_after


def _z_function(items: list, count: int) -> list[int]:
    """Return the common prefix length of ``items`` and each of its first ``count`` suffixes.

    The value at shift 0 is left as 0.
    """
    z_values, size = [0] * count, len(items)
    left = right = 0
    for shift in range(1, count):
        length = min(z_values[shift - left], right - shift) if shift < right else 0
        while shift + length < size and items[length] == items[shift + length]:
            length += 1
        z_values[shift] = length
        if shift + length > right:
            left, right = shift, shift + length
    return z_values


def _merge_adjacent_fragments(fragments: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping fragments per document and period, using a single shuffle."""
    over_clause = "OVER (PARTITION BY key, period ORDER BY start, end)"
    return (
        fragments.selectExpr(
            "*", f"IF(start <= lag(end) {over_clause}, NULL, start) AS opening"
        )
        .selectExpr(
            "doc_id", "key", "period", "end", f"max(opening) {over_clause} AS start"
        )
        .groupBy("doc_id", "key", "period", "start")
        .agg(expr("max(end) - start + period AS length"))
        .select("doc_id", "key", "start", "length", "period")
    )
