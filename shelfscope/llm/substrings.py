"""Exact substring deduplication across documents, using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor for every window of
   ``min_words`` words: its n-gram of ``anchor_words`` words with the lowest hash. Identical windows
   select the same anchor and adjacent ones usually do, so there is about one anchor per 16 words.
2. Each occurrence of an anchor is joined only to its first occurrence. A passage shared by a
   million documents produces a million seeds, not a million squared.
3. Seeds are extended word by word in both directions, using short excerpts of the two texts.
4. A window that differs from the first occurrence may still match a later one. These windows are
   reseeded with the full window as the anchor, which makes the result exact. A periodic window
   that contains its anchor twice has no unique alignment, so it is only seeded this way.

Words and n-grams are compared by their 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    struct,
    when,
)

from shelfscope.llm.batches import (
    Batches,
    flatten,
    column_to_numpy,
    concat_ranges,
    find_run_starts,
    split_text_batches,
)
from shelfscope.llm.documents import filter_by_keys, keyed_texts
from shelfscope.llm.excision import remove_spans
from shelfscope.llm.words import Words, ngram_hashes
from shelfscope.plans.joins import lookup
from shelfscope.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    scratch_path,
    scratch_scope,
    write_table,
)

# Source block size in words. Each block is fetched once, however many seeds reference it.
BLOCK_WORDS = 256

_ANCHOR_SCHEMA = (
    "doc_id long, key long, anchor long, position long, before int, after int"
)
_MATCH_SCHEMA = (
    "doc_id long, key long, source_id long, source_key long, shift long, "
    "position long, end long, anchor long"
)
_DIAGONAL_KEY = ["doc_id", "key", "source_id", "source_key", "shift"]


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Remove every span of ``min_words`` words that also occurs in a document with a smaller id.

    Returns each row with its deduplicated ``text``, the original word count ``n_words`` and
    ``n_removed``. Duplicates are detected on the original input, and the remaining words keep their
    whitespace. Null and empty texts are unchanged, and long texts are searched in full. Rows with
    the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Empty input produces empty output.
    """
    deduped_df = _with_duplicates_removed(
        docs.drop("n_words", "n_removed"), min_words, anchor_words
    )
    return deduped_df.select("row.*", "cut.n_words", "cut.n_removed")


def deduplicate_table_substrings(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Like :func:`remove_duplicate_substrings`, but preserve the schema and update ``n_chars``.

    Documents with all their words removed are dropped; those that had no words are kept.
    """
    deduped_df = _with_duplicates_removed(docs, min_words, anchor_words)
    if "n_chars" in docs.columns:
        n_chars = length("cut.text").cast(docs.schema["n_chars"].dataType)
        row = col("row").withField("n_chars", coalesce(n_chars, "row.n_chars"))
        deduped_df = deduped_df.withColumn("row", row)
    return deduped_df.filter("cut.n_removed = 0 OR cut.n_removed < cut.n_words").select(
        "row.*"
    )


def find_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Return maximal duplicate spans as ``(doc_id, key, start, end, source_id, source_start)``.

    Words ``start`` to ``end`` (zero-based, end exclusive) of a document match the words from
    ``source_start`` in an earlier one. Together, the spans cover exactly its duplicate windows.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    texts_df = keyed_texts(docs).filter("doc_id IS NOT NULL")
    spark = docs.sparkSession

    def compute_duplicates() -> DataFrame:
        probes_df, periodic_df = _find_seeds(texts_df, min_words, anchor_words)
        excerpts_df = materialize(
            _fetch_excerpts(texts_df, probes_df, min_words), "excerpts"
        )
        sources_df = excerpts_df.filter("seeds IS NULL").selectExpr(
            "source_key", "block", "start AS source_start", "text AS source_text"
        )
        paired_df = lookup(
            excerpts_df.filter("seeds IS NOT NULL"), sources_df, ["source_key", "block"]
        )
        extended_df = materialize(
            paired_df.mapInArrow(
                partial(_extend_seeds, min_words=min_words), _MATCH_SCHEMA
            ),
            "extended",
        )
        unmatched_df = extended_df.filter("anchor IS NOT NULL").select(
            *periodic_df.columns
        )
        reseeded_df = _with_first_occurrence(unmatched_df.union(periodic_df))
        matches_df = extended_df.filter("anchor IS NULL").unionByName(
            reseeded_df.withColumn("end", col("position") + min_words)
        )
        return _merge_overlapping_matches(matches_df.filter("source_id < doc_id"))

    return materialize_and_clean_up(spark, compute_duplicates, "repeats")


def _with_duplicates_removed(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return each deduplicated ``row`` with a ``cut`` struct holding its word counts."""
    duplicates_df = find_duplicate_substrings(
        docs, min_words, anchor_words
    ).withColumnRenamed("start", "position")
    spans_df = (
        _merge_ranges(duplicates_df, ["key"])
        .groupBy("key")
        .agg(expr("collect_list((start, end)) spans"))
    )
    return remove_spans(docs, spans_df)


def _with_first_occurrence(occurrences_df: DataFrame) -> DataFrame:
    """Join each occurrence of an anchor shared by multiple documents to its first occurrence."""
    earliest_df = (
        occurrences_df.groupBy("anchor")
        .agg(
            expr("min((doc_id, key, position)) AS source"),
            F.max("doc_id").alias("latest"),
        )
        .filter("source.doc_id < latest")
        .drop("latest")
    )
    return lookup(
        occurrences_df, materialize(earliest_df, "earliest"), "anchor"
    ).selectExpr(
        *occurrences_df.columns,
        "source.doc_id AS source_id",
        "source.key AS source_key",
        "source.position - position AS shift",
    )


def _find_seeds(
    texts_df: DataFrame, min_words: int, anchor_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and periodic windows. The intermediate anchor table is deleted on exit."""
    spark = texts_df.sparkSession
    winnow = partial(_winnow, min_words=min_words, anchor_words=anchor_words)
    paths = scratch_path(spark, "probes"), scratch_path(spark, "periodic")
    with scratch_scope(spark):
        anchors_df = materialize(texts_df.mapInArrow(winnow, _ANCHOR_SCHEMA), "anchors")
        periodic_df = anchors_df.filter("before IS NULL").drop("before", "after")
        return tuple(
            map(
                write_table,
                (_build_probes(anchors_df.filter("before >= 0")), periodic_df),
                paths,
            )
        )


def _build_probes(anchors_df: DataFrame) -> DataFrame:
    """Group seeds into one probe per document, source block and alignment shift."""
    return (
        _with_first_occurrence(anchors_df)
        .filter("key <> source_key OR shift <> 0")
        .groupBy(*_DIAGONAL_KEY, expr(f"(position + shift) div {BLOCK_WORDS} AS block"))
        .agg(
            expr("min(position - before) AS start"),
            expr("max(position + after) AS end"),
            expr("collect_set((position, before, after)) AS seeds"),
        )
    )


def _fetch_excerpts(
    texts_df: DataFrame, probes_df: DataFrame, min_words: int
) -> DataFrame:
    """Fetch the text of each probe and referenced source block. Block rows have null ``seeds``."""
    blocks_df = probes_df.selectExpr(
        "source_key AS key",
        "source_key",
        "block",
        f"greatest(block * {BLOCK_WORDS} - {min_words}, 0) AS start",
        f"(block + 1) * {BLOCK_WORDS} + {min_words} AS end",
    ).distinct()
    requests_df = probes_df.unionByName(blocks_df, allowMissingColumns=True)
    requests_by_key_df = requests_df.groupBy("key").agg(
        collect_list(struct("*")).alias("requests")
    )
    return (
        filter_by_keys(
            texts_df, probes_df.selectExpr("explode(array(key, source_key)) AS key")
        )
        .withColumn("copy", expr("row_number() OVER (PARTITION BY key ORDER BY key)"))
        .filter("copy = 1")
        .join(requests_by_key_df, "key")
        .select("text", "requests")
        .mapInArrow(
            _extract_word_ranges, requests_df.withColumn("text", lit("")).schema
        )
    )


def _merge_overlapping_matches(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping matches on the same alignment diagonal."""
    source_start_expr = "start + shift AS source_start"
    merged_df = _merge_ranges(matches_df, _DIAGONAL_KEY)
    return merged_df.selectExpr(
        "doc_id", "key", "start", "end", "source_id", source_start_expr
    )


def _merge_ranges(matches_df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Merge overlapping or adjacent ranges in each group and return their ``start`` and ``end``."""
    window_spec = Window.partitionBy(*group_columns).orderBy("position", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.withColumn(
            "opens", coalesce(col("position") > previous_max_end, lit(True))
        )
        .withColumn(
            "start", F.max(when(col("opens"), col("position"))).over(window_spec)
        )
        .groupBy(*group_columns, "start")
        .agg(F.max("end").alias("end"))
    )


def _winnow(batches: Batches, min_words: int, anchor_words: int) -> Batches:
    """Yield each anchor with the extent of its windows ``before`` and ``after`` its position.

    A periodic window is used as its own anchor, with null ``before`` and ``after``.
    """
    index_mask = np.uint64(2**32 - 1)
    for batch in split_text_batches(batches):
        words = Words(batch["text"])
        windows = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        if not len(windows):
            continue
        hashes = ngram_hashes(words.hashes, anchor_words)
        indices = np.arange(len(hashes), dtype=np.uint64)
        width = min_words - anchor_words + 1
        leftmost = (
            _sliding_minimum(hashes & ~index_mask | indices, width)[windows]
            & index_mask
        )
        rightmost = (
            ~_sliding_minimum((hashes | index_mask) - indices, width)[windows]
            & index_mask
        )
        is_periodic = leftmost != rightmost
        if len(periodic := windows[is_periodic]):
            window_hashes = ngram_hashes(words.hashes, min_words)[periodic]
            yield _build_anchor_batch(
                batch, words, periodic, window_hashes, *[pa.nulls(len(periodic))] * 2
            )
        windows = windows[~is_periodic]
        selected = leftmost[~is_periodic].view(np.int64)
        run_starts = find_run_starts(selected)
        positions = selected[run_starts]
        last_windows = windows[np.append(run_starts, len(windows))[1:] - 1]
        extents = positions - windows[run_starts], last_windows + min_words - positions
        yield _build_anchor_batch(
            batch, words, positions, hashes[positions], *map(pa.array, extents)
        )


def _build_anchor_batch(
    batch: pa.RecordBatch,
    words: Words,
    positions: np.ndarray,
    hashes: np.ndarray,
    before: pa.Array,
    after: pa.Array,
) -> pa.RecordBatch:
    rows = np.searchsorted(words.bounds, positions, "right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "key": batch["key"].take(rows),
            "anchor": hashes.view(np.int64),
            "position": positions - words.bounds[rows],
            "before": before.cast(pa.int32()),
            "after": after.cast(pa.int32()),
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_word_ranges(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        words = Words(batch["text"])
        rows, requests = flatten(batch["requests"])
        starts = words.bounds[rows] + column_to_numpy(requests.field("start"))
        ends = words.bounds[rows] + np.minimum(
            column_to_numpy(requests.field("end")), words.counts[rows]
        )
        texts = [
            words.raw[start:end]
            for start, end in zip(words.starts[starts], words.ends[ends - 1])
        ]
        excerpts = pa.array(texts, pa.binary()).view(pa.string())
        yield pa.RecordBatch.from_struct_array(requests).append_column("text", excerpts)


def _extend_seeds(batches: Batches, min_words: int) -> Batches:
    """Yield matches of at least ``min_words`` words, and unmatched windows with ``anchor`` set."""
    for batch in split_text_batches(batches, "source_text"):
        probe_words = Words(batch["text"])
        source_words = Words(batch["source_text"])
        start, shift, source_start = (
            column_to_numpy(batch[c]) for c in ("start", "shift", "source_start")
        )
        doc_offsets = probe_words.bounds[:-1] - start

        word_rows = probe_words.owners()
        source_positions = (
            probe_words.places() + (start + shift - source_start)[word_rows]
        )
        is_match = (source_positions >= 0) & (
            source_positions < source_words.counts[word_rows]
        )
        is_match &= probe_words.hashes == source_words.hashes.take(
            source_words.bounds[word_rows] + source_positions, mode="clip"
        )
        mismatches = np.concatenate(
            [[-1], np.flatnonzero(~is_match), [len(probe_words)]]
        )

        rows, seeds = flatten(batch["seeds"])
        positions = doc_offsets[rows] + column_to_numpy(seeds.field("position"))
        next_mismatch = np.searchsorted(mismatches, positions)
        left = np.maximum(mismatches[next_mismatch - 1] + 1, probe_words.bounds[rows])
        right = np.minimum(mismatches[next_mismatch], probe_words.bounds[rows + 1])

        valid_indices = np.flatnonzero(right - left >= min_words)
        match_indices = valid_indices[
            np.unique(left[valid_indices], return_index=True)[1]
        ]
        null_anchors = pa.nulls(len(match_indices), pa.int64())
        yield _placed(
            batch,
            doc_offsets,
            rows[match_indices],
            left[match_indices],
            right[match_indices],
            null_anchors,
        )

        before = column_to_numpy(seeds.field("before"))
        after = column_to_numpy(seeds.field("after"))
        window_counts = before + after - min_words + 1
        windows = concat_ranges(positions - before, window_counts)
        seed_indices = np.repeat(np.arange(len(positions)), window_counts)
        is_unmatched = (windows < left[seed_indices]) | (
            windows + min_words > right[seed_indices]
        )
        windows = windows[is_unmatched]
        seed_indices = seed_indices[is_unmatched]
        anchors = pa.array(
            ngram_hashes(probe_words.hashes, min_words)[windows].view(np.int64)
        )
        yield _placed(
            batch,
            doc_offsets,
            rows[seed_indices],
            windows,
            windows + min_words,
            anchors,
        )


def _placed(
    probes: pa.RecordBatch,
    doc_offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: pa.Array,
) -> pa.RecordBatch:
    """Build a match batch, converting excerpt ranges to document-relative positions."""
    diagonals = {name: probes[name].take(rows) for name in _DIAGONAL_KEY}
    ranges = {"position": starts - doc_offsets[rows], "end": ends - doc_offsets[rows]}
    return pa.record_batch({**diagonals, **ranges, "anchor": anchors})
