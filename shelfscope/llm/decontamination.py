"""Detect benchmark items in training text using BM25 retrieval and n-gram overlap verification.

Questions and answers are indexed as entries of at most ``STRIDE`` words. Each document is split
into overlapping passages of twice that length, so a copied entry falls entirely within one passage,
and each passage is used as a query. BM25 ignores word order, so a retrieved item only counts as
leaked if n-grams of its question or answer also occur near the passage. Case and ASCII punctuation
are ignored throughout. The index is shipped to the tasks, so the search only scans the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfscope.llm.batches import (
    Batches,
    slices_by_bytes,
    column_to_numpy,
    counts_to_offsets,
    concat_ranges,
    split_text_batches,
)
from shelfscope.llm.bm25 import CollectionStats, InvertedIndex
from shelfscope.llm.documents import (
    WORD_PATTERN,
    keyed_rows,
    keyed_texts,
    nondeterministic_arrow_udf,
    with_findings,
)
from shelfscope.llm.words import CASELESS_NO_PUNCTUATION, Words, ngram_hashes
from shelfscope.plans.compose import union_all
from shelfscope.plans.scratch import materialize, materialize_with_metric

STRIDE = 32

# The starting word offset and score of each passage that retrieves an item.
_Hits = list[tuple[int, float]]
_POSTING_SCHEMA = "share long, term long, frequency long, opens_entry boolean"
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage retrieves an item if it reaches ``min_score`` times the BM25 score of an exact copy.
    The overlap of a question or answer is the fraction of its words covered by matching n-grams of
    ``run_words`` words. An item has leaked if both parts reach ``min_overlap``, or if one part with
    at least ``telling_words`` words does.
    """

    min_score: float = 0.6
    min_overlap: float = 0.6
    run_words: int = 4
    telling_words: int = 8


def build_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split each ``text`` into ``(item_id, question, answer)``; the last third is the answer."""
    return (
        benchmark.select(
            "item_id", regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
        )
        .withColumn("asked", expr("int(size(words) - size(words) div 3)"))
        .selectExpr(
            "item_id",
            "array_join(slice(words, 1, asked), ' ') AS question",
            "array_join(slice(words, asked + 1, size(words)), ' ') AS answer",
        )
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 2**23,
    indexes_per_scan: int = 4,
) -> DataFrame:
    """Add a ``leaks`` array of ``(item_id, score, question_overlap, answer_overlap)``, in id order.

    ``items`` has ``item_id``, ``question`` and ``answer``. It is sharded into indexes of about
    ``index_bytes`` of text, which are built sequentially. Each corpus scan tokenizes every text
    once and searches ``indexes_per_scan`` indexes, which every task holds in memory. All shards use
    the statistics of the whole benchmark, so neither limit affects the leaks or their scores.

    Null or empty texts have no leaks, texts of any length are searched in full, and duplicate rows
    get the same leaks. A part without words has a null overlap, an item without words never
    matches, and duplicate items are reported once. Empty ``items`` produces no leaks, and empty
    ``docs`` produces empty output.
    """
    items = items.selectExpr(
        "bigint(item_id) AS item_id", "question", "answer"
    ).distinct()
    total_bytes = expr("sum(octet_length(concat_ws(' ', question, answer)) + 16)")
    n_shards = math.ceil((items.agg(total_bytes).first()[0] or 1) / index_bytes)
    indexes = (
        _iter_index_shards(items, n_shards, rule)
        if n_shards > 1
        else [_BenchmarkIndex(items.toArrow(), rule)]
    )
    if n_shards <= indexes_per_scan:
        return docs.withColumn("leaks", sort_array(array_distinct(_search(indexes))))
    scans = (
        _search(islice(indexes, indexes_per_scan))
        for _ in range(0, n_shards, indexes_per_scan)
    )
    matches = union_all(
        materialize(keyed_texts(docs).select("key", explode(leaks)), "leaks")
        for leaks in scans
    )
    leaks = matches.groupBy("key").agg(expr("sort_array(collect_set(col)) AS leaks"))
    joined = with_findings(keyed_rows(docs.drop("leaks")), leaks)
    return joined.selectExpr("row.*", "coalesce(leaks, array()) AS leaks")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving the others unchanged."""
    annotated = find_leaks(
        docs.select("text", struct("*").alias("document")), items, rule
    )
    return annotated.where("size(leaks) = 0").select("document.*")


def _iter_index_shards(
    items: DataFrame, count: int, rule: LeakRule
) -> Iterator[_BenchmarkIndex]:
    """Yield index shards one at a time, collecting only the term statistics each shard needs."""
    shard_key = pmod(xxhash64(*items.columns), lit(count))
    items = materialize(items.withColumn("share", shard_key), "items")
    postings, totals = materialize_with_metric(
        items.mapInArrow(partial(_postings, rule=rule), _POSTING_SCHEMA),
        "postings",
        "array(count_if(opens_entry), sum(frequency))",
    )
    term_stats = postings.groupBy("term").agg(
        expr("count(*) df"), expr("collect_set(share) at")
    )
    term_stats = materialize(term_stats, "holders")
    for shard_id in range(count):
        shard_stats = (
            term_stats.where(array_contains("at", shard_id))
            .select("term", "df")
            .toArrow()
        )
        doc_freqs = column_to_numpy(shard_stats["df"])[
            np.argsort(column_to_numpy(shard_stats["term"]).view(np.uint64))
        ]
        shard_items = items.where(col("share") == shard_id).toArrow()
        yield _BenchmarkIndex(shard_items, rule, CollectionStats(*totals, doc_freqs))


def _postings(batches: Batches, rule: LeakRule) -> Batches:
    """Emit one posting per distinct term in each entry."""
    for items in split_text_batches(batches, "question"):
        entry_to_item, entries, hashes = _entries(_parts(items), rule)
        pairs = np.column_stack([entries, hashes.view(np.int64)])
        pairs, frequency = np.unique(pairs, axis=0, return_counts=True)
        shard_ids = items["share"].take(entry_to_item[pairs[:, 0]])
        is_entry_start = np.diff(pairs[:, 0], prepend=-1) > 0
        columns = {
            "term": pairs[:, 1],
            "frequency": frequency,
            "opens_entry": is_entry_start,
        }
        yield pa.record_batch({"share": shard_ids, **columns})


def _parts(items: pa.Table | pa.RecordBatch) -> Words:
    """Tokenize items so that part ``2 i`` is item ``i``'s question and ``2 i + 1`` its answer."""
    pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
    return Words(
        pa.array([part for pair in pairs for part in pair], pa.string()),
        CASELESS_NO_PUNCTUATION,
    )


def _entries(parts: Words, rule: LeakRule) -> tuple[np.ndarray, ...]:
    """Return the item index of each entry, and the entry index and hash of each indexed word.

    Parts with at least ``rule.telling_words`` words are indexed separately. An item with no such
    part is indexed as a whole.
    """
    lengths = np.where(parts.counts >= rule.telling_words, parts.counts, 0).reshape(
        -1, 2
    )
    is_short_item = ~lengths.any(axis=1)
    lengths[is_short_item, 0] = parts.counts.reshape(-1, 2).sum(axis=1)[is_short_item]
    lengths = lengths.ravel()
    entry_counts = -(-lengths // STRIDE)
    part_ids = np.repeat(np.arange(len(lengths)), lengths)
    word_indices = concat_ranges(parts.bounds[:-1], lengths)
    entry_in_part = (
        (word_indices - parts.bounds[part_ids])
        * entry_counts[part_ids]
        // lengths[part_ids]
    )
    entry_to_item = np.repeat(np.arange(len(lengths)) // 2, entry_counts)
    return (
        entry_to_item,
        counts_to_offsets(entry_counts)[part_ids] + entry_in_part,
        parts.hashes[word_indices],
    )


def _search(indexes: Iterable[_BenchmarkIndex]) -> Column:
    shards = list(indexes)

    def find_leaks_by_row(texts: pa.Array) -> list[list[dict]]:
        words = Words(texts, CASELESS_NO_PUNCTUATION)
        leaks_by_row = [[] for _ in range(len(texts))]
        for shard in shards:
            for row, leak in shard.leaks(words):
                leaks_by_row[row].append(leak)
        return leaks_by_row

    def search(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for chunk in slices_by_bytes(texts)
                for row in find_leaks_by_row(texts[chunk])
            ],
            _LEAKS_TYPE,
        )

    return nondeterministic_arrow_udf(search, from_arrow_type(_LEAKS_TYPE))("text")


class _BenchmarkIndex:
    """An index over all benchmark items, or over one shard of a larger ``collection``."""

    def __init__(
        self, items: pa.Table, rule: LeakRule, collection: CollectionStats | None = None
    ):
        items = items.sort_by("item_id")
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        parts = _parts(items)
        self._bounds = parts.bounds
        # A part shorter than the n-gram size is treated as a single n-gram of its own length.
        ngram_sizes = set(np.clip(parts.counts, 1, rule.run_words).tolist())
        self._runs = {size: ngram_hashes(parts.hashes, size) for size in ngram_sizes}
        self._item_of, entries, hashes = _entries(parts, rule)
        self._index = (
            InvertedIndex(entries, hashes, rule.min_score, collection)
            if len(hashes)
            else None
        )

    def leaks(self, words: Words) -> Iterator[tuple[int, dict]]:
        """Yield ``(row, leak)`` for each verified leak, where ``row`` is the index of its text."""
        for row, candidates in self._retrieve(words).items():
            word_hashes = words.hashes[words.bounds[row] : words.bounds[row + 1]]
            get_ngrams = cache(partial(ngram_hashes, word_hashes))
            verified = (
                self._verify(item, get_ngrams, hits)
                for item, hits in candidates.items()
            )
            yield from ((row, leak) for leak in verified if leak)

    def _retrieve(self, words: Words) -> dict[int, dict[int, _Hits]]:
        """Return the BM25 passage hits, grouped by text and then by item."""
        hits = defaultdict(lambda: defaultdict(list))
        if self._index is None:
            return hits
        terms = self._index.terms(words.hashes)
        in_vocab = np.flatnonzero(terms >= 0)
        passage_offsets = counts_to_offsets(-(-words.counts // STRIDE))
        stride_indices = words.places()[in_vocab] // STRIDE
        passages = passage_offsets[words.owners()[in_vocab]] + stride_indices
        terms = terms[in_vocab]
        queries = np.append(passages, passages[stride_indices > 0] - 1)
        terms = np.append(terms, terms[stride_indices > 0])
        for passage, entry, score in self._index.search(queries, terms):
            row = passage_offsets.searchsorted(passage, "right") - 1
            hits[row][self._item_of[entry]].append(
                ((passage - passage_offsets[row]) * STRIDE, score)
            )
        return hits

    def _verify(
        self, item: int, get_ngrams: Callable[[int], np.ndarray], hits: _Hits
    ) -> dict | None:
        start, answer_start, end = self._bounds[2 * item : 2 * item + 3].tolist()
        search_mask = np.zeros(len(get_ngrams(1)), bool)
        for hit_start, _ in hits:
            search_mask[
                max(hit_start - (end - start), 0) : hit_start + 2 * STRIDE + end - start
            ] = True
        parts = range(start, answer_start), range(answer_start, end)
        overlaps = [self._overlap(part, get_ngrams, search_mask) for part in parts]
        is_matched = [
            overlap is None or overlap >= self._rule.min_overlap for overlap in overlaps
        ]
        is_distinctive = [len(part) >= self._rule.telling_words for part in parts]
        if not all(is_matched) and not any(map(min, is_matched, is_distinctive)):
            return None
        return {
            "item_id": self._ids[item],
            "score": min(max(score for _, score in hits), 1.0),
            "question_overlap": overlaps[0],
            "answer_overlap": overlaps[1],
        }

    def _overlap(
        self,
        part: range,
        get_ngrams: Callable[[int], np.ndarray],
        search_mask: np.ndarray,
    ) -> float | None:
        """Return the fraction of the part's words covered by n-grams shared with the document.

        Only document n-grams that start within ``search_mask``, i.e. near the hits, are considered.
        """
        if not part:
            return None
        ngram_size = min(self._rule.run_words, len(part))
        doc_ngrams = get_ngrams(ngram_size)
        nearby_ngrams = set(doc_ngrams[search_mask[: len(doc_ngrams)]].tolist())
        part_ngrams = self._runs[ngram_size][
            part.start : part.stop - ngram_size + 1
        ].tolist()
        match_starts = [
            start for start, ngram in enumerate(part_ngrams) if ngram in nearby_ngrams
        ]
        return len(
            {start + offset for start in match_starts for offset in range(ngram_size)}
        ) / len(part)
