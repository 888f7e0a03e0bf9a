"""Score documents with a Katz backoff n-gram model (Katz, 1987) trained on a corpus.

An n-gram seen ``c`` times has probability ``d(c) c / c(context)``, where ``d`` is the Good-Turing
discount. An unseen n-gram gets the next lower-order probability times its context's backoff
weight, which normalizes the probabilities of all continuations to one. No n-gram is pruned.

Tokens are a text's words, with ASCII letters lowercased, plus an end token that also serves as the
first word's context. Counts and weights are stored using :mod:`shelfscope.llm.ngram_tables`; only
a few statistics per order are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from shelfscope.llm.batches import (
    Batches,
    build_list_array,
    column_to_numpy,
    counts_to_offsets,
    runs,
    split_text_batches,
)
from shelfscope.llm.ngram_tables import (
    COMPRESSION,
    MESSAGE_DDL,
    decode,
    encode,
    exchange,
    hashes_to_keys,
    requests,
    choose_shard_bits,
    choose_task_count,
)
from shelfscope.llm.words import CASELESS, Words, combine_hashes
from shelfscope.plans.compose import union_all
from shelfscope.plans.scratch import materialize
from shelfscope.session import get_shuffle_partitions
from shelfscope.sources.files import Folder

BLOCK_TOKENS = 2**20
MAX_DISCOUNTED_COUNT = 6
"""Exclusive bound: counts at or above this value are not discounted."""
BASE_SMOOTHING = 0.1

_END_TOKEN_HASH = np.uint64(0x5851F42D4C957F2D)
# Probability masses are summed in fixed point, so that scores do not depend on summation order.
_MASS_UNIT = 2.0**-44
# Each context stores its log10 backoff weight in fixed point, with a padding flag in the lowest bit.
_WEIGHT_UNIT, _WEIGHT_FLOOR = 2.0**-36, -16.0

_BLOCK_SCHEMA = (
    "docs array<struct<doc_id: long, learned: boolean>>, "
    "vocabulary binary, tokens binary, size long"
)
_SCORE_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Statistics:
    """Model parameters stored outside the tables. ``discounts[n - 1][c]`` is ``d(c)`` for n-grams.

    The discounted unigram mass is split evenly among ``unseen_words`` words: the smallest number
    for which an unseen word is no more likely than a word seen once.
    """

    order: int
    shard_bits: int
    tokens: int
    vocabulary: int
    discounts: list[list[float]]
    padding: int
    unseen_words: int
    unseen_probability: float


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: statistics, n-gram counts and per-context backoff weights."""

    statistics: Statistics
    counts: DataFrame
    backoffs: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents, returning the columns described in :func:`fit_and_score`."""
        statistics = self.statistics
        shard_bits = self.statistics.shard_bits
        blocks = _blocks(docs, lit(False))
        lookup_requests = _build_count_requests(blocks, statistics.order, shard_bits)
        counts, _ = exchange(lookup_requests, shard_bits, stored=self.counts)
        backoffs, _ = exchange(
            lookup_requests.where(f"n < {statistics.order}"),
            shard_bits,
            stored=self.backoffs,
        )
        return _map_blocks(
            blocks,
            counts,
            [backoffs],
            partial(_scores, statistics),
            _SCORE_SCHEMA,
            shard_bits,
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory, with its tables partitioned by n-gram order."""
        for name, table in (("counts", self.counts), ("backoffs", self.backoffs)):
            table.write.parquet(
                f"{path}/{name}", partitionBy="n", compression=COMPRESSION
            )
        Folder(self.counts.sparkSession, path).publish_json(
            "model.json", asdict(self.statistics)
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> KatzModel:
        statistics = Statistics(**Folder(spark, path).read_json("model.json"))
        read_parquet = spark.read.schema(MESSAGE_DDL).parquet
        return KatzModel(
            statistics, read_parquet(f"{path}/counts"), read_parquet(f"{path}/backoffs")
        )


def fit_and_score(
    docs: DataFrame, learn: Column, order: int = 2
) -> tuple[KatzModel, DataFrame]:
    """Fit a model to the rows where ``learn`` is true, and score all rows in the same passes.

    Each output row has ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``score`` (log10 probability) and ``base_score`` (a unigram baseline with additive smoothing).
    Null text is treated as empty and has only the end token. Texts are never truncated. Duplicate
    rows are trained on and scored once per occurrence, and ids may be null. Without training data,
    all scores are 0.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    blocks = _blocks(docs, learn)
    token_count = blocks.agg(F.sum("size")).first()[0] or 0
    shard_bits = choose_shard_bits(
        token_count, get_shuffle_partitions(docs.sparkSession)
    )
    counts, count_table = exchange(
        _build_count_requests(blocks, order, shard_bits), shard_bits
    )
    statistics = _compute_statistics(count_table, order, shard_bits)

    backoffs, backoff_tables = [], []
    map_blocks = partial(_map_blocks, blocks, counts, shard_bits=shard_bits)
    for n in range(2, order + 1):
        masses = map_blocks(
            backoffs, partial(_compute_context_masses, statistics, n), MESSAGE_DDL
        )
        responses, table = exchange(masses, shard_bits, finish=_compute_backoff_weights)
        backoffs.append(responses)
        backoff_tables.append(table)
    scores = map_blocks(backoffs, partial(_scores, statistics), _SCORE_SCHEMA)
    return KatzModel(statistics, count_table, union_all(backoff_tables)), scores


def good_turing_discounts(histogram: Sequence[int]) -> list[float]:
    """Return ``d(c)`` up to ``MAX_DISCOUNTED_COUNT``, where ``histogram[c]`` n-grams occur ``c`` times.

    A count is not discounted if the histogram is too irregular to give a value between 0 and 1.
    """
    discounts = [1.0] * (MAX_DISCOUNTED_COUNT + 1)
    cutoff_ratio = (
        MAX_DISCOUNTED_COUNT * histogram[MAX_DISCOUNTED_COUNT] / histogram[1]
        if histogram[1]
        else 1
    )
    for count in range(1, MAX_DISCOUNTED_COUNT):
        if histogram[count] and cutoff_ratio < 1:
            ratio = (count + 1) * histogram[count + 1] / (count * histogram[count])
            if cutoff_ratio < ratio < 1:
                discounts[count] = (ratio - cutoff_ratio) / (1 - cutoff_ratio)
    return discounts


def _compute_statistics(counts: DataFrame, order: int, shard_bits: int) -> Statistics:
    shard_histograms = counts.select("n", "values").mapInArrow(
        _compute_count_histogram, "n long, c long, seen long, sum long"
    )
    histograms = np.zeros((order, MAX_DISCOUNTED_COUNT + 2), np.int64)
    token_count = 0
    for n, count, num_ngrams, occurrences in (
        shard_histograms.groupBy("n", "c").sum("seen", "sum").collect()
    ):
        histograms[n - 1, count] = num_ngrams
        token_count += occurrences if n == 1 else 0
    discounts = [good_turing_discounts(histogram) for histogram in histograms.tolist()]
    discounted_mass = sum(
        (1 - d) * count * int(histograms[0, count])
        for count, d in enumerate(discounts[0])
    )
    padding = int(not discounted_mass)
    unseen_words = math.ceil((discounted_mass + padding) / discounts[0][1])
    unseen_probability = (
        (discounted_mass + padding) / (token_count + padding) / unseen_words
    )
    vocabulary_size = int(histograms[0].sum())
    return Statistics(
        order,
        shard_bits,
        token_count,
        vocabulary_size,
        discounts,
        padding,
        unseen_words,
        unseen_probability,
    )


def _compute_count_histogram(batches: Batches) -> Batches:
    """Yield a histogram of n-gram counts per shard; the last bin holds all larger counts."""
    bins = np.arange(MAX_DISCOUNTED_COUNT + 2)
    for batch in batches:
        for row, n in enumerate(batch["n"].to_pylist()):
            counts = decode(batch["values"][row : row + 1]).view(np.int64)
            histogram = np.bincount(np.minimum(counts, bins[-1]), minlength=len(bins))
            sums = histogram * bins
            sums[-1] += counts.sum() - sums.sum()
            yield pa.record_batch(
                {"n": np.full(len(bins), n), "c": bins, "seen": histogram, "sum": sums}
            )


def _blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """Pack whole documents into blocks, each with a vocabulary of word hashes and indices into it."""
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(learn, lit(False)).alias("learned"),
        "text",
    )
    blocks = texts.mapInArrow(_split_into_blocks, _BLOCK_SCHEMA)
    blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
    return materialize(blocks_with_ids, "blocks", compression=COMPRESSION)


def _split_into_blocks(batches: Batches) -> Batches:
    docs, tokens = [], []
    for batch in split_text_batches(batches):
        words = Words(batch["text"], CASELESS)
        docs.append(
            pa.StructArray.from_arrays(batch.columns[:2], batch.column_names[:2])
        )
        tokens.append(np.insert(words.hashes, words.bounds[1:], _END_TOKEN_HASH))
        if sum(map(len, tokens)) >= BLOCK_TOKENS:
            yield _build_block_row(pa.concat_arrays(docs), np.concatenate(tokens))
            docs, tokens = [], []
    if docs:
        yield _build_block_row(pa.concat_arrays(docs), np.concatenate(tokens))


def _build_block_row(docs: pa.StructArray, hashes: np.ndarray) -> pa.RecordBatch:
    token_ids, vocabulary = pd.factorize(hashes)
    frequency_order = np.argsort(-np.bincount(token_ids), kind="stable")
    size = np.array([len(hashes)])
    return pa.record_batch(
        {
            "docs": build_list_array(np.array([len(docs)]), docs),
            "vocabulary": [vocabulary[frequency_order].tobytes()],
            "tokens": encode(np.argsort(frequency_order)[token_ids], size),
            "size": size,
        }
    )


class _Block:
    """A block's n-grams and their lookup results from the count and backoff tables.

    ``keys[n]`` holds the distinct n-gram keys. ``slots[n]`` maps each token to the index of the
    n-gram ending at it, or -1 if the token is too close to the start of its document.
    """

    def __init__(self, rows: pa.RecordBatch, order: int, shard_bits: int):
        self.number = rows["block"][0].as_py()
        self.docs = rows["docs"][:1].flatten()
        self._answers = rows[1:]
        vocabulary = np.frombuffer(rows["vocabulary"][0].as_py(), np.uint64)
        token_ids = decode(rows["tokens"][:1]).view(np.int64)
        ngrams = word_hashes = vocabulary[token_ids]
        self.lengths = np.diff(
            np.flatnonzero(word_hashes == _END_TOKEN_HASH), prepend=-1
        )
        self.learned = np.repeat(
            column_to_numpy(self.docs.field("learned")), self.lengths
        )
        positions = np.arange(len(word_hashes)) - np.repeat(
            counts_to_offsets(self.lengths)[:-1], self.lengths
        )

        keys, key_indices = np.unique(
            hashes_to_keys(vocabulary, shard_bits), return_inverse=True
        )
        self.keys = {1: keys}
        self.slots = {1: key_indices[token_ids]}
        for n in range(2, order + 1):
            ngrams = combine_hashes(np.roll(ngrams, 1), word_hashes)
            has_context = positions >= n - 2
            self.slots[n] = np.full(len(word_hashes), -1)
            self.keys[n], self.slots[n][has_context] = np.unique(
                hashes_to_keys(ngrams[has_context], shard_bits), return_inverse=True
            )

    def answer(self, table_name: str, n: int) -> np.ndarray:
        """Return the table's value for the n-gram ending at each token, or 0 if there is none."""
        rows = self._answers.filter(
            (pc.field("source") == table_name) & (pc.field("n") == n)
        )
        return np.append(decode(rows["values"]).view(np.int64), 0)[self.slots[n]]

    def probabilities(self, statistics: Statistics, n: int) -> np.ndarray:
        """Return each token's Katz backoff probability given the previous ``n - 1`` tokens."""
        counts = self.answer("counts", n)
        adjusted_counts = counts * _lookup_discounts(statistics, n, counts)
        if n == 1:
            total = statistics.tokens + statistics.padding
            return np.where(
                counts > 0, adjusted_counts / total, statistics.unseen_probability
            )
        packed_weights = np.roll(self.answer("backoffs", n - 1), 1) * (
            self.slots[n] >= 0
        )
        weights = np.where(
            packed_weights > 0,
            10 ** ((packed_weights >> 1) * _WEIGHT_UNIT + _WEIGHT_FLOOR),
            1,
        )
        context_counts = np.roll(self.answer("counts", n - 1), 1) + (packed_weights & 1)
        lower_order_probs = self.probabilities(statistics, n - 1)
        return np.where(
            counts > 0,
            adjusted_counts / np.maximum(context_counts, 1),
            weights * lower_order_probs,
        )


def _lookup_discounts(statistics: Statistics, n: int, counts: np.ndarray) -> np.ndarray:
    return np.array(statistics.discounts[n - 1]).take(counts, mode="clip")


def _build_count_requests(blocks: DataFrame, order: int, shard_bits: int) -> DataFrame:
    def generate_requests(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                block = _Block(batch[row : row + 1], order, shard_bits)
                for n, keys in block.keys.items():
                    counts = np.bincount(
                        block.slots[n][block.learned] + 1, minlength=len(keys) + 1
                    )
                    yield requests(block.number, n, keys, counts[1:], shard_bits)

    return blocks.mapInArrow(generate_requests, MESSAGE_DDL)


def _map_blocks(
    blocks: DataFrame,
    counts: DataFrame,
    backoffs: Sequence[DataFrame],
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    shard_bits: int,
) -> DataFrame:
    """Apply ``work`` to each block's row followed by its lookup responses in key order."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            work(pa.concat_batches(list(rows))) for _, rows in runs(batches, "block")
        )

    responses = [
        table.select("block", lit(source).alias("source"), "n", "shard", "values")
        for source, table in [
            ("counts", counts),
            *(("backoffs", table) for table in backoffs),
        ]
    ]
    return (
        union_all([blocks, *responses])
        .repartition(choose_task_count(blocks, shard_bits), "block")
        .sortWithinPartitions("block", "source", "n", "shard")
        .mapInArrow(process_partition, schema)
    )


def _compute_context_masses(
    statistics: Statistics, n: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute each context's discounted mass, lower-order mass of seen continuations, and count.

    Each of an n-gram's ``c`` occurrences contributes ``1 / c`` of its mass, so summing over all
    blocks counts every distinct n-gram once.
    """
    block = _Block(rows, n, statistics.shard_bits)
    train_indices = np.flatnonzero(block.learned & (block.slots[n] >= 0))
    counts = block.answer("counts", n)[train_indices]
    discounted_mass = (1 - _lookup_discounts(statistics, n, counts)) / block.answer(
        "counts", n - 1
    )[train_indices - 1]
    lower_order_mass = block.probabilities(statistics, n - 1)[train_indices] / counts
    context_indices = block.slots[n - 1][train_indices - 1]
    keys = block.keys[n - 1]
    contributions = discounted_mass / _MASS_UNIT, lower_order_mass / _MASS_UNIT, None
    sums = np.stack(
        [np.bincount(context_indices, weights, len(keys)) for weights in contributions],
        axis=1,
    )
    return requests(block.number, n - 1, keys, np.rint(sums), statistics.shard_bits)


def _compute_backoff_weights(totals: np.ndarray) -> np.ndarray:
    """Compute weights that assign exactly a context's discounted mass to its unseen continuations.

    A context with no discounted mass gets one pseudocount, so that no text has zero probability.
    """
    discounted_mass, lower_order_mass, count = totals.T
    is_padded = discounted_mass == 0
    backoff_mass = np.where(is_padded, 1 / (count + 1.0), discounted_mass * _MASS_UNIT)
    log_weights = np.log10(
        backoff_mass / np.maximum(1 - lower_order_mass * _MASS_UNIT, _MASS_UNIT)
    )
    fixed_point = np.rint((log_weights - _WEIGHT_FLOOR) / _WEIGHT_UNIT).astype(np.int64)
    return (2 * fixed_point + is_padded) * (count > 0)


def _scores(statistics: Statistics, rows: pa.RecordBatch) -> pa.RecordBatch:
    block = _Block(rows, statistics.order, statistics.shard_bits)
    counts = block.answer("counts", 1)
    doc_starts = counts_to_offsets(block.lengths)[:-1]
    smoothed_total = statistics.tokens + BASE_SMOOTHING * (statistics.vocabulary + 1)
    probabilities = block.probabilities(statistics, statistics.order)
    return pa.record_batch(
        {
            "doc_id": block.docs.field("doc_id"),
            "learned": block.docs.field("learned"),
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((counts + BASE_SMOOTHING) / smoothed_total), doc_starts
            ),
            "score": np.add.reduceat(np.log10(probabilities), doc_starts),
        }
    )
