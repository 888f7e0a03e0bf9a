"""Exact top-k lexical search over an index of bit-sliced Bloom signatures.

One corpus scan builds the signatures and term statistics. A search sums bit slices to get an upper
bound on every document's score, then computes exact scores for the few with the highest bounds
(the seeds). Their k-th score is the pruning threshold: every other document is either pruned by
its upper bound or also scored exactly. Text is never shuffled, and only the documents being scored
are tokenized again.

Terms are delimited by non-alphanumeric ASCII characters, and A to Z are lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, inline, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscope.llm.batches import Batches, column_to_numpy, split_text_batches
from shelfscope.llm.documents import filter_by_keys, keyed_texts
from shelfscope.llm.signatures import (
    INDEX_SCHEMA,
    TIERS,
    Postings,
    QueryBatch,
    index_rows,
)
from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import lookup
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_with_count,
    materialize_with_metric,
    write_table,
)
from shelfscope.sources.files import Folder
from shelfscope.sources.tables import to_ddl, empty_table

BATCH_CELLS = 2**19
# The first pass scores SEEDS_PER_RESULT * k documents per query to find its pruning threshold.
SEEDS_PER_RESULT = 4

_CANDIDATE_SCHEMA = "query long, key long, bound long"


@dataclass(frozen=True)
class Ranking:
    """BM25 in integer arithmetic, so scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 may not be negative, and b must lie between 0 and 100 percent"
            )

    def weight(self, index: SignatureIndex) -> str:
        """Return SQL for the IDF weight of a term with document frequency ``df``."""
        return f"floor(1000 * ln({2 * index.documents + 2}D / (2 * df + 1)))"

    def gain(self, index: SignatureIndex, frequency: str) -> str:
        """Return SQL for the BM25 term-frequency factor in a document of ``length`` terms."""
        length_norm = (
            f"({self.b_percent * index.documents}BD * length) div {index.length or 1}L"
        )
        damping = f"{self.k1_tenths} * ({100 - self.b_percent} + {length_norm})"
        return f"((1000000000L * {frequency}) div (1000L * {frequency} + {damping}))"


@dataclass(frozen=True)
class SignatureIndex:
    """Bloom signatures and term statistics for all documents with at least one term."""

    blocks: DataFrame
    frequencies: DataFrame
    """Partial ``(term, df)`` counts; sum by term to get the document frequency."""

    documents: int
    length: int

    def save(self, path: str) -> None:
        """Write the index to a new folder, for later searches of the same documents."""
        folder = Folder(self.blocks.sparkSession, path)
        write_table(self.blocks, folder.path("blocks"))
        write_table(
            _sum_document_frequencies(self.frequencies), folder.path("frequencies")
        )
        folder.publish_json(
            "index.json", {"documents": self.documents, "length": self.length}
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> SignatureIndex:
        folder = Folder(spark, path)
        tables = (
            spark.read.parquet(folder.path(name)) for name in ("blocks", "frequencies")
        )
        return SignatureIndex(*tables, **folder.read_json("index.json"))


def build_index(docs: DataFrame) -> SignatureIndex:
    """Index each document's full text, counting duplicate rows and skipping texts with no terms."""
    index_df = (
        keyed_texts(docs)
        .drop("doc_id")
        .mapInArrow(index_rows, from_arrow_schema(INDEX_SCHEMA))
    )
    totals_sql = (
        "array(sum(array_size(lengths)), sum(aggregate(lengths, 0L, (a, b) -> a + b)))"
    )
    index_df, (num_docs, total_length) = materialize_with_metric(
        index_df, "signatures", totals_sql
    )
    blocks = index_df.where("slices IS NOT NULL").drop("frequencies")
    return SignatureIndex(
        blocks, index_df.select(inline("frequencies")), num_docs or 0, total_length or 0
    )


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 10, ranking: Ranking = Ranking()
) -> DataFrame:
    """Build a temporary index, run :func:`search` against it, then delete the index."""
    return materialize_and_clean_up(
        docs.sparkSession,
        lambda: search(build_index(docs), docs, queries, k, ranking),
        "ranked",
    )


def search(
    index: SignatureIndex,
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    ranking: Ranking = Ranking(),
    batch_cells: int = BATCH_CELLS,
) -> DataFrame:
    """Return each query's top ``k`` indexed ``docs`` as ``(query_id, rank, doc_id, score)``.

    ``queries`` needs ``query_id`` and ``text``; other columns are ignored. Rows with the same id,
    including null, form one query, and its terms are deduplicated. Only positive scores are
    returned, so null or empty texts and empty tables produce no rows. Ties are broken by
    ``doc_id``, nulls last, and duplicate documents appear once. Queries are matched against the
    signatures in batches of about ``batch_cells`` terms and seeds, which does not affect results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    weights = materialize(_weights(index, queries, ranking), "weights")
    scan = partial(
        _scan_candidates, _with_upper_bounds(index, ranking), batch_cells=batch_cells
    )
    rescore = partial(
        _exact_scores, docs=docs, weights=weights, gain=ranking.gain(index, "tf")
    )

    num_seeds = SEEDS_PER_RESULT * k
    top_candidates = scan(
        weights, partial(_select_top_bounds, count=num_seeds), cells_per_query=num_seeds
    )
    seeds = materialize(
        top_per_group(top_candidates, ["query"], [desc("bound"), "key"], num_seeds),
        "seeds",
    )
    score_dfs = [materialize(rescore(seeds), "scores")]
    unresolved = lookup(
        weights, _get_unresolved_thresholds(seeds, score_dfs[0], k, num_seeds), "query"
    )
    unresolved, num_terms = materialize_with_count(unresolved, "unsettled")
    if num_terms:
        candidates = scan(unresolved, _filter_bounds_by_threshold)
        score_dfs.append(rescore(candidates).join(seeds, ["query", "key"], "left_anti"))
    return _top_k_per_query(union_all(score_dfs), k).selectExpr(
        "query_id", "place AS rank", "doc_id", "score"
    )


def _postings(rows: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term``, adding ``tf`` and ``length``."""

    def explode_terms(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            postings = Postings.of(batch["text"])
            passthrough = batch.drop_columns("text").take(postings.rows)
            lengths = postings.lengths[postings.rows]
            term_columns = {
                "term": postings.terms,
                "tf": postings.frequencies,
                "length": lengths,
            }
            yield pa.record_batch(
                dict(zip(passthrough.column_names, passthrough.columns)) | term_columns
            )

    return rows.mapInArrow(
        explode_terms, f"{to_ddl(rows.drop('text'))}, term long, tf long, length long"
    )


def _sum_document_frequencies(frequencies: DataFrame) -> DataFrame:
    return frequencies.groupBy("term").agg(F.sum("df").alias("df"))


def _weights(index: SignatureIndex, queries: DataFrame, ranking: Ranking) -> DataFrame:
    """Return ``(query, query_id, term, weight)`` for positive weights; ``query`` is never null."""
    keyed_queries = queries.select(
        xxhash64("query_id").alias("query"), "query_id", "text"
    )
    query_terms = materialize(
        _postings(keyed_queries).drop("tf", "length").distinct(), "asked"
    )
    frequencies = filter_by_keys(
        index.frequencies.withColumn("key", col("term")),
        query_terms.selectExpr("term AS key"),
    )
    weights = _sum_document_frequencies(frequencies).selectExpr(
        "term", f"{ranking.weight(index)} AS weight"
    )
    return lookup(query_terms, weights.where("weight > 0"), "term")


def _with_upper_bounds(index: SignatureIndex, ranking: Ranking) -> DataFrame:
    """Add per-tier gain bounds: term frequency is below the next tier and at most ``length``."""
    max_frequencies = [
        *(f"least({tier_min - 1}, length)" for tier_min in TIERS[1:]),
        "length",
    ]
    gains = ", ".join(ranking.gain(index, frequency) for frequency in max_frequencies)
    bounds_sql = f"flatten(transform(lengths, length -> array({gains}))) AS ceilings"
    return index.blocks.selectExpr("keys", bounds_sql, "slices")


def _scan_candidates(
    blocks: DataFrame,
    weights: DataFrame,
    choose: Callable[[QueryBatch, Batches], Batches],
    batch_cells: int,
    cells_per_query: int = 0,
) -> DataFrame:
    """Scan all blocks once per query batch and return the candidates selected by ``choose``."""
    cell_count_df = weights.selectExpr(
        f"count(*) + {cells_per_query} * approx_count_distinct(query)"
    )
    num_batches = math.ceil(cell_count_df.first()[0] / batch_cells)
    candidate_dfs = [empty_table(weights.sparkSession, _CANDIDATE_SCHEMA)]
    for batch_id in range(num_batches):
        batch_weights = (
            weights.where(f"pmod(query, {num_batches}) = {batch_id}")
            .drop("query_id")
            .toArrow()
        )
        if len(batch_weights):
            candidates = blocks.mapInArrow(
                partial(choose, QueryBatch(batch_weights)), _CANDIDATE_SCHEMA
            )
            candidate_dfs.append(materialize(candidates, "candidates"))
    return union_all(candidate_dfs)


def _select_top_bounds(queries: QueryBatch, blocks: Batches, count: int) -> Batches:
    """Yield each query's top ``count`` documents by upper bound within this partition."""
    top_bounds, top_keys = np.zeros((2, len(queries.names), count), np.int64)
    for query_idx, keys, bounds in queries.bounds(blocks):
        keys = np.hstack([top_keys[query_idx], np.broadcast_to(keys, bounds.shape)])
        bounds = np.hstack([top_bounds[query_idx], bounds])
        top_idx = np.argpartition(bounds, -count)[:, -count:]
        top_bounds[query_idx], top_keys[query_idx] = (
            np.take_along_axis(arr, top_idx, 1) for arr in (bounds, keys)
        )
    rows, columns = np.nonzero(top_bounds)
    yield _build_candidate_batch(
        queries.names[rows], top_keys[rows, columns], top_bounds[rows, columns]
    )


def _filter_bounds_by_threshold(queries: QueryBatch, blocks: Batches) -> Batches:
    """Yield the documents whose upper bound is at least each query's threshold (``floor``)."""
    thresholds = column_to_numpy(queries.firsts["floor"])
    for query_idx, keys, bounds in queries.bounds(blocks):
        rows, columns = np.nonzero(bounds >= thresholds[query_idx, None])
        yield _build_candidate_batch(
            queries.names[query_idx][rows], keys[columns], bounds[rows, columns]
        )


def _build_candidate_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=["query", "key", "bound"])


def _exact_scores(
    pairs: DataFrame, docs: DataFrame, weights: DataFrame, gain: str
) -> DataFrame:
    """Compute the exact ``score`` of each ``(query, key)`` pair from the document's text."""
    postings = _postings(filter_by_keys(keyed_texts(docs), pairs))
    group_keys = ["query", "query_id", "key", "doc_id"]
    return (
        lookup(pairs.select("query", "key"), weights, "query", keys_from=pairs)
        .join(postings, ["key", "term"])
        .distinct()
        .groupBy(*group_keys)
        .agg(expr(f"sum(weight * {gain}) AS score"))
        .where("score > 0")
    )


def _get_unresolved_thresholds(
    seeds: DataFrame, scores: DataFrame, k: int, count: int
) -> DataFrame:
    """Return the threshold (``floor``) of each query where a non-seed document could reach it."""
    last_seeds = seeds.where(f"place = {count}").select("query", "bound")
    thresholds = (
        _top_k_per_query(scores, k).where(f"place = {k}").select("query", "score")
    )
    return (
        last_seeds.join(thresholds, "query", "left")
        .selectExpr("query", "bound", "coalesce(score, 1) AS floor")
        .where("bound >= floor")
        .drop("bound")
    )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    order = [desc("score"), asc_nulls_last("doc_id"), "key"]
    return top_per_group(scores, ["query"], order, k)
