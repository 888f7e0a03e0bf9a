"""Approximate nearest neighbour search by inner product, using balanced posting lists.

The design follows SPANN (Chen et al., 2021). Centroids of balanced clusters are fitted on a bounded
sample and kept in memory as a graph. Each vector is assigned to its nearest list, and vectors near
a boundary are replicated to several. A query probes the lists whose centroids are within a distance
ratio of its nearest few; that ratio is calibrated against brute force to reach the target recall.

An extra coordinate gives all vectors the same norm (Bachrach et al., 2014), which reduces maximum
inner product search to minimum distance search. Scores are computed on the original vectors. A few
large-norm outliers would collapse all other vectors onto one point under this projection, so they
go in a separate list, numbered after the centroid lists, which every query probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from shelfscope.llm.batches import (
    Batches,
    flatten,
    build_list_array,
    column_to_numpy,
    concat_ranges,
    find_run_starts,
    runs,
)
from shelfscope.llm.centroids import CentroidGraph
from shelfscope.plans.scratch import materialize
from shelfscope.session import get_shuffle_partitions
from shelfscope.sources.files import Folder
from shelfscope.sources.tables import empty_table

# A list with more vectors or queries than this is split across tasks in chunks of this size.
PIECE_ROWS = 2048
# Ratios use a query's eighth nearest centroid, whose distance varies less than the nearest one's.
REFERENCE_RANK = 8
# An outlier's norm exceeds this multiple of the largest norm outside the top ``REFERENCE_RANK``
# lists' worth of vectors.
OUTLIER_FACTOR = 2

_CANDIDATE_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_NEIGHBOUR_SCHEMA = "query_id: long, rank: int, vec_id: long, score: double"


@dataclass(frozen=True)
class IndexConfig:
    """Index build settings. Centroids are fitted on at most ``sample_values`` scalar values.

    A vector is assigned to up to ``replicas`` lists within ``boundary_ratio`` of its nearest.
    """

    max_lists: int = 2**14
    sample_values: int = 2**22
    replicas: int = 4
    boundary_ratio: float = 1.01


@dataclass(frozen=True)
class _SphereProjection:
    """Projection of vectors and queries onto the unit sphere that contains the centroids."""

    dimension: int
    longest: float

    def of_vectors(self, column: pa.Array) -> np.ndarray:
        scaled = np.clip(_to_matrix(column, self.dimension) / self.longest, -1, 1)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def of_queries(self, column: pa.Array) -> np.ndarray:
        points = np.pad(_to_matrix(column, self.dimension), ((0, 0), (0, 1)))
        return points / np.maximum(
            np.linalg.norm(points, axis=1, keepdims=True), 1e-300
        )


@dataclass(frozen=True)
class VectorIndex:
    """Posting-list index. ``vectors`` holds ``(vec_id, embedding, lists)``, nearest list first."""

    vectors: DataFrame
    space: _SphereProjection
    graph: CentroidGraph
    list_sizes: np.ndarray
    home_sizes: np.ndarray

    def save(self, path: str) -> None:
        """Write the index to a new folder, so later queries can reuse it."""
        self.vectors.write.parquet(f"{path}/vectors")
        metadata = {
            "space": asdict(self.space),
            "centres": self.graph.centres.tolist(),
            "sizes": [self.list_sizes.tolist(), self.home_sizes.tolist()],
        }
        Folder(self.vectors.sparkSession, path).publish_json("index.json", metadata)

    @staticmethod
    def load(spark: SparkSession, path: str) -> VectorIndex:
        metadata = Folder(spark, path).read_json("index.json")
        graph = CentroidGraph(np.array(metadata["centres"], np.float32))
        vectors = spark.read.parquet(f"{path}/vectors")
        return VectorIndex(
            vectors,
            _SphereProjection(**metadata["space"]),
            graph,
            *np.array(metadata["sizes"]),
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` by inner product as ``(query_id, rank, vec_id, score)``.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, ties go to the smaller id, and with fewer than ``k`` candidates all are returned.
    Rows are skipped if the id is null or the vector is null, zero or has a null or non-finite
    element. Short vectors are zero-padded. A duplicate id appears once, with its best score.
    """
    index = build_index(vectors, config)
    if index is None:
        return empty_table(vectors.sparkSession, _NEIGHBOUR_SCHEMA)
    return search(index, queries, k, calibrate(index, queries, k, recall))


def build_index(
    vectors: DataFrame, config: IndexConfig = IndexConfig()
) -> VectorIndex | None:
    """Assign every valid vector to its posting lists. Return None if no vector is valid."""
    norm = expr(
        "sqrt(aggregate(embedding, 0D, (total, part) -> total + double(part) * part))"
    )
    vectors = _filter_valid_vectors(vectors).withColumn("length", norm)
    count, dimension, max_norm = vectors.selectExpr(
        "count(*)", "max(size(embedding))", "max(length)"
    ).first()
    if not count:
        return None
    sample = _sample(vectors, count, max(config.sample_values // dimension, 1))
    num_clusters = max(
        min(2 * math.isqrt(count), len(sample) // 8, config.max_lists), 1
    )
    norms = column_to_numpy(sample["length"])
    reference_norm = np.quantile(
        norms, max(1 - REFERENCE_RANK / num_clusters, 0.5), method="lower"
    )
    if max_norm > OUTLIER_FACTOR * reference_norm:
        max_norm = float(norms[norms <= OUTLIER_FACTOR * reference_norm].max())
    projection = _SphereProjection(dimension, max_norm)
    points = projection.of_vectors(sample["embedding"].filter(norms <= max_norm))
    graph = CentroidGraph.fit(points, num_clusters)

    def assign_lists(column: pa.Array) -> pa.Array:
        nearest = graph.near(projection.of_vectors(column), config.boundary_ratio)
        return _to_list_column(centroids[: config.replicas] for centroids in nearest)

    outlier_list = when(col("length") > max_norm, F.array(lit(len(graph))))
    list_ids = outlier_list.otherwise(
        arrow_udf(assign_lists, "array<long>")("embedding")
    )
    indexed_vectors = materialize(
        vectors.withColumn("lists", list_ids).drop("length"), "postings"
    )
    sizes = np.zeros((2, len(graph) + 1), np.int64)
    postings_by_list = indexed_vectors.select(posexplode("lists")).groupBy("col")
    for list_id, *counts in postings_by_list.agg(
        F.count("*"), expr("count_if(pos = 0)")
    ).collect():
        sizes[:, list_id] = counts
    return VectorIndex(indexed_vectors, projection, graph, *sizes)


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> float:
    """Return the distance ratio that achieves ``recall`` on up to ``sample_size`` queries.

    Ground-truth neighbours are computed by brute force, in one scan of all vectors.
    """
    queries = _filter_valid_vectors(queries)
    if not (count := queries.count()):
        return 1.0
    sample = _sample(queries, count, sample_size)
    dimension = index.space.dimension

    def scan(batches: Batches) -> Batches:
        return (_top_k_per_query(sample, batch, dimension, k) for batch in batches)

    ground_truth = _merge_top_k(
        index.vectors.drop("lists").mapInArrow(scan, _CANDIDATE_SCHEMA), k
    )
    neighbours = index.vectors.join(broadcast(ground_truth), "vec_id").dropDuplicates(
        ["query_id", "vec_id"]
    )
    distances = index.graph.distances(index.space.of_queries(sample["embedding"]))
    reference_distances = np.sort(distances)[:, :REFERENCE_RANK][:, -1:]
    ratios_with_outliers = np.pad(distances / reference_distances, ((0, 0), (0, 1)))
    ratios = dict(zip(sample["vec_id"].to_pylist(), ratios_with_outliers))
    min_ratios = [
        ratios[query][list_ids].min()
        for query, list_ids in neighbours["query_id", "lists"].collect()
    ]
    return math.sqrt(np.quantile(min_ratios or [1], recall, method="higher")) * 1.0001


def search(index: VectorIndex, queries: DataFrame, k: int, ratio: float) -> DataFrame:
    """Probe lists within ``ratio`` times the distance to the ``REFERENCE_RANK``-th centroid."""
    spark = queries.sparkSession
    projection = index.space
    graph = index.graph
    primary_sizes = index.home_sizes

    def ensure_min_candidates(point: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        if primary_sizes[centroids].sum() > k:
            return centroids
        centroids = np.argsort(graph.distances(point[None])[0])
        return centroids[
            : np.searchsorted(np.cumsum(primary_sizes[centroids]), k + 1) + 1
        ]

    def route(column: pa.Array) -> pa.Array:
        points = projection.of_queries(column)
        nearest = map(
            ensure_min_candidates, points, graph.near(points, ratio, REFERENCE_RANK)
        )
        return _to_list_column(
            np.append(centroids, len(graph)) for centroids in nearest
        )

    routed = _filter_valid_vectors(queries).withColumn(
        "lists", arrow_udf(route, "array<long>")("embedding")
    )
    probes, postings = (
        df.select("vec_id", "embedding", explode("lists").alias("list"))
        for df in (materialize(routed, "probes"), index.vectors)
    )
    chunk_counts = {
        "list": np.arange(len(primary_sizes)),
        "pieces": -(-index.list_sizes // PIECE_ROWS),
    }
    # Safe to broadcast: one row per list, bounded by ``IndexConfig.max_lists``.
    grid = broadcast(
        probes.groupBy("list")
        .agg(ceil(F.count("*") / PIECE_ROWS).alias("blocks"))
        .join(
            spark.createDataFrame(pa.table(chunk_counts)).filter("pieces > 0"), "list"
        )
    )

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        cells = df.join(grid, "list").selectExpr(
            "vec_id",
            "embedding",
            "list",
            f"pmod(xxhash64(vec_id), {salt_column}s) AS {salt_column}",
            f"explode(sequence(0, {replica_column}s - 1)) AS {replica_column}",
        )
        return cells.selectExpr(
            "vec_id", "embedding", "xxhash64(list, piece, block) AS cell"
        )

    cells = (
        salt_and_replicate(postings, "piece", "block")
        .withColumn("asks", lit(False))
        .union(
            salt_and_replicate(probes, "block", "piece").withColumn("asks", lit(True))
        )
        .repartition(get_shuffle_partitions(spark), "cell")
        .sortWithinPartitions("cell", "asks")
    )
    scan = partial(_scan_cells, dimension=projection.dimension, k=k)
    return _merge_top_k(cells.mapInArrow(scan, _CANDIDATE_SCHEMA), k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, part -> part <> 0) "
        "AND forall(embedding, part -> abs(part) < double('inf'))"
    )


def _sample(vectors: DataFrame, count: int, most: int) -> pa.RecordBatch:
    """Return the ``most`` lowest-hash rows, prefiltering the scan to about twice that many."""
    hash_fraction = pmod(xxhash64("vec_id"), lit(2**53)) / 2**53
    prefiltered = vectors.filter(hash_fraction < (2 * most + 50) / count)
    for df in (prefiltered, vectors):
        if len(table := df.orderBy(hash_fraction).limit(most).toArrow()):
            break
    return table.combine_chunks().to_batches()[0]


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Rank each query's top ``k`` distinct candidates, streaming rather than collecting them."""

    def select_top_k(
        query_id: int, chunks: Batches
    ) -> tuple[int, np.ndarray, np.ndarray]:
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for chunk in chunks:
            ids = np.append(ids, column_to_numpy(chunk["ids"].flatten()))
            scores = np.append(scores, column_to_numpy(chunk["scores"].flatten()))
            distinct_idx = np.lexsort((-scores, ids))
            distinct_idx = distinct_idx[find_run_starts(ids[distinct_idx])]
            top_idx = distinct_idx[np.argsort(-scores[distinct_idx], kind="stable")[:k]]
            ids, scores = ids[top_idx], scores[top_idx]
        return query_id, ids, scores

    def merge(batches: Batches) -> Batches:
        merged = (select_top_k(*query) for query in runs(batches, "query_id"))
        while results := list(islice(merged, 10_000)):
            query_ids, ids, scores = zip(*results)
            columns = np.array(query_ids), _to_list_column(ids), _to_list_column(scores)
            yield pa.record_batch(list(columns), ["query_id", "ids", "scores"])

    return (
        candidates.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, _CANDIDATE_SCHEMA)
        .select("query_id", posexplode(arrays_zip("ids", "scores")))
        .selectExpr(
            "query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
        )
    )


def _scan_cells(batches: Batches, dimension: int, k: int) -> Batches:
    for _, chunks in runs(batches, "cell"):
        cell = pa.concat_batches(list(chunks))
        num_postings = cell["asks"].false_count
        if 0 < num_postings < len(cell):
            yield _top_k_per_query(
                cell[num_postings:], cell[:num_postings], dimension, k
            )


def _top_k_per_query(
    queries: pa.RecordBatch, vectors: pa.RecordBatch, dimension: int, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` vectors by inner product.

    A matrix product selects the candidates, but may round identical vectors differently. Scores are
    therefore recomputed coordinate by coordinate for all that meet the cutoff within tolerance.
    """
    vectors = vectors.sort_by("vec_id")
    query_ids = column_to_numpy(queries["vec_id"])
    ids = column_to_numpy(vectors["vec_id"])
    query_matrix, vector_matrix = (
        _to_matrix(batch["embedding"], dimension) for batch in (queries, vectors)
    )
    approx_scores = query_matrix @ vector_matrix.T
    approx_scores[query_ids[:, None] == ids] = -np.inf
    cutoff_idx = max(len(find_run_starts(ids)) - k, 0)
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(vector_matrix).max()
    cutoff = np.partition(approx_scores, cutoff_idx)[:, cutoff_idx] - tolerance
    rows, columns = np.nonzero(
        (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
    )

    scores = np.zeros(len(rows))
    for query_coords, vector_coords in zip(
        query_matrix.T.copy(), vector_matrix.T.copy()
    ):
        scores += query_coords[rows] * vector_coords[columns]
    run_starts = find_run_starts(rows * len(ids) + np.searchsorted(ids, ids)[columns])
    rows = rows[run_starts]
    ids = ids[columns[run_starts]]
    scores = np.maximum.reduceat(scores, run_starts)
    order = np.lexsort((-scores, rows))
    counts = np.bincount(rows, minlength=len(query_matrix))
    top_counts = np.minimum(counts, k)
    top_idx = order[concat_ranges(np.cumsum(counts) - counts, top_counts)]
    return pa.record_batch(
        {
            "query_id": query_ids,
            "ids": build_list_array(top_counts, ids[top_idx]),
            "scores": build_list_array(top_counts, scores[top_idx]),
        }
    )


def _to_matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to rows of ``dimension`` doubles, zero-padding or truncating as needed."""
    rows, values = flatten(column)
    positions = (
        np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(column)))[rows]
    )
    matrix = np.zeros((len(column), max(dimension, positions.max(initial=0) + 1)))
    matrix[rows, positions] = column_to_numpy(values)
    return matrix[:, :dimension]


def _to_list_column(arrays: Iterable[np.ndarray]) -> pa.ListArray:
    arrays = list(arrays)
    return build_list_array(
        np.array([len(array) for array in arrays]), np.concatenate(arrays)
    )
