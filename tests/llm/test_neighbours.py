import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import neighbours
from shelfscope.llm.centroids import CentroidGraph
from tests.support import make_df, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>, lists string"


def table(spark, rows):
    return make_df(spark, VECTORS_SCHEMA, [(*row, "extra") for row in rows])


def test_recall_against_brute_force_with_varying_norms_and_hot_vector(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "PIECE_ROWS", 100)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4500, 16)) * rng.uniform(0.5, 2, (4500, 1))
    points[::3] = 1.5 * points[0]
    points = points.astype(np.float32).astype(float)
    vectors = table(spark, enumerate(points.tolist()))
    actual = collect_rows(
        neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 5 = 0"), k=10)
    )

    hits = 0
    for query_id in range(0, 4500, 5):
        scores = (points * points[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        top_k = actual[2 * query_id : 2 * query_id + 10]
        ids = [vec_id for _, _, vec_id, _ in top_k]
        assert top_k == [
            (query_id, n + 1, i, pytest.approx(scores[i])) for n, i in enumerate(ids)
        ]
        assert ids == sorted(set(ids), key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:10]))
    assert hits >= 0.9 * len(actual)


def test_large_norm_outlier_does_not_degrade_list_balance_or_held_out_recall(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(60, 16))[rng.integers(0, 60, 6000)]
    points = (points + rng.normal(0, 0.1, points.shape)).astype(np.float32)
    points[1] *= 10_000
    vectors = table(spark, enumerate(points.tolist()))
    index = neighbours.build_index(vectors)
    assert (
        index.home_sizes[-1] < 10
        and index.home_sizes.max() < 4 * index.home_sizes.mean()
    )

    ratio = neighbours.calibrate(
        index, vectors.filter("vec_id % 20 = 0"), k=10, recall=0.96
    )
    held_out = np.arange(7, 6000, 20)
    queries = index.space.of_queries(pa.array(points[held_out].tolist()))
    scan_sizes = [
        index.list_sizes[probed].sum()
        for probed in index.graph.near(queries, ratio, nth=8)
    ]
    assert np.mean(scan_sizes) < 6000 / 5
    scores = points[held_out].astype(float) @ points.T
    scores[np.arange(len(held_out)), held_out] = -np.inf
    expected = {
        (n, vec_id)
        for n, row in zip(held_out, scores)
        for vec_id in np.argsort(-row)[:10]
    }
    result_df = neighbours.search(
        index, vectors.filter("vec_id % 20 = 7"), k=10, ratio=ratio
    )
    assert len(
        expected & set(collect_rows(result_df, "query_id", "vec_id"))
    ) >= 0.9 * len(expected)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [(1, [1.0, 0.0]), (2, [-2.0, 1.0]), (3, [3.0]), (3, [3.0]), (4, [3.0, 5.0])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    vectors = table(spark, [*valid, *enumerate(invalid, 10), (None, [9.0, 9.0])])
    result_df = neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id = 1 OR vec_id > 9"), k=20
    )
    assert collect_rows(result_df) == [(1, 1, 3, 3.0), (1, 2, 4, 3.0), (1, 3, 2, -2.0)]
    empty_df = neighbours.nearest_neighbours(table(spark, []), vectors, k=20)
    assert (empty_df.count(), empty_df.dtypes) == (0, result_df.dtypes)
    assert neighbours.nearest_neighbours(vectors, table(spark, []), k=20).count() == 0


def test_graph_finds_nearest_centroid_balances_clusters_and_prunes_candidates():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 8))[rng.integers(0, 20, 6000) ** 2 // 20]
    points += rng.normal(0, 0.2, points.shape)
    graph = CentroidGraph.fit(points, 150)
    candidates = list(graph.near(points, 1.1))
    assignments = np.array([centroids[0] for centroids in candidates])
    assert np.mean(assignments == graph.distances(points).argmin(axis=1)) > 0.95
    assert np.bincount(assignments).max() < 3 * 6000 / 150
    assert 1 < np.mean([len(centroids) for centroids in candidates]) < 5


def test_index_returns_same_results_after_save_and_load(spark, tmp_path):
    vectors = table(
        spark, enumerate(np.random.default_rng(2).normal(size=(400, 6)).tolist())
    )
    index = neighbours.build_index(vectors)
    queries = vectors.filter("vec_id < 30")
    index.save(f"{tmp_path}/index")
    loaded_index = neighbours.VectorIndex.load(spark, f"{tmp_path}/index")
    expected = collect_rows(neighbours.search(index, queries, k=5, ratio=1.0))
    assert len(expected) == 150
    assert (
        collect_rows(neighbours.search(loaded_index, queries, k=5, ratio=1.0))
        == expected
    )
