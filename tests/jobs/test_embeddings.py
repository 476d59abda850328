import numpy as np
import pytest

from tablelearn.models import approximate_neighbours as approximate
from tablelearn.models import neighbour_cells
from tablelearn.models.approximate_neighbours import approximate_neighbours
from tablelearn.models.newton import NotConvergedError
from tablelearn.plans import embeddings
from tablelearn.runtime import small_table
from tests.support import to_pandas


def test_approximate_knn_is_within_tolerance_of_exact_knn(spark, input_dir, db):
    valid_df = db.sql(
        "SELECT * FROM embeddings WHERE label IS NOT NULL"
        " AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64 ORDER BY vec_id"
    ).df()
    vectors = np.vstack(valid_df.embedding).astype(float)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        np.full(len(vectors), np.inf)
    )

    result = to_pandas(
        embeddings.approx_knn_neighbours(spark, input_dir),
        "vec_id",
        "distance",
        "neighbour_id",
    )
    query_idx, neighbour_idx = (
        valid_df.vec_id.searchsorted(result[name])
        for name in ("vec_id", "neighbour_id")
    )
    assert result.neighbour_no.tolist() == list(range(1, 11)) * len(valid_df)
    assert not result.duplicated(["vec_id", "neighbour_id"]).any()
    np.testing.assert_allclose(
        result.distance, distances[query_idx, neighbour_idx], atol=1e-9
    )
    assert result.distance.sum() <= 1.05 * np.sort(distances)[:, :10].sum()
    is_true_neighbour = result.distance <= np.sort(distances)[query_idx, 9] + 1e-9
    assert is_true_neighbour.mean() >= 0.9
    majority_labels = [
        np.bincount(labels).argmax()
        for labels in valid_df.label.to_numpy()[neighbour_idx].reshape(-1, 10)
    ]
    assert result.predicted.tolist() == np.repeat(majority_labels, 10).tolist()


def test_search_converges_to_error_bound_or_raises(spark):
    vectors = np.random.default_rng(1).normal(size=(1_000, 32))
    df = small_table(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors)],
        "id int, v array<double>, y int",
    )
    with pytest.raises(NotConvergedError):
        approximate_neighbours(df, "id", "v", "y", k=5, max_excess=0.004, max_sweeps=1)
    result = to_pandas(
        approximate_neighbours(df, "id", "v", "y", k=5, max_excess=0.004)
    )
    assert (
        result.distance.sum()
        <= 1.004
        * np.sort(np.linalg.norm(vectors[:, None] - vectors, axis=2))[:, 1:6].sum()
    )


def test_neighbour_joins_reach_min_recall_despite_many_duplicate_vectors(
    spark, no_broadcast
):
    vectors = np.random.default_rng(2).normal(size=(3_000, 48))
    vectors[1::3] = 5
    df = small_table(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors)],
        "id int, v array<double>, y int",
    )
    with pytest.raises(NotConvergedError):
        approximate_neighbours(
            df, "id", "v", "y", k=10, max_excess=1.0, max_sweeps=1, min_recall=0.97
        )
    neighbours = approximate_neighbours(
        df, "id", "v", "y", k=10, max_excess=1.0, max_sweeps=3, min_recall=0.97
    )
    result = to_pandas(neighbours.filter("id % 100 = 0"))
    kth_distances = np.sort(np.linalg.norm(vectors[::100, None] - vectors, axis=2))[
        :, 10
    ]
    assert (result.distance <= kth_distances[result.id // 100] + 1e-9).mean() >= 0.97


def test_single_index_search_recovers_recall_when_dense_cluster_spans_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(approximate, "MAX_BLOCK_VECTORS", 1)
    monkeypatch.setattr(neighbour_cells, "MAX_SHARD_VECTORS", 500)
    vectors = np.random.default_rng(3).normal(size=(6_000, 48))
    vectors[1::8] = 5 + 1e-3 * vectors[1::8]
    vectors[2::50] = -5
    df = small_table(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors)],
        "id int, v array<double>, y int",
    )
    result = to_pandas(approximate_neighbours(df, "id", "v", "y", k=5, max_sweeps=2))
    assert (
        len(result)
        == len(result.drop_duplicates(["id", "neighbour_id"]))
        == 5 * len(vectors)
    )
    assert (result.id != result.neighbour_id).all()
    np.testing.assert_allclose(
        result.distance,
        np.linalg.norm(vectors[result.id] - vectors[result.neighbour_id], axis=1),
    )
    kth_distances = np.array(
        [
            np.sort(np.linalg.norm(vectors - vector, axis=1))[5]
            for vector in vectors[::13]
        ]
    )
    sample = result[result.id % 13 == 0]
    assert (sample.distance <= kth_distances[sample.id // 13] + 1e-9).mean() >= 0.9
