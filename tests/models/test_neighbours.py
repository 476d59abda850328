import numpy as np
import pytest

from tablelearn.models import neighbours
from tablelearn.models.approximate_neighbours import approximate_neighbours
from tablelearn.models.neighbours import NeighbourVotes
from tablelearn.models.tiling import Tiling
from tablelearn.runtime import small_table
from tests.support import assert_same_rows, executed_plans, to_pandas

SCHEMA = "x double, y double, label string, fold int"


def test_votes_match_brute_force_with_clusters_ties_and_outliers(spark):
    rng = np.random.default_rng(4)
    points = np.vstack(
        [
            np.zeros((1_000, 2)),
            rng.normal(0.3, 1e-9, (700, 2)),
            rng.integers(-8, 8, (700, 2)) / 8,
            rng.standard_cauchy((600, 2)),
        ]
    )
    labels = rng.choice(["a", "b", "c"], len(points))
    folds = rng.integers(1, 4, len(points))
    train = small_table(spark, zip(*points.T, labels, folds), SCHEMA)
    distant_cluster = [(x, y, None, None) for x, y in rng.normal(50, 0.1, (1_500, 2))]
    queries = train.unionByName(small_table(spark, distant_cluster, SCHEMA))
    votes = NeighbourVotes.search(train, queries, ["x", "y"], "label", max_k=7)
    for k in (1, 7):
        predictions = to_pandas(votes.classify(queries, k))
        assert len(predictions) == len(points) + len(distant_cluster)
        for row in predictions.itertuples():
            squared_distances = ((points - [row.x, row.y]) ** 2).sum(axis=1)[
                folds != row.fold
            ]
            neighbour_labels = labels[folds != row.fold][
                squared_distances <= np.sort(squared_distances)[k - 1]
            ]
            classes, counts = np.unique(neighbour_labels, return_counts=True)
            assert (row.predicted, row.votes, row.voters) == (
                classes[counts.argmax()],
                counts.max(),
                counts.sum(),
            )


@pytest.mark.parametrize(
    ("train", "expected"),
    [([], (None, 0, 0)), ([(0.0, 0.0, "b", None), (9.0, 9.0, "a", None)], ("a", 1, 2))],
)
def test_all_training_rows_vote_when_fewer_than_k(spark, train, expected):
    query = small_table(spark, [(1.0, 1.0, None, None)], SCHEMA)
    votes = NeighbourVotes.search(
        small_table(spark, train, SCHEMA), query, ["x", "y"], "label", max_k=5
    )
    assert_same_rows(
        votes.classify(query, 5).select("predicted", "votes", "voters"), [expected]
    )


def test_partition_count_scales_with_neighbour_count(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_TASK_NEIGHBOURS", 100)
    # Pairs of nearby points in different folds. Every third pair has mismatched labels.
    data = [
        (i // 2 + i % 2 / 8, 0.0, "b" if i % 6 == 0 else "a", 1 + i % 2)
        for i in range(300)
    ]
    train = small_table(spark, data, SCHEMA)
    votes = NeighbourVotes.search(train, train, ["x", "y"], "label", max_k=3)
    assert votes.outcomes.rdd.getNumPartitions() == 9
    assert votes.cross_validate(train)[1] == [(1, 150, 100), (2, 150, 100)]


def test_votes_are_counted_without_exploding_neighbours(spark):
    data = [
        (1.0, "b"),
        (-2.0, "a"),
        (2.0, "c"),
        (3.0, "c"),
        (3.0, "c"),
        (1e200, "a"),
        (-1e200, "b"),
    ]
    train = small_table(spark, [(x, 0.0, label, 1) for x, label in data], SCHEMA)
    queries = small_table(
        spark,
        [(0.0, 0.0, None, None), (-0.0, 0.0, None, None), (0.0, 0.0, None, 1)],
        SCHEMA,
    )
    with executed_plans(spark) as plans:
        votes = NeighbourVotes.search(train, queries, ["x", "y"], "label", max_k=9)
    expected_outcomes = [
        (1, 1, "b", 1, 1),
        (2, 3, "a", 1, 3),
        (4, 5, "c", 3, 5),
        (6, 9, "c", 3, 7),
    ]
    assert_same_rows(
        votes.outcomes, [(0.0, 0.0, None, *outcome) for outcome in expected_outcomes]
    )
    assert not any("inline" in plan or "Window" in plan for plan in plans)


def test_tiles_stay_small_when_most_points_share_a_coordinate():
    points = np.random.default_rng(5).random((5_000, 2)) * [1, 1e-6]
    points[:4_500, 0] = 0
    assert np.bincount(Tiling(points, 100).home(points)).max() <= 100


@pytest.mark.parametrize("count", [1, 3])
def test_approximate_neighbours_returns_all_pairs_with_fewer_than_k_vectors(
    spark, count
):
    df = small_table(
        spark,
        [(n, [float(n * n), 0.0], n) for n in range(count)],
        "id int, v array<double>, label int",
    )
    actual = approximate_neighbours(df, "id", "v", "label", k=5).select(
        "id", "neighbour_id", "distance"
    )
    assert_same_rows(
        actual,
        [
            (a, b, float(abs(a * a - b * b)))
            for a in range(count)
            for b in range(count)
            if a != b
        ],
    )
