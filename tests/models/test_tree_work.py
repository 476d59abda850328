"""Tests that tree training and prediction skip work that cannot affect the result."""

from unittest.mock import patch

import numpy as np
import pytest

from tablelearn.models.arrays import group_by_key
from tablelearn.models.trees import boosting
from tablelearn.models.trees.features import (
    INDICATORS,
    FeatureSpace,
    FeatureLayout,
    TreeFeatures,
)
from tablelearn.models.trees.frontier import Frontier
from tablelearn.models.trees.gradients import SQUARED, add_rounds
from tablelearn.models.trees.nodes import create_roots
from tablelearn.models.trees.splits import SplitRule, sum_by_key
from tests.support import assert_same_rows


def test_out_of_fold_prediction_traverses_only_own_fold_trees(spark, monkeypatch):
    traversal_count = spark.sparkContext.accumulator(0)

    def add_rounds_spy(scores, values, rounds):
        traversal_count.add(scores.size * len(rounds))
        return add_rounds(scores, values, rounds)

    df = spark.range(30).selectExpr("id", "int(id % 3 + 1) AS fold")
    stumps = create_roots(4, seed=0, sums=2)
    stumps.value, space = np.arange(4.0), FeatureSpace.fit(df, TreeFeatures(["id"]))
    model = boosting.BoostedModel(
        space, SQUARED, 10 * np.arange(4.0)[:, None], [stumps, stumps]
    )
    monkeypatch.setattr(boosting, "add_rounds", add_rounds_spy)
    predictions_df = model.predict_out_of_fold(df, "p").select("id", "p")
    assert_same_rows(predictions_df, [(i, 12.0 * (i % 3 + 1)) for i in range(30)])
    assert traversal_count.value == 30 * 2


def test_large_leaves_rank_each_indicator_once_and_match_small_leaves():
    layout = FeatureLayout([INDICATORS] * 2, [5, 9], [])
    rule = SplitRule(candidates=4, bagging=True)
    frontier = Frontier(create_roots(3, seed=1, sums=2), np.arange(3), layout, rule)
    codes, (position, row) = (
        np.array([np.arange(9) % 5, np.arange(9)]),
        np.indices((3, 9)).reshape(2, -1)[:, 1:],
    )
    ((keys, sums),) = frontier.histograms(codes, row, position, np.ones((2, 26)), [1])
    with patch.object(frontier, "_rank", wraps=frontier._rank) as rank_spy:
        actual = frontier.histograms(
            codes, row.repeat(50), position.repeat(50), np.ones((2, 26 * 50)), [1]
        )
    np.testing.assert_equal(actual, [(keys, 50 * sums)])
    assert len(keys) and [call.args[1].size for call in rank_spy.call_args_list] == [9]


def test_tie_breaking_considers_only_max_gain_indicators():
    nodes = create_roots(1, seed=1, sums=2)
    sums = np.array([np.arange(100.0) % 7, np.ones(100)])
    sums[0, [0, 40, 60, 99]] = 90, 50, 50, 70
    nodes.sums[0] = sums.sum(axis=1)
    frontier = Frontier(
        nodes, np.arange(1), FeatureLayout([INDICATORS], [100], []), SplitRule()
    )
    with patch.object(frontier, "_winners", wraps=frontier._winners) as winners_spy:
        pruned_histogram = frontier.prune(0, (np.arange(100), sums), unfinished=(1, 99))
    np.testing.assert_equal(
        pruned_histogram, (np.array([1, 40, 99]), sums[:, [1, 40, 99]])
    )
    assert len(winners_spy.call_args.args[0]) == 2


@pytest.mark.parametrize("size", [0, 1, 1_000])
@pytest.mark.parametrize("step", [1, 2**47, 2**48, 2**57])
def test_group_by_key_matches_stable_sort_for_any_key_magnitude(size, step):
    keys = np.random.default_rng(1).integers(-63, 64, size) * step
    expected = np.argsort(keys, kind="stable"), *np.unique(keys, return_counts=True)
    np.testing.assert_equal(group_by_key(keys), expected)


def test_sparse_histograms_are_summed_in_row_order_without_argsort():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 50, 1_000) * 10**6
    sums = rng.random((2, 1_000))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    with patch.multiple(np, unique=None, argsort=None):
        actual = sum_by_key(keys, sums)
    np.testing.assert_equal(
        actual,
        (unique_keys, np.array([np.bincount(inverse, weights) for weights in sums])),
    )


def test_feature_sampling_is_skipped_when_all_features_are_used():
    nodes = create_roots(1, seed=1, sums=2)
    sums = np.array([[0.0, 9.0, 1.0], [1.0, 1.0, 1.0]])
    nodes.sums[0] = sums.sum(axis=1)
    with patch("tablelearn.models.trees.frontier.scramble", None):
        frontier = Frontier(
            nodes, np.arange(1), FeatureLayout([INDICATORS], [4], []), SplitRule()
        )
        histograms = frontier.histograms(
            np.array([[1, 2, 3]]), np.arange(3), np.zeros(3, int), sums
        )
        frontier.split(frontier.shortlist(histograms))
    assert (nodes.low[0], nodes.high[0]) == (2, 2)
