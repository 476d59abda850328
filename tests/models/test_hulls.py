"""Test that convex hull pruning of the sort column within row ranges never discards the best threshold."""

from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelearn.models import blocks
from tablelearn.models.trees import boosting
from tablelearn.models.trees.boosting import SQUARED, BoostingSettings, fit_boosted
from tablelearn.models.trees.features import (
    MISSING,
    ORDERED,
    FeatureSpace,
    FeatureLayout,
    TreeFeatures,
)
from tablelearn.models.trees.hulls import (
    prune_to_hull,
    concat_profiles,
    build_pruned_profile,
    build_value_profile,
)
from tablelearn.models.trees.splits import SplitRule
from tablelearn.models.trees.thresholds import BoundarySplits


def make_layout(values, num_bins):
    chunks = np.array_split(np.unique(values[values > MISSING]), num_bins)
    bins = np.array(
        [
            [MISSING, MISSING, 1],
            *([chunk[0], chunk[-1], len(chunk)] for chunk in chunks if len(chunk)),
        ]
    )
    return FeatureLayout([ORDERED], [len(bins)], [bins])


def make_cells(values, leaf, sums):
    return build_value_profile(0, values, (leaf, np.arange(len(values)), sums))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(0, 2**32),
    st.builds(
        SplitRule,
        min_child_weight=st.integers(1, 40),
        l2=st.integers(0, 3),
        l1=st.integers(0, 3),
    ),
)
def test_hull_pruning_preserves_best_splits_for_any_range_partitioning(seed, rule):
    rng, size = np.random.default_rng(seed), 400
    values = np.sort(
        np.where(
            rng.random(size) < rng.choice([0, 0.2]), MISSING, rng.integers(0, 150, size)
        )
    )
    leaf = rng.integers(0, 3, size)
    sums = rng.integers([[-9], [1]], [[10], [4]], (2, size)).astype(float)
    layout = make_layout(values, size)
    totals = np.array([np.bincount(leaf, statistic) for statistic in sums])

    def prune(cells):
        return prune_to_hull(cells, rule.min_child_weight, layout)

    bounds = pairwise(np.unique([0, *rng.integers(0, size, 4), size]))
    hulls = [
        prune(make_cells(values[start:end], leaf[start:end], sums[:, start:end]))
        for start, end in bounds
    ]
    pruned = prune(concat_profiles([prune(concat_profiles(hulls[:2])), *hulls[2:]]))
    full = make_cells(values, leaf, sums)
    assert len(pruned.leaf) < len(full.leaf)
    np.testing.assert_equal(
        *(
            BoundarySplits(cells, cells.leaf, totals, rule).offers()
            for cells in (pruned, full)
        )
    )


def test_pruned_profile_stays_small_even_if_all_values_are_hull_vertices():
    values = np.arange(200_000.0)
    leaf = np.zeros(200_000, int)
    noisy, smooth = (
        prune_to_hull(
            make_cells(values, leaf, [target, np.ones(len(leaf))]),
            1,
            make_layout(values, 100),
        )
        for target in (np.random.default_rng(0).integers(-9, 10, len(leaf)), values)
    )
    assert len(noisy.leaf) < 50 and (noisy.unsettled == 1).all()
    assert len(smooth.leaf) == 102 and (smooth.unsettled[1:-1] == 2_000).all()
    assert smooth.sums.sum(axis=1).tolist() == [values.sum(), len(values)]


@pytest.mark.parametrize("min_child_weight", [1, 50, 10**6])
def test_prefiltering_boundaries_preserves_hull_vertices(min_child_weight):
    rng, size = np.random.default_rng(3), 20_000
    values = np.sort(
        np.where(rng.random(size) < 0.1, MISSING, rng.integers(0, 9_000, size))
    )
    leaf = rng.choice([0, 1, 3], size)
    sums = rng.integers([[-9], [1]], [[10], [4]], (2, size)).astype(float)
    leaf[5_000] = 4
    full = make_cells(values, leaf, sums)
    layout = make_layout(values, size)
    pruned = build_pruned_profile(
        0, values, (leaf, np.arange(size), sums), min_child_weight
    )
    assert (len(pruned.leaf) < len(full.leaf) / 5) == (min_child_weight < size)
    np.testing.assert_equal(
        *(
            tuple(prune_to_hull(cells, min_child_weight, layout))
            for cells in (pruned, full)
        )
    )


def test_empty_range_produces_empty_profile():
    values, empty = np.arange(3.0), np.empty(0, int)
    cells = prune_to_hull(
        build_value_profile(0, values, (empty, empty, np.empty((2, 0)))),
        1,
        make_layout(values, 2),
    )
    assert concat_profiles([cells, cells]).sums.shape == (2, 0)


@pytest.mark.parametrize("noise", [1, 0])
def test_trees_match_one_bin_per_value_regardless_of_merge_fan_in(
    spark, monkeypatch, noise
):
    # A third of the rows share one value, so that value spans multiple partitions.
    x_expr = "CASE WHEN id % 3 = 0 THEN 1000 WHEN id % 11 > 0 THEN id END AS x"
    df = spark.range(3_000).selectExpr(
        "id", x_expr, f"coalesce(x, 0) / 300 + {noise} * pmod(xxhash64(id), 100) AS y"
    )
    params = BoostingSettings(SQUARED, rounds=1, rate=1.0, max_depth=2)
    fine, coarse = (
        FeatureSpace.fit(df, TreeFeatures(["x"], max_bins=num_bins))
        for num_bins in (3_000, 64)
    )
    expected = fit_boosted(df, "id", "y", fine, params)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 1)
    with patch.object(
        blocks.Blocks, "aggregate", autospec=True, side_effect=blocks.Blocks.aggregate
    ) as aggregate_spy:
        model = fit_boosted(df, "id", "y", coarse, params)
    np.testing.assert_equal(vars(model.rounds[0]), vars(expected.rounds[0]))
    # Expect one pass for the base score and one per tree level, unless every value is a hull vertex.
    assert (aggregate_spy.call_count == 1 + params.max_depth) == bool(noise)
