"""Test that split thresholds are optimal regardless of binning, memory limits and partitioning."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelearn.models.blocks import Blocks
from tablelearn.models.trees import boosting, training
from tablelearn.models.trees.boosting import (
    LOGISTIC,
    SQUARED,
    BoostingSettings,
    fit_boosted,
    fit_boosted_grid,
)
from tablelearn.models.trees.features import FeatureSpace, TreeFeatures
from tablelearn.models.trees.splits import SplitRule
from tablelearn.runtime import small_table
from tests.support import to_pandas, pairwise_auc

SIZE = 3_000
COLUMNS = ["smooth", "gappy", "narrow"]
STUMP = BoostingSettings(SQUARED, rounds=1, rate=1.0, max_depth=1, l2=0.0)
# A nonzero tie tolerance disables the convex hull search for all columns.
BOTH_SEARCHES = pytest.mark.parametrize(
    "stump", [STUMP, replace(STUMP, ties=1e-12)], ids=["hull", "bins"]
)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    normal = rng.normal(size=SIZE)
    skewed = np.exp(rng.normal(size=SIZE) * 20)
    sparse = np.where(
        rng.random(SIZE) < 0.2,
        np.nan,
        np.where(rng.random(SIZE) < 0.4, 0, rng.random(SIZE)),
    )
    y = (
        np.sin(3 * normal)
        + np.isnan(sparse)
        + 9 * (skewed < np.sort(skewed)[12])
        + rng.normal(size=SIZE)
    )
    data = {
        "id": range(SIZE),
        "smooth": normal,
        "gappy": sparse,
        "narrow": skewed,
        "y": y,
        "won": y > 0.5,
    }
    return pd.DataFrame(data).assign(
        fold=lambda pdf: pdf.id % 3 + 1, kind=rng.choice(list("abcd"), SIZE)
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    schema = "id bigint, smooth double, gappy double, narrow double, y double, won boolean, fold int, kind string"
    return small_table(spark, table.itertuples(index=False), schema)


@pytest.fixture(scope="module")
def coarse(rows):
    return FeatureSpace.fit(rows, TreeFeatures(COLUMNS, max_bins=4))


def best_gain(values, residual, hessian, rule):
    """Return the maximum gain over all features and thresholds, trying missing values on both sides."""
    max_gain = 0.0
    sums = np.array([residual, hessian])
    for feature in values:
        order = np.argsort(feature)[: np.isfinite(feature).sum()]
        prefix_sums = sums[:, order].cumsum(axis=1)[
            :, np.diff(feature[order], append=np.inf) > 0
        ]
        for left_sums in (
            prefix_sums,
            prefix_sums + sums[:, np.isnan(feature)].sum(axis=1, keepdims=True),
        ):
            max_gain = max(
                max_gain,
                rule.gain(left_sums, sums.sum(axis=1, keepdims=True)).max(initial=0),
            )
    return max_gain


@pytest.mark.parametrize(("loss", "max_cells"), [(SQUARED, 1_000_000), (LOGISTIC, 200)])
def test_splits_match_exhaustive_search(
    rows, table, coarse, monkeypatch, loss, max_cells
):
    monkeypatch.setattr(training, "MAX_HISTOGRAM_CELLS", max_cells)
    monkeypatch.setattr(training, "LEVELS_PER_STORE", 1)
    monkeypatch.setattr(training, "MIN_CACHED_ENTRIES", 0)
    params = BoostingSettings(
        loss, rounds=2, rate=0.5, max_depth=3, l1=0.5, min_child_weight=3.0
    )
    target = "y" if loss == SQUARED else "won"
    rule = SplitRule(min_child_weight=3.0, l2=1.0, l1=0.5)
    model = fit_boosted(rows, "id", target, coarse, params)
    values = table[COLUMNS].to_numpy().T
    scores = np.full(SIZE, model.base[0])
    for nodes in model.rounds:
        predicted = scores if loss == SQUARED else 1 / (1 + np.exp(-scores))
        hessian = np.ones(SIZE) if loss == SQUARED else predicted * (1 - predicted)
        residual = table[target].to_numpy() - predicted
        node_ids = np.zeros(SIZE, int)
        for node in np.flatnonzero(nodes.depth < 3):
            mask = node_ids == node
            feature = np.nan_to_num(
                values[nodes.column[node]], nan=-np.inf, neginf=-np.inf
            )
            assert nodes.gain[node] == pytest.approx(
                best_gain(values[:, mask], residual[mask], hessian[mask], rule)
            )
            if nodes.left[node] >= 0:
                node_ids[mask] = (
                    nodes.left[node]
                    + ((feature < nodes.low[node]) | (feature > nodes.high[node]))[mask]
                )
                assert nodes.sums[nodes.left[node], 0] == pytest.approx(
                    residual[node_ids == nodes.left[node]].sum()
                )
        scores = scores + nodes.value[node_ids]


def test_caching_and_checkpointing_do_not_change_trees(rows, monkeypatch):
    space = FeatureSpace.fit(rows, TreeFeatures(COLUMNS, max_bins=SIZE))
    params = replace(STUMP, rounds=5, max_depth=3)

    def fit_trees():
        return list(
            map(vars, fit_boosted(rows, "id", "y", space, params, folds=3).rounds)
        )

    expected = fit_trees()
    monkeypatch.setattr(boosting, "_REPEATED_LEVELS", 6)
    monkeypatch.setattr(boosting, "_LEVELS_PER_CHECKPOINT", 9)
    np.testing.assert_equal(fit_trees(), expected)
    monkeypatch.setattr(training, "MIN_CACHED_ENTRIES", 0)
    monkeypatch.setattr(training, "LEVELS_PER_STORE", 2)
    np.testing.assert_equal(fit_trees(), expected)


@BOTH_SEARCHES
def test_finds_best_split_inside_a_bin(spark, stump):
    # The ten high and ten low targets share a bin and cancel out in its sum.
    target_expr = (
        "CASE WHEN id < 10 THEN 95 WHEN id < 20 THEN -95 ELSE int(id >= 20480) END AS y"
    )
    rows = spark.range(40_960).selectExpr("id", target_expr)
    model = fit_boosted(
        rows, "id", "y", FeatureSpace.fit(rows, TreeFeatures(["id"])), stump
    )
    assert model.rounds[0].high[0] == 9.5


@BOTH_SEARCHES
def test_pure_node_skips_exhaustive_search(spark, monkeypatch, stump):
    monkeypatch.setattr(training, "MAX_HISTOGRAM_CELLS", 5_000)
    rows = spark.range(100_000).selectExpr("id", "id >= 50000 AS y")
    space = FeatureSpace.fit(rows, TreeFeatures(["id"]))
    with patch.object(
        Blocks, "aggregate", autospec=True, side_effect=Blocks.aggregate
    ) as aggregate_spy:
        model = fit_boosted(
            rows, "id", "y", space, replace(stump, loss=LOGISTIC, max_depth=2)
        )
    assert (
        model.rounds[0].left.tolist() == [1, -1, -1] and aggregate_spy.call_count <= 5
    )


def test_close_values_are_not_split_and_ties_prefer_first_column_and_lower_left_weight(
    spark,
):
    data = [
        (0, 1.0, 6.0),
        (1, 1.0 + 1e-9, 0.0),
        (2, 2.0, 0.0),
        (3, 3.0, 0.0),
        (4, 3.0 + 1e-9, 6.0 + 1e-11),
    ]
    rows = small_table(spark, data, "id int, x double, y double").selectExpr(
        "*", "x AS again"
    )
    space = FeatureSpace.fit(rows, TreeFeatures(["x", "again"], max_bins=2))
    exact, tolerant = (
        fit_boosted(rows, "id", "y", space, replace(STUMP, min_gap=tol, ties=tol))
        for tol in (0, 1e-6)
    )
    assert 3 < exact.rounds[0].high[0] < 3 + 1e-9
    assert (tolerant.rounds[0].column[0], tolerant.rounds[0].high[0]) == (
        0,
        pytest.approx(1.5),
    )


def test_rejects_rows_outside_fitted_bins(rows):
    with pytest.raises(Exception, match="must be fitted on all the rows"):
        fit_boosted(
            rows,
            "id",
            "y",
            FeatureSpace.fit(rows.filter("id < 9"), TreeFeatures(["smooth"])),
            STUMP,
        )


WEIGHTS = st.integers(1, 4)
PENALTIES = st.integers(0, 3)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(-9, 9), WEIGHTS), min_size=3, max_size=8),
    st.builds(
        SplitRule,
        min_child_weight=WEIGHTS,
        l2=PENALTIES,
        l1=PENALTIES,
        bagging=st.booleans(),
    ),
)
def test_split_gain_within_bin_does_not_exceed_upper_bound(entries, rule):
    target, weight = np.array(entries, float).T
    target = target % (weight + 1) if rule.bagging else target
    sums = np.array([target, weight, target**2 / weight])
    totals = sums.sum(axis=1, keepdims=True)
    bin_sums = sums[:, 1:-1].sum(axis=1, keepdims=True)
    assert (
        rule.gain(sums[:, :-1].cumsum(axis=1), totals).max()
        <= rule.most_gain(sums[:, :1], bin_sums, totals)[0]
    )


def test_grid_search_packs_rows_once_and_matches_separate_fits(rows):
    space = FeatureSpace.fit(rows, TreeFeatures(COLUMNS, nominal=["kind"]))
    baseline = BoostingSettings(
        LOGISTIC, rounds=2, rate=0.5, max_depth=3, row_sample=0.8, column_sample=0.5
    )
    grid = [
        baseline,
        replace(
            baseline,
            rate=0.3,
            max_depth=2,
            l1=3.0,
            l2=5.0,
            min_gain=2.0,
            min_child_weight=9.0,
        ),
    ]
    with patch.object(
        boosting, "TreeTrainer", wraps=boosting.TreeTrainer
    ) as trainer_spy:
        models, auc_curves = fit_boosted_grid(rows, "id", "won", space, grid, folds=3)
    assert trainer_spy.call_count == 1
    for model, params, curve in zip(models, grid, auc_curves):
        expected_model = fit_boosted(rows, "id", "won", space, params, folds=3)
        np.testing.assert_equal(
            list(map(vars, model.rounds)), list(map(vars, expected_model.rounds))
        )
        groups = to_pandas(expected_model.stages_out_of_fold(rows, "p")).groupby(
            ["round_no", "fold"]
        )
        assert curve == pytest.approx(
            np.reshape(
                [pairwise_auc(pdf.p, pdf.won) for _, pdf in groups], (2, 3)
            ).mean(1)
        )
    with pytest.raises(ValueError, match="agree in their row_sample"):
        fit_boosted_grid(
            rows,
            "id",
            "won",
            space,
            [baseline, replace(baseline, row_sample=1.0)],
            folds=3,
        )


def test_auc_is_exact_across_checkpoints_without_rescoring_packed_rows(
    rows, monkeypatch
):
    monkeypatch.setattr(training, "MIN_CACHED_ENTRIES", 0)
    monkeypatch.setattr(boosting, "_LEVELS_PER_CHECKPOINT", 4)
    space = FeatureSpace.fit(rows, TreeFeatures(COLUMNS, max_bins=SIZE))
    params = BoostingSettings(LOGISTIC, rounds=3, rate=0.5, max_depth=2, row_sample=0.8)
    with patch.object(Blocks, "to_rows", side_effect=AssertionError):
        model, curve = boosting.fit_boosted_early_stopping(
            rows, "id", "won", space, params, 3, 3, boosting.AUC
        )
    groups = to_pandas(model.stages_out_of_fold(rows, "p")).groupby(
        ["round_no", "fold"]
    )
    expected = np.reshape(
        [pairwise_auc(pdf.p, pdf.won) for _, pdf in groups], (-1, 3)
    ).mean(axis=1)
    assert len(expected) > 1
    assert to_pandas(curve, "round_no").cv_auc[
        : len(expected)
    ].tolist() == pytest.approx(expected, abs=1e-12)
