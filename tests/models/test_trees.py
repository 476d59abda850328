"""Tests that compare tree models with a greedy reference implementation on dense matrices."""

import io
import json
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelearn.models import blocks
from tablelearn.models.persistence import load_model
from tablelearn.models.trees import boosting, training
from tablelearn.models.trees.boosting import (
    LOGISTIC,
    SOFTMAX,
    SQUARED,
    BoostingSettings,
    fit_boosted,
    fit_boosted_early_stopping,
)
from tablelearn.models.trees.features import (
    INDICATORS,
    FeatureSpace,
    FeatureLayout,
    TreeFeatures,
)
from tablelearn.models.trees.frontier import Frontier
from tablelearn.models.trees.nodes import create_roots
from tablelearn.models.trees.splits import SplitRule
from tablelearn.runtime import small_table
from tests.support import to_pandas

SIZE = 600


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(7)
    x = np.where(rng.random(SIZE) < 0.2, np.nan, rng.integers(0, 20, SIZE))
    kind = rng.choice(np.array(["p", "q", "r", "s", None]), SIZE)
    city = np.where(rng.random(SIZE) < 0.4, 15, rng.integers(0, 30, SIZE)).astype(str)
    y = (
        np.nan_to_num(x, nan=18) / 6
        + 2 * np.isin(kind, ["p", "s"])
        + 3 * (city == "7")
        - (city == "15")
    )
    return pd.DataFrame(
        {
            "id": range(SIZE),
            "x": x,
            "kind": kind,
            "city": city,
            "y": y + rng.normal(size=SIZE),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    schema = "id bigint, x double, kind string, city string, y double"
    df = small_table(spark, table.itertuples(index=False), schema)
    return df.withColumns(
        {"won": F.col("y") > 2.5, "fold": (F.col("id") % 3 + 1).cast("int")}
    )


@pytest.fixture(scope="module")
def space(rows):
    return FeatureSpace.fit(
        rows, TreeFeatures(ordered=["x"], nominal=["kind"], indicators={"city": "City"})
    )


@pytest.fixture(scope="module")
def all_splits(table):
    """Return one boolean mask per candidate split, true for rows assigned to the left child."""
    thresholds = [
        (table.x <= cut) | (table.x.isna() & missing)
        for cut in range(-1, 20)
        for missing in (False, True)
    ]
    subsets = [
        table.kind.isin(subset)
        for size in (1, 2)
        for subset in combinations([*"pqrs", None], size)
    ]
    return np.array(
        [*thresholds, *subsets, *[table.city == city for city in table.city.unique()]]
    )


def split_gains(splits, residual, hessian, node_mask):
    child_sums = [
        (side @ residual, side @ hessian)
        for side in (splits & node_mask, ~splits & node_mask)
    ]
    gain = sum(g**2 / (h + 1) for g, h in child_sums) - (
        residual @ node_mask
    ) ** 2 / (hessian @ node_mask + 1)
    return gain * (np.minimum(child_sums[0][1], child_sums[1][1]) >= 1)


def greedy_tree(splits, residual, hessian, node_mask, depth):
    """Grow a tree greedily by maximum gain and return each row's leaf value."""
    gain = split_gains(splits, residual, hessian, node_mask)
    if depth == 0 or gain.max() <= 0:
        return node_mask * (residual @ node_mask) / (hessian @ node_mask + 1)
    best = splits[gain.argmax()]
    return sum(
        greedy_tree(splits, residual, hessian, node_mask & side, depth - 1)
        for side in (best, ~best)
    )


@pytest.mark.parametrize("loss", [SQUARED, LOGISTIC, SOFTMAX])
def test_every_boosted_split_has_maximum_gain(
    rows, table, space, all_splits, loss, monkeypatch
):
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 100)
    y = table.y.to_numpy()
    root_mask = np.ones(SIZE, bool)
    target, y_true, inverse_link, hessian_fn = {
        SQUARED: ("y", y[None], lambda s: s, np.ones_like),
        LOGISTIC: (
            "won",
            (y > 2.5)[None],
            lambda s: 1 / (1 + np.exp(-s)),
            lambda p: p * (1 - p),
        ),
        SOFTMAX: (
            (F.col("y") > 1.5).cast("int") + (F.col("y") > 3.5).cast("int"),
            np.digitize(y, [1.5, 3.5]) == np.arange(3)[:, None],
            lambda s: np.exp(s) / np.exp(s).sum(axis=0),
            lambda p: 2 * p * (1 - p),
        ),
    }[loss]
    model = fit_boosted(
        rows,
        "id",
        target,
        space,
        BoostingSettings(loss, 3, rate=0.5, max_depth=3, classes=len(y_true)),
    )
    scores = np.tile(model.base[:, None], SIZE)
    assert inverse_link(scores)[:, 0] == pytest.approx(y_true.mean(axis=1), abs=0.002)
    nodes = {
        (node.tree_no, node.node_no): node for node in model.node_table().collect()
    }

    def verify_subtree(node, residual, hessian, node_mask, depth):
        """Assert that each split has maximum gain and return each row's leaf value.

        Splits can tie, so recursion follows the model's own choice after verifying its gain.
        """
        best = split_gains(all_splits, residual, hessian, node_mask).max()
        if node.feature is None:
            assert depth == 0 or best <= 0
            return 0.5 * greedy_tree(all_splits, residual, hessian, node_mask, 0)
        if node.feature == "x":
            yes_mask = (
                (table.x <= node.threshold) | (table.x.isna() & node.missing_yes)
            ).to_numpy()
        else:
            yes_mask = (
                table.kind.isin(node.yes_levels or [])
                | ("City" + table.city == node.feature)
            ).to_numpy()
        assert depth > 0 and [
            node.gain,
            split_gains(yes_mask, residual, hessian, node_mask),
        ] == pytest.approx([best, best])
        children = [
            (nodes[node.tree_no, node.yes_child], yes_mask),
            (nodes[node.tree_no, node.no_child], ~yes_mask),
        ]
        return sum(
            verify_subtree(child, residual, hessian, node_mask & side, depth - 1)
            for child, side in children
        )

    roots = (nodes[tree_no, 0] for tree_no in range(3 * len(y_true)))
    for _ in range(3):
        scores += [
            verify_subtree(next(roots), t - p, hessian_fn(p), root_mask, 3)
            for t, p in zip(y_true, inverse_link(scores))
        ]
    predictions = np.vstack(to_pandas(model.predict(rows, "p"), "id").p).T
    assert predictions == pytest.approx(inverse_link(scores), abs=1e-7)


def test_cross_validated_boosting_matches_separate_fits_under_tight_memory_limits(
    rows, table, space, all_splits, monkeypatch
):
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 100)
    monkeypatch.setattr(boosting, "_LEVELS_PER_CHECKPOINT", 4)
    monkeypatch.setattr(training, "MAX_UNPRUNED_CELLS", 0)
    monkeypatch.setattr(training, "MAX_HISTOGRAM_CELLS", 150)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    settings = BoostingSettings(SQUARED, rounds=3, rate=1.0, max_depth=2)
    model, curve_df = fit_boosted_early_stopping(
        rows, "id", "y", space, settings, folds=3, patience=2
    )
    y, errors = table.y.to_numpy(), np.zeros((3, 2))
    for fold in range(3):
        is_train = table.id.to_numpy() % 3 != fold
        scores = np.full(SIZE, y[is_train].mean())
        for round_idx in range(3):
            scores = scores + greedy_tree(
                all_splits,
                (y - scores) * is_train,
                1.0 * is_train,
                np.ones(SIZE, bool),
                2,
            )
            errors[round_idx] += [
                np.sqrt(((y - scores)[mask] ** 2).mean()) / 3
                for mask in (~is_train, is_train)
            ]
    assert to_pandas(curve_df, "round_no")[
        ["cv_rmse", "train_rmse"]
    ].to_numpy() == pytest.approx(errors)
    assert len(model.rounds) == errors[:, 0].argmin() + 1


def test_subsampled_boosting_is_reproducible_across_partitioning_and_target_scale(
    rows, space, monkeypatch
):
    settings = BoostingSettings(
        SQUARED, rounds=2, rate=0.5, max_depth=4, row_sample=0.7, column_sample=0.6
    )
    baseline = to_pandas(
        fit_boosted(rows, "id", "y", space, settings).predict(rows, "p"), "id"
    ).p
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 100)
    scaled_model = fit_boosted(
        rows.orderBy(F.desc("id")), "id", F.col("y") * 2.0**50, space, settings
    )
    assert to_pandas(scaled_model.predict(rows, "p"), "id").p.equals(baseline * 2.0**50)


@pytest.mark.parametrize(("features", "candidates"), [(1, 1), (6, 2), (24, 8)])
def test_feature_sampling_is_uniform_with_exact_candidate_count_per_node(
    features, candidates
):
    roots = create_roots(3_000, seed=1, sums=2)
    layout = FeatureLayout([INDICATORS], [features + 1], [])
    frontier = Frontier(
        roots, np.arange(3_000), layout, SplitRule(candidates=candidates, bagging=True)
    )
    position, row = np.indices((3_000, features)).reshape(2, -1)
    ((keys, _),) = frontier.histograms(
        np.arange(1, features + 1)[None], row, position, np.ones((2, len(row)))
    )
    node_ids, codes = np.divmod(keys, features + 1)
    assert np.bincount(node_ids).tolist() == [candidates] * 3_000
    assert np.bincount(codes)[1:] / 3_000 == pytest.approx(
        candidates / features, abs=0.04
    )


def test_feature_bundling_and_caching_do_not_change_trees(spark, monkeypatch):
    exprs = [
        "id % 400 AS city",
        "id % 20 AS region",
        "id % 4 AS country",
        "int(id % 3 + 1) AS fold",
    ]
    df = spark.range(4_000).selectExpr(
        "id", *exprs, "pmod(xxhash64(id), 9) + pmod(xxhash64(id % 20), 9) AS y"
    )
    space = FeatureSpace.fit(
        df,
        TreeFeatures(indicators={name: name for name in ("country", "region", "city")}),
    )
    settings = BoostingSettings(
        SQUARED, rounds=3, rate=0.5, max_depth=2, row_sample=0.8
    )
    monkeypatch.setattr(training, "PATTERNS_PER_COMBINATION", 10**6)
    expected = fit_boosted(df, "id", "y", space, settings, folds=3)
    monkeypatch.setattr(training, "PATTERNS_PER_COMBINATION", 1)
    monkeypatch.setattr(training, "MIN_CACHED_ENTRIES", 0)
    monkeypatch.setattr(boosting, "_LEVELS_PER_CHECKPOINT", 4)
    actual = fit_boosted(df, "id", "y", space, settings, folds=3)
    np.testing.assert_equal(
        list(map(vars, actual.rounds)), list(map(vars, expected.rounds))
    )


def test_boosting_on_noise_stops_early_after_patience_rounds(rows, space):
    settings = BoostingSettings(SQUARED, rounds=50, rate=1.0, max_depth=1)
    noise = F.xxhash64("id") / 2.0**63
    model, curve_df = fit_boosted_early_stopping(
        rows, "id", noise, space, settings, folds=3, patience=2
    )
    assert curve_df.count() == len(model.rounds) + 2 < 10


@pytest.mark.parametrize(
    "values",
    [
        1.7e9 + np.arange(5_000),
        1 + np.arange(5_000) * 2.0**-52,
        np.sinh(np.linspace(-700, 700, 5_000)),
    ],
    ids=["seconds", "neighbouring doubles", "all magnitudes"],
)
def test_boosting_recovers_exact_threshold_within_bin(spark, values):
    records = [(i, value, float(i > 3_210)) for i, value in enumerate(values)] + [
        (-1, None, 1.0)
    ]
    df = small_table(spark, records, "id int, x double, y double")
    space = FeatureSpace.fit(df, TreeFeatures(["x"], max_bins=16))
    model = fit_boosted(
        df,
        "id",
        "y",
        space,
        BoostingSettings(SQUARED, rounds=1, rate=1.0, max_depth=1, l2=0.0),
    )
    assert (
        space.layout.sizes == [17]
        and values[3_210] <= model.rounds[0].high[0] < values[3_211]
    )
    assert model.predict(df, "p").filter("abs(p - y) > 1e-6").isEmpty()


def test_penalties_shrink_leaf_values_and_reject_low_gain_splits(spark):
    df = spark.range(20).withColumn("y", F.when(F.col("id") < 10, -1.0).otherwise(1.0))
    space = FeatureSpace.fit(df, TreeFeatures(["id"]))
    settings = BoostingSettings(SQUARED, 1, 1.0, max_depth=1, l2=0.0)
    split_tree, unsplit_tree = (
        fit_boosted(
            df, "id", "y", space, replace(settings, l1=4.0, min_gain=gain)
        ).rounds[0]
        for gain in (7.1, 7.2)
    )
    assert split_tree.gain[0] == pytest.approx(
        2 * 6**2 / 10
    ) and split_tree.value == pytest.approx([0, -0.6, 0.6])
    assert unsplit_tree.left.tolist() == [-1]


def test_staged_out_of_fold_predictions_match_separate_fits(rows, space):
    settings = BoostingSettings(LOGISTIC, rounds=2, rate=0.5, max_depth=1)
    holdout_df = rows.filter("fold = 2")
    stages_df = fit_boosted(
        rows, "id", "won", space, settings, folds=3
    ).stages_out_of_fold(holdout_df, "p")
    fold_model = fit_boosted(rows.filter("fold != 2"), "id", "won", space, settings)
    for round_no, actual in to_pandas(stages_df, "id").groupby("round_no"):
        assert actual.p.tolist() == pytest.approx(
            to_pandas(
                fold_model.first_rounds(round_no).predict(holdout_df, "p"), "id"
            ).p.tolist()
        )


@pytest.mark.parametrize(
    ("description", "message"),
    [
        ({"format": 2}, "format 2"),
        ({"format": 1, "model": {"class": "os.system", "fields": {}}}, "os.system"),
    ],
)
def test_load_model_rejects_unknown_formats_and_classes(
    spark, tmp_path, description, message
):
    (tmp_path / "model.json").write_text(json.dumps(description))
    with pytest.raises(ValueError, match=message):
        load_model(spark, str(tmp_path))
