"""Test linear models against optimality conditions and lower bounds from their dual problems."""

import numpy as np
import pytest

from tablelearn.models import newton
from tablelearn.models.linear import LinearSetting, fit_linear
from tablelearn.models.losses import CRAMMER_SINGER, HINGE, LOGISTIC, SQUARED_HINGE
from tablelearn.models.newton import NotConvergedError
from tablelearn.runtime import small_table
from tests.support import to_pandas

SMOOTH_SETTINGS = [
    LinearSetting(loss, penalty, cost)
    for loss in (LOGISTIC, SQUARED_HINGE)
    for penalty in ("l2", "l1")
    for cost in (0.02, 100.0)
]
NONSMOOTH_SETTINGS = [LinearSetting(HINGE), LinearSetting(CRAMMER_SINGER)]
RNG = np.random.default_rng(3)
LABEL = RNG.integers(0, 3, 120)
FOLD = np.arange(120) % 3 + 1
X = np.column_stack(
    [RNG.normal(LABEL, 0.8), RNG.normal(size=120), np.ones(120), np.ones(120)]
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data whose third feature duplicates the bias, making the unpenalised Hessian singular."""
    data = [(i, *X[i, :3], "abc"[LABEL[i]], FOLD[i]) for i in range(120)]
    return small_table(
        spark, data, "id bigint, u double, v double, w double, label string, fold int"
    )


@pytest.fixture(scope="module")
def fits(rows):
    return fit_linear(
        rows,
        "id",
        ["u", "v", "w"],
        "label",
        SMOOTH_SETTINGS + NONSMOOTH_SETTINGS,
        folds=3,
    )


@pytest.mark.parametrize("setting", SMOOTH_SETTINGS, ids=str)
def test_smooth_fits_are_stationary_on_their_training_folds(fits, setting):
    for holdout_fold, model in {
        0: fits[setting].model,
        **fits[setting].fold_models,
    }.items():
        x_train = X[FOLD != holdout_fold]
        for class_index, coef in enumerate(np.array(model.weights)):
            sign = np.where(LABEL[FOLD != holdout_fold] == class_index, 1, -1)
            margin = sign * (x_train @ coef)
            slope = (
                1 / (1 + np.exp(margin))
                if setting.loss == LOGISTIC
                else 2 * np.maximum(1 - margin, 0)
            )
            neg_grad = setting.cost * (slope * sign) @ x_train
            penalty_grad = (
                coef
                if setting.penalty == "l2"
                else np.where(coef == 0, neg_grad.clip(-1, 1), np.sign(coef))
            )
            assert neg_grad == pytest.approx(
                penalty_grad, abs=1e-4 * setting.cost * len(x_train)
            )


def test_hinge_objective_is_close_to_dual_bound(fits):
    model = fits[LinearSetting(HINGE)].model
    for class_index, coef in enumerate(np.array(model.weights)):
        signed_x = X * np.where(LABEL == class_index, 1, -1)[:, None]
        dual = np.zeros(len(X))
        gram = signed_x @ signed_x.T
        for row in np.tile(np.arange(len(X)), 500):
            dual[row] = np.clip(
                dual[row] + (1 - gram[row] @ dual) / gram[row, row], 0, 1
            )
        objective = coef @ coef / 2 + np.maximum(1 - signed_x @ coef, 0).sum()
        assert model.objectives[class_index] == pytest.approx(objective)
        assert objective <= 1.003 * (dual.sum() - dual @ gram @ dual / 2)


def test_crammer_singer_objective_is_close_to_dual_bound(fits):
    model = fits[LinearSetting(CRAMMER_SINGER)].model
    coef = np.array(model.weights)
    one_hot = np.eye(3)[LABEL]

    def compute_margin_violations(w):
        scores = X @ w.T
        return 1 - one_hot + scores - (scores * one_hot).sum(axis=1, keepdims=True)

    dual = one_hot.copy()
    for row in np.tile(np.arange(len(X)), 300):
        gradient = compute_margin_violations((one_hot - dual).T @ X)[row]
        source = np.where(dual[row] > 0, gradient, np.inf).argmin()
        target = gradient.argmax()
        step = min(
            dual[row, source],
            (gradient[target] - gradient[source]) / (2 * X[row] @ X[row]),
        )
        dual[row, source] -= step
        dual[row, target] += step
    objective = (coef**2).sum() / 2 + compute_margin_violations(coef).max(axis=1).sum()
    assert model.objectives == pytest.approx([objective] * 3)
    assert objective <= 1.003 * (
        (dual * (1 - one_hot)).sum() - (((one_hot - dual).T @ X) ** 2).sum() / 2
    )


@pytest.mark.parametrize(
    ("limit", "value"), [("_MAX_STAGE_PASSES", 1), ("_LEAST_SMOOTHING", 1.0)]
)
def test_non_convergence_raises(rows, monkeypatch, limit, value):
    monkeypatch.setattr(newton, limit, value)
    with pytest.raises(NotConvergedError):
        fit_linear(rows, "id", ["u", "v", "w"], "label", [LinearSetting(HINGE)])


def test_fold_counts_match_out_of_fold_predictions(rows, fits):
    fit = fits[SMOOTH_SETTINGS[0]]
    scored = to_pandas(rows.withColumn("guess", fit.out_of_fold_prediction()))
    correct_by_fold = (scored.guess == scored.label).groupby(scored.fold)
    assert fit.fold_counts == [
        (fold, len(is_correct), is_correct.sum())
        for fold, is_correct in correct_by_fold
    ]


def test_unknown_loss_raises():
    with pytest.raises(ValueError, match="Expected a loss"):
        LinearSetting("huber")
