import numpy as np
import pytest

from tablelearn.plans import darts
from tablelearn.sources.outputs import read_output
from tests.support import to_pandas

LOSSES = {
    darts.darts_svm_hinge: lambda margin: np.maximum(1 - margin, 0),
    darts.darts_svm_squared_hinge: lambda margin: np.maximum(1 - margin, 0) ** 2,
    darts.darts_logistic_one_vs_rest: lambda margin: np.logaddexp(0, -margin),
}


@pytest.fixture(scope="module")
def throws(db):
    return db.sql(
        "SELECT *, sqrt(x_coord ** 2 + y_coord ** 2) AS d, 1 AS one FROM dart_throws"
        " WHERE isfinite(x_coord) AND isfinite(y_coord) AND (split = 'test' OR competitor IS NOT NULL)"
        " ORDER BY throw_id"
    ).df()


def class_scores(throws, model):
    return (
        throws[["x_coord", "y_coord", "d", "one"]].to_numpy()
        @ model[["w_x", "w_y", "w_dist", "bias"]].to_numpy().T
    )


def assert_reported_accuracy(model, throws):
    test = throws[throws.split == "test"].dropna(subset="competitor")
    is_correct = (
        model.competitor.to_numpy()[class_scores(test, model).argmax(axis=1)]
        == test.competitor
    )
    assert model.test_accuracy.tolist() == pytest.approx(
        [is_correct.mean()] * len(model)
    )


@pytest.mark.parametrize("job", LOSSES)
def test_one_vs_rest_objective_matches_reported_weights(spark, input_dir, throws, job):
    train = throws[throws.split == "train"]
    result = to_pandas(job(spark, input_dir, cost=2.0), "competitor")
    for penalty, model in (
        result.groupby("penalty") if "penalty" in result else [("l2", result)]
    ):
        weights = model[["w_x", "w_y", "w_dist", "bias"]].to_numpy()
        sign = np.where(
            train.competitor.to_numpy()[:, None] == model.competitor.to_numpy(), 1, -1
        )
        penalty_term = (np.abs(weights) if penalty == "l1" else weights**2 / 2).sum(
            axis=1
        )
        loss = LOSSES[job](sign * class_scores(train, model)).sum(axis=0)
        np.testing.assert_allclose(model.objective, penalty_term + 2 * loss)
        assert_reported_accuracy(model, throws)


def test_crammer_singer_svm_classifies_competitors(spark, input_dir, throws):
    model = to_pandas(darts.darts_svm_crammer_singer(spark, input_dir), "competitor")
    assert_reported_accuracy(model, throws)
    assert model.objective.nunique() == 1 and model.test_accuracy[0] > 0.6


def test_svm_grid_search_saves_predictions_for_first_best_params(
    spark, tiny_input_dir, tmp_path
):
    grid = to_pandas(
        darts.darts_svm_grid_search(spark, tiny_input_dir, str(tmp_path)),
        "svm_type",
        "cost",
    )
    assert grid.param_id.tolist() == list(range(1, 36)) and np.flatnonzero(
        grid.is_best
    ) == [grid.score.argmax()]
    oof_preds = to_pandas(read_output(spark, str(tmp_path), "out_of_fold_predictions"))
    assert (oof_preds.predicted == oof_preds.competitor).groupby(
        oof_preds.fold
    ).mean().mean() == pytest.approx(grid.score.max())


def test_stacked_accuracy_is_comparable_to_best_base_model(
    spark, input_dir, throws, tmp_path
):
    result = to_pandas(
        darts.classify_darts_stacked(spark, input_dir, str(tmp_path)), "throw_id"
    )
    train = throws[throws.split == "train"]
    test = throws[throws.split == "test"]
    assert result.throw_id.tolist() == test.throw_id.tolist()
    for x, y, predicted in zip(test.x_coord, test.y_coord, result.pred_knn):
        sq_distances = (train.x_coord - x) ** 2 + (train.y_coord - y) ** 2
        assert (
            predicted
            == train.competitor[
                sq_distances <= np.sort(sq_distances)[result.best_k[0] - 1]
            ].mode()[0]
        )
    reported = (
        to_pandas(read_output(spark, str(tmp_path), "test_accuracy"))
        .set_index("model")
        .accuracy
    )
    labelled = result.dropna(subset="competitor")
    for model, score in reported.items():
        assert score == pytest.approx((labelled[model] == labelled.competitor).mean())
    assert (
        reported["pred_svm"] > 0.5 and reported["pred_stacked"] >= reported.max() - 0.03
    )


def test_meta_grid_search_covers_all_param_combinations(spark, tiny_input_dir):
    grid = to_pandas(
        darts.darts_meta_grid_search(spark, tiny_input_dir), "logistic_type", "cost"
    )
    assert grid.param_id.tolist() == list(range(1, 19)) and np.flatnonzero(
        grid.is_best
    ) == [grid.score.argmax()]
    assert grid.score.max() > 0.6


def test_meta_features_are_out_of_fold_predictions(spark, input_dir, throws):
    meta = to_pandas(darts.darts_meta_features(spark, input_dir), "throw_id")
    assert meta.fold.isna().equals(throws.split == "test")
    classes = np.sort(throws.competitor[meta.fold.notna()].unique())
    x = throws[["x_coord", "y_coord", "d", "one"]].to_numpy()
    for fold, held_out in meta.groupby("fold", dropna=False):
        train_mask = (meta.fold.notna() & (meta.fold != fold)).to_numpy()
        scores = []
        for label in classes:
            sign = np.where(throws.competitor == label, 1, -1)
            weights = np.zeros(4)
            for _ in range(30):
                active_mask = train_mask & (sign * (x @ weights) < 1)
                weights = np.linalg.solve(
                    np.eye(4) / 2 + x[active_mask].T @ x[active_mask],
                    x[active_mask].T @ sign[active_mask],
                )
            scores.append(x[held_out.index] @ weights)
        assert (classes[np.argmax(scores, axis=0)] == held_out.meta_svm).mean() > 0.995
    expected = np.hstack(
        [
            meta[column].to_numpy()[:, None] == classes
            for column in ("meta_knn", "meta_svm")
        ]
    )
    assert (np.vstack(meta.indicators) == expected).all()
