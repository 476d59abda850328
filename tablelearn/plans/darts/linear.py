"""Linear classifiers that predict the competitor from a throw's coordinates and distance from the centre.

Jobs that train a single model type return its weights and publish its ``test_predictions``.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablelearn.models.linear import PENALTIES, LinearFit, LinearSetting, fit_linear
from tablelearn.models.losses import CRAMMER_SINGER, HINGE, LOGISTIC, SQUARED_HINGE
from tablelearn.models.selection import GridSearch, parameter_grid
from tablelearn.operators.metrics import accuracy
from tablelearn.operators.reshape import unpivot_measures
from tablelearn.plans.darts.throws import (
    FOLDS,
    LINEAR_FEATURES,
    read_train_test,
    with_fixed_folds,
)
from tablelearn.runtime import small_table
from tablelearn.sources.outputs import publish

# LIBLINEAR solver type IDs for linear SVMs, mapped to (loss, penalty). Types 1 and 2 are the dual and primal
# formulations of the same problem, so they share a fit.
SVM_TYPES = {
    1: (SQUARED_HINGE, "l2"),
    2: (SQUARED_HINGE, "l2"),
    3: (HINGE, "l2"),
    4: (CRAMMER_SINGER, "l2"),
    5: (SQUARED_HINGE, "l1"),
}
SVM_COSTS = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 2000.0)

_WEIGHTS_SCHEMA = (
    "penalty string, competitor string, w_x double, w_y double, w_dist double, bias double,"
    " objective double, test_accuracy double"
)


@dataclass(frozen=True)
class TunedLinear:
    """Grid search results over model types and costs, with the best fit. Ties go to the first setting."""

    grid: Mapping[int, tuple[int, float]]
    search: GridSearch
    best: LinearFit

    def score_table(self, spark: SparkSession, type_col: str) -> DataFrame:
        """Return the cross-validation score for each combination of type and cost."""
        return self.search.score_table(spark, self.grid, f"{type_col} int, cost double")


def tune_linear(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    types: Mapping[int, tuple[str, str]],
    costs: Iterable[float],
) -> TunedLinear:
    """Cross-validate every combination of model type and cost using the folds in ``train_df``."""
    grid = parameter_grid(types, costs)
    settings = {
        param_id: LinearSetting(*types[model_type], cost)
        for param_id, (model_type, cost) in grid.items()
    }
    fits = fit_linear(
        train_df, "throw_id", feature_cols, "competitor", settings.values(), FOLDS
    )
    search = GridSearch(
        {param_id: fits[setting].fold_counts for param_id, setting in settings.items()}
    )
    return TunedLinear(grid, search, fits[settings[search.best]])


def darts_svm_hinge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cost: float = 1.0,
) -> DataFrame:
    """Train a one-vs-rest SVM with hinge loss."""
    return _train_and_test(spark, input_dir, output_dir, HINGE, ["l2"], cost).drop(
        "penalty"
    )


def darts_svm_squared_hinge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cost: float = 1.0,
) -> DataFrame:
    """Train one-vs-rest SVMs with squared hinge loss, one with an L2 penalty and one with L1."""
    return _train_and_test(spark, input_dir, output_dir, SQUARED_HINGE, PENALTIES, cost)


def darts_svm_crammer_singer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cost: float = 1.0,
) -> DataFrame:
    """Train a Crammer-Singer multiclass SVM, which optimizes the true class's margin over the best other class."""
    return _train_and_test(
        spark, input_dir, output_dir, CRAMMER_SINGER, ["l2"], cost
    ).drop("penalty")


def darts_logistic_one_vs_rest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cost: float = 1.0,
) -> DataFrame:
    """Train one-vs-rest logistic regression models, one with an L2 penalty and one with L1."""
    return _train_and_test(spark, input_dir, output_dir, LOGISTIC, PENALTIES, cost)


def darts_svm_grid_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cross-validated accuracy for every SVM type and cost.

    Publishes the best setting's ``fold_scores`` and ``out_of_fold_predictions``.
    """
    train_df = with_fixed_folds(read_train_test(spark, input_dir)[0])
    tuned = tune_linear(train_df, LINEAR_FEATURES, SVM_TYPES, SVM_COSTS)
    oof_prediction = tuned.best.out_of_fold_prediction().alias("predicted")
    with publish(spark, output_dir) as run:
        run.tables(
            fold_scores=tuned.search.fold_table(spark, "param_id").filter("is_best"),
            out_of_fold_predictions=train_df.select(
                "throw_id", "fold", "competitor", oof_prediction
            ),
        )
    return tuned.score_table(spark, "svm_type")


def _train_and_test(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    loss: str,
    penalties: Sequence[str],
    cost: float,
) -> DataFrame:
    train_df, test_df = read_train_test(spark, input_dir)
    settings = [LinearSetting(loss, penalty, cost) for penalty in penalties]
    fits = fit_linear(train_df, "throw_id", LINEAR_FEATURES, "competitor", settings)
    models = {setting.penalty: fit.model for setting, fit in fits.items()}
    pred_cols = {penalty: model.prediction() for penalty, model in models.items()}
    predictions_df = unpivot_measures(
        test_df, pred_cols, "penalty", "predicted", keep=["throw_id", "competitor"]
    )
    with publish(spark, output_dir) as run:
        predictions_df = run.table("test_predictions", predictions_df)
    scores = dict(
        accuracy(predictions_df, "competitor", "predicted", ["penalty"])
        .select("penalty", "accuracy")
        .collect()
    )
    rows = [
        (penalty, competitor, *weights, objective, scores.get(penalty))
        for penalty, model in models.items()
        for competitor, weights, objective in zip(
            model.classes, model.weights, model.objectives
        )
    ]
    return small_table(spark, rows, _WEIGHTS_SCHEMA)
