"""Stacking ensemble with k-NN and SVM base models and a logistic regression meta-model.

To avoid target leakage, the meta-model is trained on out-of-fold base predictions, whose errors resemble those seen
at inference time. Test throws are scored by base models fitted on all folds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.categories import indicator
from tablelearn.functions.numeric import all_finite
from tablelearn.models.linear import LinearFit, LinearModel, LinearSetting, fit_linear
from tablelearn.models.losses import LOGISTIC, SQUARED_HINGE
from tablelearn.models.neighbours import NeighbourVotes
from tablelearn.models.persistence import publish_with_models, saveable
from tablelearn.models.selection import GridSearch
from tablelearn.operators.metrics import accuracy
from tablelearn.operators.reshape import unpivot_measures
from tablelearn.operators.sampling import DEFAULT_SEED, assign_random_folds
from tablelearn.plans.darts.linear import SVM_COSTS, SVM_TYPES, TunedLinear, tune_linear
from tablelearn.plans.darts.neighbours import (
    DEFAULT_K,
    MAX_K,
    find_neighbour_votes,
    tune_k,
)
from tablelearn.plans.darts.throws import (
    COORDINATES,
    FOLDS,
    LINEAR_FEATURES,
    read_train_test,
    with_fixed_folds,
    with_model_columns,
)
from tablelearn.runtime import run_concurrently, materialize
from tablelearn.sources.outputs import publish

# LIBLINEAR solver type IDs for logistic regression. Types 0 and 7 are the primal and dual forms of the same problem.
LOGISTIC_TYPES = {0: (LOGISTIC, "l2"), 6: (LOGISTIC, "l1"), 7: (LOGISTIC, "l2")}
LOGISTIC_COSTS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
DEFAULT_SVM = LinearSetting(SQUARED_HINGE)


@saveable("dart stack")
@dataclass(frozen=True)
class DartStack:
    """A fitted stacking ensemble with all the state needed to classify new throws.

    Attributes:
        voters: The coordinates and competitor of every training throw, used as the k-NN reference set.
        settings: The tuned type and cost for the ``svm`` and the meta-model (``stack``).
    """

    best_k: int
    voters: DataFrame
    svm: LinearModel
    stack: LinearModel
    settings: Mapping[str, tuple[int, float]]

    def predict(self, throws_df: DataFrame) -> DataFrame:
        """Return k-NN, SVM and stacked predictions, which are null for throws without finite coordinates."""
        throws_df = with_model_columns(
            throws_df.select("throw_id", "competitor", *COORDINATES)
        )
        votes = find_neighbour_votes(
            with_model_columns(self.voters), throws_df, self.best_k
        )
        return self.verdicts(
            _with_base_predictions(
                throws_df, votes, self.best_k, LinearFit(self.svm, {}, [])
            )[0]
        )

    def verdicts(self, throws_df: DataFrame) -> DataFrame:
        """Return the same output as :meth:`predict` for throws that already have base model predictions."""
        predictions = {
            "pred_knn": F.col("meta_knn"),
            "pred_svm": F.col("meta_svm"),
            "pred_stacked": self.stack.prediction(),
        }
        pred_cols = [
            F.when(all_finite(COORDINATES), prediction).alias(name)
            for name, prediction in predictions.items()
        ]
        return throws_df.select(
            "throw_id", "competitor", F.lit(self.best_k).alias("best_k"), *pred_cols
        )


@dataclass(frozen=True)
class _TunedStack:
    knn: GridSearch
    svm: TunedLinear
    stack: TunedLinear
    throws: DataFrame

    @property
    def model(self) -> DartStack:
        train_df = self.throws.dropna(subset="fold").select(*COORDINATES, "competitor")
        settings = {
            name: tuned.grid[tuned.search.best]
            for name, tuned in (("svm", self.svm), ("stack", self.stack))
        }
        return DartStack(
            self.knn.best,
            train_df,
            self.svm.best.model,
            self.stack.best.model,
            settings,
        )


def fit_stack(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DartStack:
    """Tune and fit both base models and the meta-model on the training set."""
    train_df, test_df = read_train_test(spark, input_dir)
    return _tune_stack(train_df, test_df.limit(0), seed).model


def darts_meta_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build meta-features for every throw: the untuned base models' predictions and their one-hot encodings."""
    train_df, test_df = read_train_test(spark, input_dir)
    train_df = with_fixed_folds(train_df)
    throws_df = train_df.unionByName(test_df)
    svm = fit_linear(
        train_df, "throw_id", LINEAR_FEATURES, "competitor", [DEFAULT_SVM], FOLDS
    )[DEFAULT_SVM]
    throws_df, indicators = _with_base_predictions(
        throws_df, find_neighbour_votes(train_df, throws_df, DEFAULT_K), DEFAULT_K, svm
    )
    indicator_array = F.array(*indicators).cast("array<int>")
    return throws_df.select(
        "throw_id", "fold", "meta_knn", "meta_svm", indicator_array.alias("indicators")
    )


def darts_meta_grid_search(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the cross-validated accuracy of all 18 meta-model settings, using the tuned base models."""
    train_df, test_df = read_train_test(spark, input_dir)
    return _tune_stack(train_df, test_df.limit(0), seed).stack.score_table(
        spark, "logistic_type"
    )


def classify_darts_stacked(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune both base models and the meta-model on the same folds, then classify the test throws with all three.

    Publishes the ``predictions``, their ``test_accuracy``, the base models' ``out_of_fold_predictions``, the grid
    search results (``knn_scores``, ``svm_scores`` and ``stack_scores``), and the fitted ``model``.
    """
    tuned = _tune_stack(*read_train_test(spark, input_dir), seed)
    predictions_df = tuned.model.verdicts(tuned.throws.filter(F.col("fold").isNull()))
    unpivoted_df = unpivot_measures(
        predictions_df,
        ["pred_knn", "pred_svm", "pred_stacked"],
        "model",
        "predicted",
        ["competitor"],
    )
    oof_df = tuned.throws.dropna(subset="fold").select(
        "throw_id", "fold", "competitor", "meta_knn", "meta_svm"
    )
    with publish(spark, output_dir) as run:
        return publish_with_models(
            run,
            {"model": tuned.model},
            predictions=predictions_df,
            knn_scores=tuned.knn.fold_table(spark, "k"),
            svm_scores=tuned.svm.score_table(spark, "svm_type"),
            stack_scores=tuned.stack.score_table(spark, "logistic_type"),
            out_of_fold_predictions=oof_df,
            test_accuracy=accuracy(
                unpivoted_df, "competitor", "predicted", by=["model"]
            ),
        )["predictions"]


def _tune_stack(train_df: DataFrame, test_df: DataFrame, seed: int) -> _TunedStack:
    train_df = assign_random_folds(
        train_df, "throw_id", FOLDS, seed, stratify=["competitor"]
    )
    throws_df = train_df.unionByName(test_df)
    votes, svm = run_concurrently(
        train_df.sparkSession,
        lambda: find_neighbour_votes(train_df, throws_df, MAX_K),
        lambda: tune_linear(train_df, LINEAR_FEATURES, SVM_TYPES, SVM_COSTS),
    )
    knn = tune_k(votes, train_df)
    throws_df, indicators = _with_base_predictions(throws_df, votes, knn.best, svm.best)
    throws_df = materialize(throws_df)
    meta_model = tune_linear(
        throws_df.dropna(subset="fold"),
        [*LINEAR_FEATURES, *indicators],
        LOGISTIC_TYPES,
        LOGISTIC_COSTS,
    )
    return _TunedStack(knn, svm, meta_model, throws_df)


def _with_base_predictions(
    throws_df: DataFrame, votes: NeighbourVotes, k: int, svm: LinearFit
) -> tuple[DataFrame, Sequence[str]]:
    """Add ``meta_knn``, ``meta_svm`` and their one-hot indicators. Return the DataFrame and the indicator names."""
    predictions_df = (
        votes.classify(throws_df, k)
        .drop("votes", "voters")
        .withColumnRenamed("predicted", "meta_knn")
        .withColumn("meta_svm", svm.out_of_fold_prediction())
    )
    indicators = {
        f"{pred_col}_{class_index}": indicator(pred_col, competitor)
        for pred_col in ("meta_knn", "meta_svm")
        for class_index, competitor in enumerate(svm.model.classes)
    }
    return predictions_df.withColumns(indicators), list(indicators)
