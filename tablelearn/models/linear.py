"""Multi-class linear classifiers: support vector machines and logistic regression.

The objective is a regularisation penalty on all weights, including the bias, plus ``cost`` times the total loss. All
settings, folds and classes are fitted together, so a cross-validated grid search takes only as many passes as its
slowest fit.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.categories import ordinal_code
from tablelearn.functions.columns import column, columns
from tablelearn.functions.numeric import all_finite, argmax_label, weighted_sum
from tablelearn.models.arrays import to_matrix
from tablelearn.models.blocks import Blocks
from tablelearn.models.losses import CRAMMER_SINGER, LOSSES, binary_sums, joint_sums
from tablelearn.models.newton import LossSums, Solution, minimise
from tablelearn.models.persistence import saveable
from tablelearn.models.selection import FoldCount
from tablelearn.operators.encoding import class_labels

logger = logging.getLogger(__name__)

PENALTIES = ("l2", "l1")

_NO_FOLD = 0
_MIN_TASK_WORK = 400_000
_GROUP_ROWS = 1_000


@dataclass(frozen=True)
class LinearSetting:
    """Objective hyperparameters. ``l2`` is half the sum of squared weights; ``l1`` is the sum of absolute weights."""

    loss: str
    penalty: str = "l2"
    cost: float = 1.0

    def __post_init__(self) -> None:
        if (
            self.loss not in LOSSES
            or self.penalty not in PENALTIES
            or not self.cost > 0
        ):
            raise ValueError(
                f"Expected a loss in {LOSSES}, a penalty in {PENALTIES} and a positive cost: {self}"
            )


@saveable("linear model")
@dataclass(frozen=True)
class LinearModel:
    """A fitted classifier with one linear scoring function per class.

    Attributes:
        weights: For each class, the feature weights followed by the bias.
        objectives: For each class, the objective value of the fit that produced its weights.
    """

    features: Sequence[str]
    classes: Sequence[str]
    weights: list[list[float]]
    objectives: list[float]

    def prediction(self) -> Column:
        """Predict the highest-scoring class, breaking ties by the smallest label."""
        scores = [
            weighted_sum(self.features, weights, bias)
            for *weights, bias in self.weights
        ]
        return argmax_label(scores, self.classes)


@dataclass(frozen=True)
class LinearFit:
    """Results for one setting: the model fitted on all rows, the per-fold models and their validation counts."""

    model: LinearModel
    fold_models: dict[int, LinearModel]
    fold_counts: list[FoldCount]

    def out_of_fold_prediction(self) -> Column:
        """Predict each row with the model that held out its ``fold``. Rows without a fold use the full model."""
        by_fold = [
            F.when(F.col("fold") == fold, model.prediction())
            for fold, model in self.fold_models.items()
        ]
        return F.coalesce(*by_fold, self.model.prediction())


class _Problem(NamedTuple):
    """A single optimisation problem over ``size`` weights."""

    setting: LinearSetting
    left_out: int
    positive_class: int
    size: int


def fit_linear(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    settings: Iterable[LinearSetting],
    folds: int = 0,
) -> dict[LinearSetting, LinearFit]:
    """Fit a model for each setting on the rows with finite features and a non-null label.

    If ``folds`` is set, each setting is also cross-validated, which requires a ``fold`` column from 1 to ``folds``.
    """
    df = df.filter(column(label).isNotNull() & all_finite(features))
    settings, classes = list(dict.fromkeys(settings)), class_labels(df, label)
    if not classes:
        return dict.fromkeys(
            settings, LinearFit(LinearModel(features, [], [], []), {}, [])
        )
    problems = {
        (setting, holdout_fold): _build_problems(
            setting, holdout_fold, len(classes), len(features) + 1
        )
        for setting in settings
        for holdout_fold in range(folds + 1)
    }
    encoded_df = df.select(
        *columns([key, *features]),
        (F.col("fold") if folds else F.lit(1)).alias("_fold"),
        ordinal_code(label, classes, start=0).alias("_class"),
    )
    min_task_rows = math.ceil(_MIN_TASK_WORK / (len(problems) * len(classes)))
    with Blocks(
        encoded_df, partial(_group_rows, features), [key], min_task_rows
    ) as blocks:
        solutions = _solve(blocks, list(chain(*problems.values())))
        models = {}
        for model_key, subproblems in problems.items():
            weights, objectives = zip(*(solutions[problem] for problem in subproblems))
            weights, objectives = np.reshape(weights, (len(classes), -1)), np.resize(
                objectives, len(classes)
            )
            models[model_key] = LinearModel(
                features, classes, weights.tolist(), objectives.tolist()
            )
        fold_models = {
            setting: {fold: models[setting, fold] for fold in range(1, folds + 1)}
            for setting in settings
        }
        counts = _cross_validate(blocks, fold_models, folds)
    return {
        setting: LinearFit(
            models[setting, _NO_FOLD], fold_models[setting], counts[setting]
        )
        for setting in settings
    }


def _build_problems(
    setting: LinearSetting, holdout_fold: int, num_classes: int, dim: int
) -> list[_Problem]:
    if setting.loss == CRAMMER_SINGER:
        return [
            _Problem(setting, holdout_fold, positive_class=0, size=num_classes * dim)
        ]
    return [
        _Problem(setting, holdout_fold, class_index, dim)
        for class_index in range(num_classes)
    ]


def _group_rows(
    features: Sequence[str], table: pa.Table
) -> list[tuple[int, int, np.ndarray]]:
    """Build a block by grouping rows by fold and class, in chunks small enough to fit in the CPU cache."""
    inputs = np.column_stack([to_matrix(table, features), np.ones(len(table))])
    fold = np.asarray(table["_fold"])
    true_class = np.asarray(table["_class"])
    groups = []
    for key in sorted(set(zip(fold.tolist(), true_class.tolist()))):
        group_inputs = inputs[(fold == key[0]) & (true_class == key[1])]
        groups += [
            (*key, chunk)
            for chunk in np.array_split(
                group_inputs, math.ceil(len(group_inputs) / _GROUP_ROWS)
            )
        ]
    return groups


def _solve(blocks: Blocks, problems: Sequence[_Problem]) -> dict[_Problem, Solution]:
    """Solve all problems together, running one loss evaluation for each active solver per pass."""
    solvers = {
        problem: minimise(problem.size, problem.setting.penalty, problem.setting.cost)
        for problem in problems
    }
    pending = {problem: next(solver) for problem, solver in solvers.items()}
    solutions = {}
    while pending:
        logger.info("Linear fits: %d of %d unfinished", len(pending), len(solvers))
        batches = defaultdict(dict)
        for problem, (weights, smoothing) in pending.items():
            batches[problem.setting.loss][problem] = (
                weights,
                smoothing,
                problem.left_out,
                problem.positive_class,
            )
        request = {
            loss: [np.array(field) for field in zip(*batch.values())]
            for loss, batch in batches.items()
        }
        for problem, sums in zip(
            chain(*batches.values()), chain(*blocks.aggregate(_loss_sums, request))
        ):
            derivatives = sums[3:].reshape(-1, problem.size)
            try:
                pending[problem] = solvers[problem].send(
                    LossSums(*sums[:3], derivatives[0], derivatives[1:])
                )
            except StopIteration as stop:
                solutions[problem] = stop.value
                del pending[problem]
    return solutions


def _loss_sums(
    block: list, fits_by_loss: dict[str, list[np.ndarray]]
) -> list[np.ndarray]:
    """Sum each fit's loss and derivatives over the block, excluding its holdout fold. Return one array per loss."""
    results = []
    for loss, (
        weights,
        smoothing,
        holdout_fold,
        positive_class,
    ) in fits_by_loss.items():
        num_weights = weights.shape[1]
        sums = np.zeros((len(weights), 3 + num_weights + num_weights * num_weights))
        for fold, true_class, inputs in block:
            fit_mask = holdout_fold != fold
            if not fit_mask.any():
                continue
            if loss == CRAMMER_SINGER:
                sums[fit_mask] += joint_sums(
                    inputs, true_class, weights[fit_mask], smoothing[fit_mask]
                )
            else:
                sign = np.where(positive_class[fit_mask] == true_class, 1.0, -1.0)
                sums[fit_mask] += binary_sums(
                    loss, inputs, sign, weights[fit_mask], smoothing[fit_mask]
                )
        results.append(sums)
    return results


def _cross_validate(
    blocks: Blocks, fold_models: dict[LinearSetting, dict[int, LinearModel]], folds: int
) -> dict[LinearSetting, list[FoldCount]]:
    """Count the correct predictions for each setting and holdout fold in one pass."""
    if not folds:
        return {setting: [] for setting in fold_models}

    def count_correct(
        block: list, fold_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        samples = np.zeros(folds, np.int64)
        correct = np.zeros(fold_weights.shape[:2], np.int64)
        for fold, true_class, inputs in block:
            samples[fold - 1] += len(inputs)
            correct[fold - 1] += (
                (fold_weights[fold - 1] @ inputs.T).argmax(axis=1) == true_class
            ).sum(axis=1)
        return samples, correct

    fold_weights = np.array(
        [
            [models[fold].weights for models in fold_models.values()]
            for fold in range(1, folds + 1)
        ]
    )
    samples, correct = blocks.aggregate(count_correct, fold_weights)
    return {
        setting: [
            FoldCount(i + 1, int(samples[i]), int(correct_by_fold[i]))
            for i in range(folds)
            if samples[i]
        ]
        for setting, correct_by_fold in zip(fold_models, correct.T)
    }
