"""Second-order gradient boosting for regression, binary classification and multiclass classification.

With cross-validation, the full-data model and the fold models are trained in the same passes over the data. The
final model is the full-data model truncated at the best round, which is identical to a refit. A hyperparameter grid
shares those passes too, since each tree can have its own split rule.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column, columns
from tablelearn.functions.numeric import is_finite
from tablelearn.models.arrays import to_fixed_length_lists
from tablelearn.models.blocks import BLOCK_ROWS
from tablelearn.models.persistence import saveable
from tablelearn.models.selection import best_round
from tablelearn.models.trees.areas import compute_roc_auc
from tablelearn.models.trees.features import (
    INPUTS_COLUMN,
    FeatureSpace,
    to_feature_matrix,
)
from tablelearn.models.trees.gradients import (
    LOGISTIC,
    LOSSES,
    SOFTMAX,
    SQUARED,
    Gradients,
    add_rounds,
    model_totals,
    prediction,
    single_rows,
)
from tablelearn.models.trees.inspection import (
    NODE_SCHEMA,
    compute_feature_importance,
    add_split_names,
    to_node_batch,
    number_nodes,
)
from tablelearn.models.trees.nodes import (
    Nodes,
    for_predicting,
    heap_indices,
    create_roots,
    scramble,
    take_trees,
)
from tablelearn.models.trees.splits import SplitRule
from tablelearn.models.trees.training import TreeTrainer, row_seed
from tablelearn.operators.sampling import DEFAULT_SEED
from tablelearn.runtime import small_table

logger = logging.getLogger(__name__)

RMSE, AUC = "rmse", "auc"
# Hyperparameters that may vary within a grid.
TUNABLE_PARAMS = ("rate", "max_depth", "l2", "min_child_weight", "l1", "min_gain")

# Checkpoint the scores after this many tree levels to limit recomputation when an executor is lost.
_LEVELS_PER_CHECKPOINT = 60
# Lightweight tasks reapply the latest rounds to the scores on every pass until those rounds total this many levels.
_REPEATED_LEVELS = 20
_HELD_OUT, _FITTED = False, True
_MIN_TASK_ROWS = 40_000
_MAX_BLOCK_ENTRIES = 1_000_000
_MAX_BLOCK_GROWTH = 4
# Sums may use this many of a double's 53 significand bits, but individual values keep at least single precision.
_SUM_BITS, _MIN_PRECISION_BITS = 50, 24


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Attributes:
        loss: ``SQUARED`` for a numeric target, ``LOGISTIC`` for a boolean, or ``SOFTMAX`` for a 0-based class index.
        classes: Number of classes for ``SOFTMAX``. Each round trains one tree per class.
        row_sample: Probability that a row is sampled in a given round.
        column_sample: Fraction of features sampled for each tree.
        l2: L2 regularization on leaf values.
        l1: L1 regularization on leaf values.
        min_gain: Gain that a split must exceed.
        min_gap: Values closer than this are never separated, which avoids splitting on rounding error.
        ties: Relative tolerance within which a gain is considered tied with the best.
    """

    loss: str
    rounds: int
    rate: float
    max_depth: int
    classes: int = 1
    row_sample: float = 1.0
    column_sample: float = 1.0
    l2: float = 1.0
    min_child_weight: float = 1.0
    seed: int = DEFAULT_SEED
    l1: float = 0.0
    min_gain: float = 0.0
    min_gap: float = 0.0
    ties: float = 0.0

    def __post_init__(self) -> None:
        if (
            self.loss not in LOSSES
            or min(self.rounds, self.max_depth, self.classes) < 1
        ):
            raise ValueError(
                f"Expected a loss in {LOSSES} and at least one round, level and class: {self}"
            )


@saveable("boosted model")
@dataclass(frozen=True)
class BoostedModel:
    """A boosted ensemble with a base score per output and one tree per round and output. Each leaf holds a ``value``.

    Attributes:
        bases: Base scores of the full-data model, followed by those of any fold models. Each round holds the trees
            of all these models in the same order.
    """

    space: FeatureSpace
    loss: str
    bases: np.ndarray
    rounds: Sequence[Nodes]

    @property
    def base(self) -> np.ndarray:
        """The base scores of the full-data model."""
        return self.bases[0]

    @property
    def fold_splits(self) -> int:
        """The total number of splits in the fold models."""
        return sum(
            int(((nodes.left >= 0) & (nodes.tree >= len(self.base))).sum())
            for nodes in self.rounds
        )

    def first_rounds(self, count: int) -> Self:
        """Return the model truncated to its first ``count`` rounds."""
        return replace(self, rounds=self.rounds[:count])

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add a column with the predicted value, positive-class probability or array of class probabilities."""
        return self._predicted(rows, output, self.bases[:1], F.lit(0))

    def predict_out_of_fold(self, rows: DataFrame, output: str) -> DataFrame:
        """Like :meth:`predict`, but use the model that held out each row's ``fold``, or the full-data model if null."""
        return self._predicted(rows, output, self.bases, F.coalesce("fold", F.lit(0)))

    def stages_out_of_fold(self, rows: DataFrame, output: str) -> DataFrame:
        """Return the out-of-fold predictions after each round, with one row per input row and ``round_no``."""
        stages = self._stages(self.bases, F.col("fold"), range(1, len(self.rounds) + 1))
        staged_df = self.space.encode(rows).select(
            "*", F.posexplode(stages).alias("round_no", output)
        )
        return staged_df.withColumn("round_no", F.col("round_no") + 1).drop(
            INPUTS_COLUMN
        )

    def node_table(self, as_heap: bool = False) -> DataFrame:
        """Return one row per node, keyed by 0-based ``tree_no`` and ``node_no``.

        A row goes to ``yes_child`` if it has the indicator, a level in ``yes_levels`` or a value <= ``threshold``.
        ``missing_yes`` gives the branch for missing values. A score is ``base_value`` plus each tree's ``leaf_value``.

        Args:
            as_heap: Use binary heap numbering (node n has children 2n + 1 and 2n + 2) instead of consecutive numbers.
        """
        base = F.lit(self.base.tolist())[F.col("tree_no") % len(self.base)]
        if as_heap:
            heap_df = replace(
                self,
                rounds=[
                    replace(nodes, seed=heap_indices(nodes)) for nodes in self.rounds
                ],
            )._nodes()
            nodes_df = heap_df.selectExpr(
                "*",
                "node AS node_no",
                "`left` AS left_child",
                "`left` + 1 AS right_child",
            )
        else:
            nodes_df = number_nodes(self._nodes(), first=0)
        return add_split_names(nodes_df, self.space).select(
            "tree_no",
            "node_no",
            "feature",
            "threshold",
            F.col("missing_left").alias("missing_yes"),
            F.col("left_levels").alias("yes_levels"),
            F.col("left_child").alias("yes_child"),
            F.col("right_child").alias("no_child"),
            "gain",
            F.col("weight").alias("cover"),
            F.col("value").alias("leaf_value"),
            base.alias("base_value"),
        )

    def importance(self, by_level: bool = False) -> DataFrame:
        """Return each feature's ``splits`` count and its share of all splits (``frequency``), ``gain`` and ``cover``.

        With ``by_level``, indicators are identified by source column (as ``feature``) and ``level`` instead of by name.
        """
        importance_df = compute_feature_importance(self._nodes(), self.space)
        if by_level:
            return importance_df.drop("feature").withColumnRenamed("column", "feature")
        return importance_df.drop("column", "level")

    def _predicted(
        self, rows: DataFrame, output: str, bases: np.ndarray, model: Column
    ) -> DataFrame:
        last_stage = self._stages(bases, model, [len(self.rounds)])[0]
        return (
            self.space.encode(rows).withColumn(output, last_stage).drop(INPUTS_COLUMN)
        )

    def _stages(
        self, bases: np.ndarray, model: Column, counts: Sequence[int]
    ) -> Column:
        """Return predictions after each round count in ``counts``. ``model`` is each row's index into ``bases``."""
        loss, outputs = self.loss, bases.shape[1]
        tree_ranges = [
            range(start, start + outputs) for start in range(0, bases.size, outputs)
        ]
        rounds = [
            [for_predicting(take_trees(nodes, tree_ids)) for nodes in self.rounds]
            for tree_ids in tree_ranges
        ]

        @F.arrow_udf("array<array<double>>" if loss == SOFTMAX else "array<double>")
        def predict_stages(inputs: pa.Array, models: pa.Array) -> pa.Array:
            values = to_feature_matrix(inputs)
            model_ids = np.asarray(models)
            predictions = np.empty((len(inputs), len(counts), outputs))
            for model_id in np.unique(model_ids):
                row_idx = np.flatnonzero(model_ids == model_id)
                model_inputs = values.take(row_idx, axis=1)
                scores = np.tile(bases[model_id, :, None], len(row_idx))
                for stage, (start, end) in enumerate(pairwise([0, *counts])):
                    scores = add_rounds(
                        scores, model_inputs, rounds[model_id][start:end]
                    )
                    predictions[row_idx, stage] = prediction(loss, scores).T
            flat = predictions.ravel()
            return to_fixed_length_lists(
                to_fixed_length_lists(flat, outputs) if loss == SOFTMAX else flat,
                len(counts),
            )

        return predict_stages(INPUTS_COLUMN, model)

    def _nodes(self) -> DataFrame:
        outputs = len(self.base)
        arrow_table = pa.Table.from_batches(
            to_node_batch(
                nodes, self.space.layout, nodes.tree + round_idx * outputs
            ).filter(nodes.tree < outputs)
            for round_idx, nodes in enumerate(self.rounds)
        )
        return self.space.names.sparkSession.createDataFrame(
            arrow_table.combine_chunks(), NODE_SCHEMA
        )


def fit_boosted(
    rows: DataFrame,
    key: str,
    target: ColumnOrName,
    space: FeatureSpace,
    settings: BoostingSettings,
    folds: int = 0,
) -> BoostedModel:
    """Train for exactly ``settings.rounds`` rounds on the rows with a finite target.

    If ``folds`` is set, rows need a ``fold`` from 1 to ``folds``, and a model is also trained with each fold held out.
    """
    with _Booster(rows, key, target, space, [settings], folds) as booster:
        booster.grow(settings.rounds)
        return booster.models()[0]


def fit_boosted_grid(
    rows: DataFrame,
    key: str,
    target: ColumnOrName,
    space: FeatureSpace,
    grid: Sequence[BoostingSettings],
    folds: int,
) -> tuple[list[BoostedModel], np.ndarray]:
    """Like :func:`fit_boosted` for each grid point, but in shared passes. Only ``TUNABLE_PARAMS`` may vary.

    Also returns a matrix of mean validation scores, with a row per grid point and a column per round. The metric is
    ROC AUC for ``LOGISTIC`` and RMSE otherwise. A mean is NaN if no fold has a score.
    """
    auc_subsets = [_HELD_OUT] if grid[0].loss == LOGISTIC else []
    with _Booster(rows, key, target, space, grid, folds, auc_subsets) as booster:
        booster.grow(grid[0].rounds)
        scores = booster.areas(0) if auc_subsets else booster.errors(0)
        return booster.models(), scores[:, 0].T


def fit_boosted_early_stopping(
    rows: DataFrame,
    key: str,
    target: ColumnOrName,
    space: FeatureSpace,
    settings: BoostingSettings,
    folds: int,
    patience: int,
    metric: str = RMSE,
) -> tuple[BoostedModel, DataFrame]:
    """Cross-validate on ``fold`` (1 to ``folds``), stopping after ``patience`` consecutive rounds without improvement.

    Returns the model truncated at the earliest best round, and ``round_no, cv_<metric>, train_<metric>, is_best`` with
    the unweighted means of the fold models' validation and training scores. Empty folds are excluded, as are
    single-class folds for ``AUC`` (exact ROC AUC). A mean is null if no folds remain.
    """
    if (
        patience < 1
        or metric not in (RMSE, AUC)
        or (metric == AUC and settings.loss != LOGISTIC)
    ):
        raise ValueError(
            "Expected a positive patience, and the RMSE or, for two classes, the ROC area."
        )
    scores, best, auc_subsets = (
        np.empty((0, 2)),
        1,
        [_HELD_OUT, _FITTED] if metric == AUC else [],
    )
    with _Booster(rows, key, target, space, [settings], folds, auc_subsets) as booster:
        evaluate, sign = (booster.areas, -1) if metric == AUC else (booster.errors, 1)
        # Training cannot stop before this round whatever the scores are, so evaluate the rounds up to it in one batch.
        while (target_round := min(best + patience, settings.rounds)) > len(scores):
            booster.grow(target_round)
            scores = np.vstack([scores, evaluate(len(scores))[:, :, 0]])
            best = best_round(np.nan_to_num(sign * scores[:, 0], nan=np.inf).tolist())
            logger.info(
                "Boosting round %d: held-out %s %.6g",
                target_round,
                metric,
                scores[-1, 0],
            )
        model = booster.models()[0].first_rounds(best)
    history = enumerate(np.where(np.isnan(scores), None, scores).tolist(), start=1)
    schema = f"round_no int, cv_{metric} double, train_{metric} double, is_best boolean"
    return model, small_table(
        rows.sparkSession, [(i, *metrics, i == best) for i, metrics in history], schema
    )


class _Booster:
    """Context manager that jointly trains several models, ordered by grid point and then by held-out fold.

    Metrics are averaged over folds and indexed by round, subset (validation or training) and grid point.
    ROC AUC is computed after every round for the subsets in ``auc_subsets``.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        target: ColumnOrName,
        space: FeatureSpace,
        grid: Sequence[BoostingSettings],
        folds: int,
        auc_subsets: Sequence[bool] = (),
    ):
        for name in (
            field.name
            for field in fields(BoostingSettings)
            if field.name not in TUNABLE_PARAMS
        ):
            if len({getattr(settings, name) for settings in grid}) != 1:
                raise ValueError(f"The settings of a grid must agree in their {name}.")
        self._space = space
        self._grid = grid
        self._shared = grid[0]
        self._folds = folds
        self._ranked, self._areas = auc_subsets, []
        self._trees_per_setting = (folds + 1) * self._shared.classes
        extra_columns = {
            "_seed": row_seed(key, self._shared.seed),
            "_fold": F.col("fold") if folds else F.lit(1),
        }
        self._trainer = self._packed(
            rows.withColumns(extra_columns | {"_target": column(target).cast("double")})
        )
        self._fitted_rows, target_sums = self._trainer.blocks.aggregate(
            model_totals, None
        )
        self._base = _base_scores(
            self._shared.loss, self._fitted_rows[:, None], target_sums
        )
        self._rounds: list[Nodes] = []
        self._squared_errors = []
        self._stored_rounds = 0
        self._cached_rounds = 0
        self._growing = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._trainer.blocks.release()

    def grow(self, rounds: int) -> None:
        """Add trees until the models have ``rounds`` rounds in total."""
        while len(self._rounds) < rounds:
            nodes, leaves = self._started_round()
            while len(leaves):
                leaves = self._trainer.split(nodes, leaves)
            rule = self._trainer.rule.at(nodes.tree)
            rate = np.broadcast_to(self._per_tree("rate"), self._base.size)
            hessian = np.maximum(nodes.sums[:, 1] + rule.l2, np.finfo(float).tiny)
            nodes.value, nodes.sums = (
                rate[nodes.tree] * rule.shrunk(nodes.sums[:, 0]) / hessian,
                nodes.sums[:, :2],
            )
            self._rounds.append(nodes)
            self._growing = None
            if self._ranked:
                self._areas.append(self._latest_areas())

    def models(self) -> list[BoostedModel]:
        """Return one :class:`BoostedModel` per grid point."""
        num_trees = self._trees_per_setting
        bases = np.split(self._base, len(self._grid))
        tree_ranges = [
            range(i * num_trees, (i + 1) * num_trees) for i in range(len(bases))
        ]
        rounds = [
            [take_trees(nodes, tree_ids) for nodes in self._rounds]
            for tree_ids in tree_ranges
        ]
        return [
            BoostedModel(self._space, self._shared.loss, *parts)
            for parts in zip(bases, rounds)
        ]

    def errors(self, skip_rounds: int) -> np.ndarray:
        """Return the RMSE of each round after ``skip_rounds``. Each is computed in the next round's root split pass."""
        self._started_round()
        row_counts = np.array(
            [self._trainer.blocks.size - self._fitted_rows, self._fitted_rows]
        )
        rmse = np.sqrt(
            np.array(self._squared_errors[skip_rounds + 1 :])
            / np.maximum(row_counts, 1)
        )
        return self._fold_means(np.where(row_counts[0] > 0, rmse, np.nan))

    def areas(self, skip_rounds: int) -> np.ndarray:
        """Return the ROC AUC of each round after ``skip_rounds``."""
        return self._fold_means(np.array(self._areas[skip_rounds:]))

    def _latest_areas(self) -> np.ndarray:
        """Compute ROC AUC. Starting the next round updates the block scores, so no earlier tree is re-evaluated."""
        self._started_round()
        fold_models = [
            model for model in range(len(self._base)) if model % (self._folds + 1)
        ]
        curves = [
            (model, is_train) for is_train in self._ranked for model in fold_models
        ]
        return compute_roc_auc(self._trainer.blocks, curves).reshape(
            len(self._ranked), -1
        )

    def _fold_means(self, scores: np.ndarray) -> np.ndarray:
        by_grid_point = scores.reshape(*scores.shape[:2], len(self._grid), -1)
        return np.ma.masked_invalid(by_grid_point).mean(axis=-1).filled(np.nan)

    def _started_round(self) -> tuple[Nodes, np.ndarray]:
        """Return the next round's trees and open leaves, computing its gradients and splitting its roots if needed."""
        if self._growing is None:
            blocks = self._trainer.blocks
            num_rounds = len(self._rounds)
            uncached = list(map(for_predicting, self._rounds[self._cached_rounds :]))
            if (num_rounds - self._stored_rounds) * np.max(
                self._trainer.rule.max_depth
            ) >= _LEVELS_PER_CHECKPOINT:
                compute_scores = partial(
                    self._gradients.scores_after, self._base, uncached
                )
                blocks.update(
                    compute_scores, lambda block, updates: block._replace(**updates)
                )
                self._stored_rounds, self._cached_rounds, uncached = (
                    num_rounds,
                    num_rounds,
                    [],
                )
            should_cache = (
                self._trainer.caches
                or sum(nodes.depth.max() for nodes in uncached) >= _REPEATED_LEVELS
            )
            if self._trainer.caches and self._shared.row_sample < 1:
                blocks.advance_with(
                    single_rows,
                    self._gradients.next_round_apart,
                    (self._base, uncached, num_rounds),
                )
            else:
                blocks.advance(
                    self._gradients.next_round,
                    (self._base, uncached, num_rounds),
                    should_cache,
                )
            if should_cache:
                self._cached_rounds = num_rounds
            num_sums = 3 if self._gradients.with_squares else 2
            nodes = create_roots(
                self._base.size,
                scramble(self._shared.seed, num_rounds).item(),
                num_sums,
            )
            nodes.seed = np.tile(nodes.seed[: self._trees_per_setting], len(self._grid))
            leaves, squared_errors = self._trainer.split_roots(nodes)
            self._squared_errors.append(squared_errors)
            self._growing = nodes, leaves
        return self._growing

    def _per_tree(self, name: str) -> float | np.ndarray:
        values = [getattr(settings, name) for settings in self._grid]
        return (
            np.repeat(values, self._trees_per_setting)
            if len(set(values)) > 1
            else values[0]
        )

    def _packed(self, rows: DataFrame) -> TreeTrainer:
        rows = rows.filter(is_finite("_target"))
        shared = self._shared
        num_models = len(self._grid) * (self._folds + 1)
        distinct = F.hll_sketch_estimate(
            F.hll_sketch_agg(
                F.xxhash64("_fold", *columns(self._space.features.columns))
            )
        )
        num_rows, mean_abs_target, num_distinct = rows.agg(
            F.count("*"), F.avg(F.abs("_target")), distinct
        ).first()
        precision = 2.0 ** -max(_MIN_PRECISION_BITS, _SUM_BITS - num_rows.bit_length())
        scale = (
            2.0 ** math.frexp(mean_abs_target)[1]
            if shared.loss == SQUARED and mean_abs_target
            else 1.0
        )
        with_squares = any(bins[:, 2].max() > 1 for bins in self._space.layout.bins)
        self._gradients = Gradients(
            shared.loss,
            shared.classes,
            self._folds,
            num_models,
            shared.row_sample,
            precision,
            scale,
            with_squares,
            with_margins=bool(self._ranked),
        )
        num_features = self._space.layout.first_features[-1]
        rule = SplitRule(
            **{
                name: self._per_tree(name)
                for name in ("max_depth", "l2", "l1", "min_gain", "min_gap", "ties")
            },
            min_child_weight=np.maximum(self._per_tree("min_child_weight"), precision),
            candidates=(
                max(1, int(shared.column_sample * num_features))
                if shared.column_sample < 1
                else None
            ),
        )
        entries_per_row = num_models * shared.classes * num_distinct / max(num_rows, 1)
        min_task_rows = math.ceil(_MIN_TASK_ROWS / max(entries_per_row, 1))
        # Each block returns its own histograms, so it should hold far more distinct feature patterns than they have cells.
        rows_per_pattern = min(
            max(num_rows / max(num_distinct, 1), 1), _MAX_BLOCK_GROWTH
        )
        block_rows = math.ceil(
            min(
                BLOCK_ROWS * rows_per_pattern,
                _MAX_BLOCK_ENTRIES / (num_models * shared.classes),
            )
        )
        return TreeTrainer(
            rows,
            self._space,
            rule,
            self._gradients,
            min_task_rows,
            entries_per_row,
            block_rows,
        )


def _base_scores(loss: str, rows: np.ndarray, target_sums: np.ndarray) -> np.ndarray:
    """Return each model's mean target, log-odds or log class priors. A pseudocount of 0.5 keeps the logs finite."""
    if loss == SQUARED:
        return target_sums / np.maximum(rows, 1)
    denominator = rows - target_sums if loss == LOGISTIC else rows
    return np.log((target_sums + 0.5) / (denominator + 0.5))
