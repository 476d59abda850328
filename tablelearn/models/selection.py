"""Hyperparameter selection by cross-validation."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.runtime import run_concurrently, small_table


class FoldCount(NamedTuple):
    """Total and correct prediction counts for one held-out fold."""

    fold: int
    samples: int
    correct: int


def parameter_grid(*values: Iterable) -> dict[int, tuple]:
    """Return the sorted Cartesian product of the value lists, keyed by 1-based parameter ID."""
    return dict(enumerate(product(*map(sorted, values)), start=1))


def predict_out_of_fold(
    df: DataFrame,
    num_folds: int,
    fit_and_predict: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Cross-validate any model, including MLlib models, on rows with a ``fold`` from 1 to ``num_folds``.

    Calls ``fit_and_predict(train_df, validation_df)`` for all folds concurrently and unions the results.
    """
    splits = [
        (df.filter(F.col("fold") != i), df.filter(F.col("fold") == i))
        for i in range(1, num_folds + 1)
    ]
    prediction_dfs = run_concurrently(
        df.sparkSession, *[partial(fit_and_predict, *split) for split in splits]
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


@dataclass(frozen=True)
class GridSearch:
    """Grid search results, stored as per-fold counts for each parameter ID.

    Attributes:
        tolerance: Scores within this margin of the highest score are treated as tied with it.
    """

    counts: Mapping[int, Sequence[FoldCount]]
    tolerance: float = 0.0

    @property
    def scores(self) -> dict[int, float]:
        """The unweighted mean accuracy over the non-empty folds, keyed by parameter ID."""
        return {
            param_id: math.fsum(fold.correct / fold.samples for fold in folds)
            / len(folds)
            for param_id, folds in self.counts.items()
            if folds
        }

    @property
    def best(self) -> int:
        """The lowest parameter ID tied for the highest score, or 1 if there are no scores."""
        scores = self.scores
        threshold = max(scores.values(), default=0.0) - self.tolerance
        return min(
            (param_id for param_id, score in scores.items() if score >= threshold),
            default=1,
        )

    def fold_table(self, spark: SparkSession, id_col: str) -> DataFrame:
        """Return one row per parameter ID (in ``id_col``) and ``fold``, with its counts, ``score`` and ``is_best``."""
        scores, best_id = self.scores, self.best
        rows = [
            (i, *fold, scores[i], i == best_id)
            for i in scores
            for fold in self.counts[i]
        ]
        schema = f"{id_col} int, fold int, samples bigint, correct bigint, score double, is_best boolean"
        return small_table(spark, rows, schema)

    def score_table(
        self, spark: SparkSession, grid: Mapping[int, tuple], grid_schema: str
    ) -> DataFrame:
        """Return one row per ``param_id``, with its values from ``grid``, its ``score`` and ``is_best``."""
        scores, best_id = self.scores, self.best
        rows = [
            (param_id, *values, scores.get(param_id), param_id == best_id)
            for param_id, values in grid.items()
        ]
        return small_table(
            spark, rows, f"param_id int, {grid_schema}, score double, is_best boolean"
        )


def best_round(errors: Sequence[float]) -> int:
    """Return the first round (1-based) with the lowest validation error."""
    return 1 + errors.index(min(errors))
