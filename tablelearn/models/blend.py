"""Target prediction using a weighted average of hierarchical group means."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import column, columns
from tablelearn.models.persistence import saveable
from tablelearn.operators.target_encoding import TargetEncoder
from tablelearn.runtime import materialize

# Search grid for each level's smoothing parameter: 1/8 to 4,096, spaced by a factor of sqrt(2).
_HALF_TRUST_CANDIDATES = [2 ** (step / 2) for step in range(-6, 25)]
_NUM_SWEEPS = 2


@saveable("level blend")
@dataclass(frozen=True)
class LevelBlend:
    """Hierarchical shrinkage of group means.

    Starting at the finest level, a group of n rows gets a fraction n / (n + h) of the remaining weight.

    Attributes:
        half_trust: Smoothing parameter h for each level: the size at which a group has the same weight as all
            coarser levels combined.
    """

    encoder: TargetEncoder
    overall_mean: float | None
    half_trust: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, levels: Mapping[str, str], target: str) -> Self:
        """Tune each level's h to minimise the out-of-fold squared error, using the ``fold`` column.

        ``levels`` must be ordered from finest to coarsest, and the target must be non-null.
        """
        encoder = TargetEncoder.fit(df, levels, target)
        overall_mean = encoder.overall_mean()
        features = [f"{level}_{stat}" for level in levels for stat in ("count", "mean")]
        # Rows with identical features get the same prediction, so pre-aggregate to their count and mean target.
        group_stats = materialize(
            TargetEncoder.fit_out_of_fold(df, levels, target)
            .transform(df)
            .groupBy(*columns(features))
            .agg(F.count("*").alias("rows"), F.avg(column(target)).alias("target"))
        )
        smoothing = dict.fromkeys(levels, 8.0)
        for level in [*levels] * _NUM_SWEEPS:
            weights = _level_weights(
                {
                    name: F.col("trial") if name == level else F.lit(h)
                    for name, h in smoothing.items()
                }
            )
            error = _blend_levels(weights, [*levels], overall_mean) - F.col("target")
            losses = group_stats.withColumn(
                "trial", F.explode(F.lit(_HALF_TRUST_CANDIDATES))
            ).groupBy("trial")
            losses = dict(losses.agg(F.sum(F.col("rows") * error * error)).collect())
            smoothing[level] = min(
                sorted(losses), key=losses.get, default=smoothing[level]
            )
        return cls(encoder, overall_mean, smoothing)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, plus ``_mean`` and ``_weight`` columns for each level and for ``overall``."""
        levels = [*self.half_trust]
        weights = _level_weights(
            {name: F.lit(h) for name, h in self.half_trust.items()}
        )
        return self.encoder.transform(df).withColumns(
            {
                f"{level}_weight": weight
                for level, weight in zip([*levels, "overall"], weights)
            }
            | {"overall_mean": F.lit(self.overall_mean).cast("double")}
            | {"predicted": _blend_levels(weights, levels, self.overall_mean)}
        )


def _level_weights(smoothing: Mapping[str, Column]) -> list[Column]:
    """Return the weight of each level, followed by the weight of the overall mean. The weights sum to one."""
    weights, remaining_weight = [], F.lit(1.0)
    for level, h in smoothing.items():
        count = F.coalesce(column(f"{level}_count"), F.lit(0))
        weights.append(remaining_weight * count / (count + h))
        remaining_weight = remaining_weight * h / (count + h)
    return [*weights, remaining_weight]


def _blend_levels(
    weights: Sequence[Column], levels: Sequence[str], overall_mean: float | None
) -> Column:
    terms = [
        weight * F.coalesce(column(f"{level}_mean"), F.lit(0.0))
        for weight, level in zip(weights, levels)
    ]
    return sum(terms, weights[-1] * F.lit(overall_mean).cast("double"))
