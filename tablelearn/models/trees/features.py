"""Feature encoding for tree models, fitted on training data and applied unchanged to new data.

Each input column is encoded as one number per row: its numeric value or its level index. Indicator (one-hot) columns
are never expanded, so the cost per row is the same for ten levels as for ten million.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.categories import indicator_name, ordinal_code
from tablelearn.functions.columns import column, integer_array
from tablelearn.functions.numeric import finite
from tablelearn.models.arrays import lists_to_matrix, to_matrix
from tablelearn.models.persistence import saveable
from tablelearn.operators.encoding import LevelDictionary
from tablelearn.operators.ordering import running_totals
from tablelearn.operators.reshape import unpivot_measures
from tablelearn.runtime import run_concurrently, materialize, small_table

ORDERED, NOMINAL, INDICATORS = range(3)
INPUTS_COLUMN = "_inputs"
# Sentinel for null or non-finite numeric values.
MISSING = -math.inf


@saveable("feature list")
@dataclass(frozen=True)
class TreeFeatures:
    """A model's input columns, grouped by how they are split.

    Attributes:
        ordered: Numeric or boolean columns, split at a threshold. Missing values go to the side that fits best.
        nominal: Categorical columns, split into two sets of levels.
        indicators: Categorical columns with one feature per level, each mapped to its feature name prefix.
        null_is_level: Whether null is its own level. If not, it is treated as an unseen level.
        max_bins: Number of quantile bins in the initial threshold search on an ordered column. It trades histogram
            size against extra passes and never affects the resulting tree.
    """

    ordered: Sequence[str] = ()
    nominal: Sequence[str] = ()
    indicators: Mapping[str, str] = field(default_factory=dict)
    null_is_level: bool = True
    max_bins: int = 2_048

    @property
    def columns(self) -> list[str]:
        """All input columns, in encoding order."""
        return [*self.ordered, *self.nominal, *self.indicators]


@saveable("feature layout")
@dataclass(frozen=True)
class FeatureLayout:
    """Encoded column metadata needed by Spark tasks. Code 0 means a missing value or an unseen level.

    Attributes:
        sizes: Number of codes in each column.
        bins: For each ordered column, the minimum, maximum and distinct count of each bin. Ordered columns come first.
    """

    kinds: Sequence[int]
    sizes: Sequence[int]
    bins: Sequence[np.ndarray]

    @property
    def first_features(self) -> list[int]:
        """The index of each column's first feature, followed by the total feature count."""
        widths = (
            size - 1 if kind == INDICATORS else 1
            for kind, size in zip(self.kinds, self.sizes)
        )
        return list(accumulate(widths, initial=0))

    def bin_of(self, column: int, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value of an ordered column."""
        return midpoint(
            self.bins[column][:-1, 1], self.bins[column][1:, 0]
        ).searchsorted(values)

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Map :func:`to_feature_matrix` output to bin or level codes. The bins must have been fitted on these rows."""
        binned = [
            self.bin_of(column, values[column]) for column in range(len(self.bins))
        ]
        for bins, col_values, code in zip(self.bins, values, binned):
            if ((col_values < bins[code, 0]) | (col_values > bins[code, 1])).any():
                raise ValueError(
                    "The feature space must be fitted on all the rows that trees are grown on."
                )
        return np.array([*binned, *values[len(binned) :]], dtype=np.int32)

    def with_every_value(self, values: np.ndarray) -> Self:
        """Return a layout with one bin per distinct value in the given :func:`to_feature_matrix` output."""
        distinct = (
            np.unique(np.append(col_values, MISSING))
            for col_values in values[: len(self.bins)]
        )
        bins = [
            np.column_stack([col_values, col_values, np.ones(len(col_values))])
            for col_values in distinct
        ]
        return replace(
            self, sizes=[*map(len, bins), *self.sizes[len(bins) :]], bins=bins
        )


@saveable("feature space")
@dataclass(frozen=True)
class FeatureSpace:
    """The fitted bins and categorical levels for a set of :class:`TreeFeatures`.

    Attributes:
        names: One row per 0-based ``feature_no``, with the ``feature`` name and its ``column`` and ``level``.
    """

    features: TreeFeatures
    layout: FeatureLayout
    dictionary: LevelDictionary | None
    names: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, features: TreeFeatures) -> Self:
        """Fit the bins and levels on ``df``. Labels are not required."""
        categorical = [*features.nominal, *features.indicators]
        dictionary, bins = run_concurrently(
            df.sparkSession,
            lambda: (
                LevelDictionary.fit(
                    df, categorical, null_is_level=features.null_is_level
                )
                if categorical
                else None
            ),
            lambda: (
                _compute_quantile_bins(df, features.ordered, features.max_bins)
                if features.ordered
                else []
            ),
        )
        kinds = (
            [ORDERED] * len(bins)
            + [NOMINAL] * len(features.nominal)
            + [INDICATORS] * len(features.indicators)
        )
        layout = FeatureLayout(
            kinds,
            [*map(len, bins), *(dictionary.sizes[name] + 1 for name in categorical)],
            bins,
        )
        return cls(
            features,
            layout,
            dictionary,
            _feature_names(df.sparkSession, features, layout, dictionary),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``INPUTS_COLUMN`` array, holding the ordered values (or ``MISSING``) followed by level indices."""
        values = [
            F.coalesce(finite(column(name).cast("double")), F.lit(MISSING))
            for name in self.features.ordered
        ]
        level_cols = {
            name: f"_level_{i}"
            for i, name in enumerate(self.features.columns[len(values) :])
        }
        for name, level_col in level_cols.items():
            df = self.dictionary.encode(df, name, level_col)
            values.append(F.coalesce(F.col(level_col).cast("double"), F.lit(0.0)))
        return df.withColumn(INPUTS_COLUMN, F.array(*values)).drop(*level_cols.values())


def to_feature_matrix(inputs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert encoded rows to a matrix of shape ``(num_columns, num_rows)``."""
    return np.ascontiguousarray(lists_to_matrix(inputs).T)


def midpoint(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """A number in the middle, at least ``lower`` and below ``higher`` even if they are neighbouring doubles."""
    middle = lower / 2 + upper / 2
    return np.where((lower < middle) & (middle < upper), middle, lower)


def _feature_names(
    spark: SparkSession,
    features: TreeFeatures,
    layout: FeatureLayout,
    dictionary: LevelDictionary | None,
) -> DataFrame:
    non_indicator_cols = [*features.ordered, *features.nominal]
    records = [(i, name, name, None) for i, name in enumerate(non_indicator_cols)]
    names_df = small_table(
        spark,
        records,
        "feature_no bigint, feature string, `column` string, level string",
    )
    if not features.indicators:
        return names_df
    indicator_idx = ordinal_code("feature", list(features.indicators), start=0)
    feature_no = (
        integer_array(layout.first_features[len(non_indicator_cols) :])[indicator_idx]
        + F.col("level_no")
        - 1
    )
    name = indicator_name(
        F.lit(list(features.indicators.values()))[indicator_idx], "level"
    )
    levels_df = dictionary.table.filter(indicator_idx.isNotNull())
    return names_df.union(
        levels_df.select(feature_no, name, "feature", F.col("level").cast("string"))
    )


def _compute_quantile_bins(
    df: DataFrame, names: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Bin each column at its exact quantiles, which unlike sketch-based quantiles do not depend on row order."""
    values = {i: finite(column(name).cast("double")) for i, name in enumerate(names)}
    counts_df = materialize(
        unpivot_measures(df, values, "column", "value")
        .dropna()
        .groupBy("column", "value")
        .count()
    )
    column_stats = sorted(
        counts_df.groupBy("column").agg(F.count("*"), F.sum("count")).collect()
    )
    high_cardinality = {
        i: total for i, num_distinct, total in column_stats if num_distinct > max_bins
    }
    should_bin = F.col("column").isin(*high_cardinality)
    bins_df = counts_df.filter(~should_bin).selectExpr(
        "`column`", "value AS lowest", "value AS highest", "1L AS size"
    )
    if high_cardinality:
        totals = [high_cardinality.get(i, 0) for i in values]
        offset, total = (
            integer_array(counts)[F.col("column")]
            for counts in (accumulate(totals, initial=0), totals)
        )
        quantile = F.floor((F.col("so_far") - offset - 1) / total * max_bins).alias(
            "quantile"
        )
        cumulative_df = running_totals(
            counts_df.filter(should_bin), ["column", "value"], {"so_far": "count"}
        )
        ranges_df = cumulative_df.groupBy("column", quantile).agg(
            F.min("value"), F.max("value"), F.count("*")
        )
        bins_df = bins_df.union(ranges_df.drop("quantile"))
    bin_matrix = to_matrix(bins_df.toArrow().sort_by("lowest"), bins_df.columns)
    return [
        np.vstack([[MISSING, MISSING, 1], bin_matrix[bin_matrix[:, 0] == i, 1:]])
        for i in values
    ]
