"""Categorical encodings that are fitted on one DataFrame and applied unchanged to any other.

Fitted levels are stored in DataFrames, so cardinality is not limited by the memory of a single machine.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.categories import ordinal_code
from tablelearn.functions.columns import column, integer_array, quoted
from tablelearn.models.persistence import saveable
from tablelearn.operators.joins import lookup_join
from tablelearn.operators.ordering import number_rows
from tablelearn.operators.reshape import unpivot_measures
from tablelearn.runtime import (
    collect_bounded,
    row_bytes,
    materialize_with_stats,
    within_broadcast_limit,
)

MAX_CLASSES = 1_000
COLUMNS_PER_GROUP = 1_000
# MLlib stores metadata for every vector slot in the query plan.
MAX_VECTOR_WIDTH = 1_000_000

# Placeholder names for missing values and pooled rare levels.
MISSING_LEVEL = "NA_Val"
POOLED_LEVEL = "Other_Val"
STRICT_POOLED_LEVEL = "other"


def class_labels(df: DataFrame, label_col: str) -> list:
    """Return the distinct non-null values of a label column in ascending order."""
    labels_df = (
        df.select(column(label_col)).filter(column(label_col).isNotNull()).distinct()
    )
    return sorted(
        row[0]
        for row in collect_bounded(labels_df, MAX_CLASSES, f"classes in {label_col}")
    )


@saveable("level dictionary")
@dataclass(frozen=True)
class LevelDictionary:
    """Maps the levels of categorical features to consecutive indices starting at 1.

    Attributes:
        table: One row per ``feature`` and ``level``, with its ``samples`` count, its ``level_no`` within the feature
            and its ``column_no`` across the concatenated indicator blocks of all features.
        sizes: The number of levels of each feature.
        small: True if the whole table can be broadcast; otherwise the size is checked separately for each feature.
    """

    table: DataFrame
    sizes: dict[str, int]
    small: bool | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        first_seen_by: str | None = None,
        null_is_level: bool = True,
    ) -> Self:
        """Learn the levels of features that share a data type, sorted ascending with nulls first.

        If ``first_seen_by`` names a unique column, levels are ordered by their minimum value in that column instead.
        """
        long_df = unpivot_measures(
            df,
            features,
            "feature",
            "level",
            keep=[first_seen_by] if first_seen_by else [],
        )
        if not null_is_level:
            long_df = long_df.filter(F.col("level").isNotNull())
        sort_key = F.min(column(first_seen_by)) if first_seen_by else F.col("level")
        counts_df = long_df.groupBy("feature", "level").agg(
            F.count("*").alias("samples"), sort_key.alias("_place")
        )
        feature_idx = ordinal_code("feature", features, start=0)
        indexed_df = number_rows(counts_df, [feature_idx, "_place"], "column_no").drop(
            "_place"
        )
        feature_stats = (
            indexed_df.groupBy("feature")
            .agg(F.count("*"), F.sum(row_bytes(indexed_df)))
            .collect()
        )
        sizes = dict.fromkeys(features, 0) | {
            feature: num_levels for feature, num_levels, _ in feature_stats
        }
        can_broadcast = within_broadcast_limit(
            df.sparkSession, sum(size_bytes for *_, size_bytes in feature_stats)
        )
        column_offset = integer_array(accumulate(sizes.values(), initial=0))[
            feature_idx
        ]
        return cls(
            indexed_df.withColumn("level_no", F.col("column_no") - column_offset),
            sizes,
            can_broadcast or None,
        )

    @property
    def width(self) -> int:
        """The total number of levels across all features."""
        return sum(self.sizes.values())

    def encode(self, df: DataFrame, feature: str, output_col: str) -> DataFrame:
        """Add each row's level index, or null for an unseen level."""
        levels_df = self._levels(feature).select(
            F.col("level").alias(feature), F.col("level_no").alias(output_col)
        )
        return lookup_join(df, levels_df, feature, small=self.small)

    def one_hot_columns(
        self,
        df: DataFrame,
        feature: str,
        prefix: str,
        drop_baseline: bool = False,
        max_columns: int | None = None,
    ) -> Iterator[DataFrame]:
        """Add one 0/1 column per level, named ``prefix`` plus the level. Unseen levels encode as all zeros.

        Yields one DataFrame per group of columns, each appended to ``df``, so any number of levels is supported.
        There is a single group unless the columns exceed ``max_columns`` or have names that differ only in case, which
        Spark cannot distinguish. ``drop_baseline`` omits the first level, as an unpenalised model requires.
        """
        encoded_df = self.encode(df, feature, "_level_no")
        first_level = 1 + drop_baseline
        max_columns = max_columns or COLUMNS_PER_GROUP
        for start in range(
            first_level, max(first_level, self.sizes[feature]) + 1, max_columns
        ):
            levels_df = self._levels(feature).filter(
                F.col("level_no").between(start, start + max_columns - 1)
            )
            groups, name_counts = defaultdict(list, {0: []}), Counter()
            for level, level_no in sorted(
                levels_df.collect(), key=lambda row: row.level_no
            ):
                name = f"{prefix}{MISSING_LEVEL if level is None else level}"
                groups[name_counts[name.casefold()]].append(
                    f"int(_level_no <=> {level_no}) AS {quoted(name)}"
                )
                name_counts[name.casefold()] += 1
            yield from (
                encoded_df.selectExpr(*map(quoted, df.columns), *group)
                for group in groups.values()
            )

    def sparse_matrix(
        self, df: DataFrame, key: str, numeric_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Build a sparse matrix in coordinate format, with ``numeric_cols`` followed by the indicator blocks.

        Returns ``key, column_no, feature, level, cell, width``. A missing numeric value produces a null cell, whereas
        zeros are omitted. An unseen level produces no cell.
        """
        null_level = F.lit(None).cast(self.table.schema["level"].dataType)
        null_index = F.lit(None).cast("bigint")

        def make_entry(
            feature: str, level: Column, cell: Column, position: Column
        ) -> Column:
            fields = {
                "feature": F.lit(feature),
                "level": level,
                "cell": cell.cast("double"),
                "_position": position,
            }
            return F.struct(*[value.alias(name) for name, value in fields.items()])

        numerics = [
            make_entry(name, null_level, column(name), F.lit(i))
            for i, name in enumerate(numeric_cols, start=1)
        ]
        indicators = [
            make_entry(name, column(name), F.lit(1), null_index) for name in self.sizes
        ]
        cells_df = df.select(
            column(key), F.inline(F.array(*numerics, *indicators))
        ).filter(~F.col("cell").eqNullSafe(0))
        levels_df = self.table.select("feature", "level", "column_no")
        return (
            lookup_join(cells_df, levels_df, ["feature", "level"], small=self.small)
            .withColumn(
                "column_no",
                F.coalesce("_position", F.col("column_no") + len(numeric_cols)),
            )
            .filter(F.col("column_no").isNotNull())
            .select(column(key), "column_no", "feature", "level", "cell")
            .withColumn("width", F.lit(len(numeric_cols) + self.width).cast("bigint"))
        )

    def vectors(
        self, df: DataFrame, numeric_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add each row of :meth:`sparse_matrix` as an MLlib vector, with NaN for missing numeric values."""
        if self.width > MAX_VECTOR_WIDTH:
            raise ValueError(
                f"{self.width:,} levels are too many for MLlib vectors. Use sparse_matrix instead."
            )
        sizes = {feature: size for feature, size in self.sizes.items() if size}
        index_cols, vector_cols = (
            [f"_{kind}_{i}" for i in range(len(sizes))] for kind in ("index", "block")
        )
        for (feature, size), index_col in zip(sizes.items(), index_cols):
            # Unseen levels map to an extra index, which the encoder drops. The metadata saves it a pass over the data.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            df = self.encode(df, feature, index_col).withColumn(
                index_col, F.coalesce(F.col(index_col) - 1, F.lit(size))
            )
            df = df.withMetadata(index_col, metadata)
        df = (
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=True)
            .fit(df)
            .transform(df)
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *vector_cols],
            outputCol=output_col,
            handleInvalid="keep",
        )
        return assembler.transform(df).drop(*index_cols, *vector_cols)

    def _levels(self, feature: str) -> DataFrame:
        return self.table.filter(F.col("feature") == feature).select(
            "level", "level_no"
        )


@saveable("rare level pool")
@dataclass(frozen=True)
class RareLevelPool:
    """Pools the levels of a string feature that have too few training samples to learn from.

    Attributes:
        counts: The fitted lookup table: one row per value of ``feature``, including null, with its ``train_samples``.
        small: Whether ``counts`` can be broadcast, or None if its size is unknown.
    """

    counts: DataFrame
    feature: str
    min_samples: int = 2
    small: bool | None = None

    @classmethod
    def fit(cls, df: DataFrame, feature: str, min_samples: int = 2) -> Self:
        """Count the training rows per level."""
        counts = materialize_with_stats(
            df.groupBy(column(feature)).agg(F.count("*").alias("train_samples"))
        )
        return cls(counts.rows, feature, min_samples, counts.small)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``train_samples`` and the pooled level under a lenient and a strict rule.

        ``category`` always keeps missing values separate and pools unseen levels with rare ones. ``category_strict``
        treats missing values like any other level and is null for unseen levels.
        """
        level = column(self.feature)
        samples = F.coalesce("train_samples", F.lit(0))
        is_rare = samples < self.min_samples
        lenient = (
            F.when(level.isNull(), MISSING_LEVEL)
            .when(is_rare, POOLED_LEVEL)
            .otherwise(level)
        )
        strict = F.when(~is_rare, F.coalesce(level, F.lit(MISSING_LEVEL))).when(
            samples > 0, STRICT_POOLED_LEVEL
        )
        joined_df = lookup_join(df, self.counts, self.feature, small=self.small)
        return joined_df.withColumns(
            {"train_samples": samples, "category": lenient, "category_strict": strict}
        )
