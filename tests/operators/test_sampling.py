from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tablelearn.operators.sampling import (
    assign_random_folds,
    sample_exact,
    train_test_split,
)
from tests.support import to_pandas


def test_stratified_folds_are_balanced_and_independent_of_row_order(
    spark, many_partitions
):
    df = spark.range(1_003).withColumn(
        "label", F.when(F.col("id") > 6, F.col("id") % 3 == 0)
    )
    folds = to_pandas(
        assign_random_folds(df, "id", 5, seed=1, stratify=["label"]), "id"
    )
    for _, stratum in [(None, folds), *folds.groupby(folds.label.astype(str))]:
        fold_sizes = stratum.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    assert folds.equals(
        to_pandas(
            assign_random_folds(
                df.orderBy(F.desc("id")).repartition(3), "id", 5, 1, ["label"]
            ),
            "id",
        )
    )


@pytest.mark.parametrize(
    ("total", "size", "test_rows"),
    [(10, Fraction(1, 4), 2), (14, Fraction(1, 4), 4), (9, 7, 7)],
)
def test_split_is_exact_and_rounds_half_to_even(spark, total, size, test_rows):
    actual = to_pandas(
        train_test_split(spark.range(total), "id", size, 1, "position", "split")
    )
    assert (
        sorted(actual.id) == list(range(total))
        and (actual.split == "test").sum() == test_rows
    )


def test_different_seeds_produce_different_samples(spark):
    first, second = (
        to_pandas(sample_exact(spark.range(1_000), "id", 50, seed, "draw"))
        for seed in (1, 2)
    )
    assert first.draw.tolist() == list(range(1, 51)) and first.id.is_unique
    assert len(set(first.id) & set(second.id)) < 10
