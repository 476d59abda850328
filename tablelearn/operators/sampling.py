"""Random shuffling, exact-size sampling, train/test splits and cross-validation folds.

Random order comes from a seeded hash of each row's unique key. Unlike ``rand`` and ``randomSplit``, it does not
depend on row order or partitioning, so results are deterministic across reruns and task retries.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column
from tablelearn.operators.ordering import first_rows, number_rows

DEFAULT_SEED = 2016


def random_order(key_col: ColumnOrName, seed: int) -> list[Column]:
    """Return sort keys for a seeded random ordering."""
    return [F.xxhash64(F.lit(seed).cast("bigint"), column(key_col)), column(key_col)]


def shuffle_rows(df: DataFrame, key_col: str, seed: int, output_col: str) -> DataFrame:
    """Sort rows in random order and add 1-based row numbers in ``output_col``."""
    return number_rows(df, random_order(key_col, seed), output_col)


def sample_exact(
    df: DataFrame,
    key_col: str,
    size: int,
    seed: int,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sample ``size`` rows per group (all rows if fewer) without replacement, numbering them in ``output_col``."""
    if by:
        return first_rows(df, random_order(key_col, seed), size, output_col, by)
    return shuffle_rows(df, key_col, seed, output_col).filter(
        column(output_col) <= size
    )


def train_test_split(
    df: DataFrame,
    key_col: str,
    test_size: int | Fraction | float,
    seed: int,
    position_col: str,
    output_col: str,
) -> DataFrame:
    """Shuffle the rows, number them in ``position_col``, and assign the last to ``test`` and the rest to ``train``.

    ``test_size`` is a row count or a fraction of the total, in which case the count is rounded half to even.
    """
    shuffled_df = shuffle_rows(df, key_col, seed, position_col)
    total = shuffled_df.count()
    test_count = test_size if isinstance(test_size, int) else round(total * test_size)
    return shuffled_df.withColumn(
        output_col,
        F.when(column(position_col) > total - test_count, "test").otherwise("train"),
    )


def assign_round_robin_folds(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_folds: int
) -> DataFrame:
    """Assign each row a ``fold`` from 1 to ``num_folds``, round-robin in the given order."""
    numbered_df = number_rows(df, order_by, "fold")
    return numbered_df.withColumn("fold", fold_from_key(F.col("fold") - 1, num_folds))


def assign_random_folds(
    df: DataFrame, key_col: str, num_folds: int, seed: int, stratify: Sequence[str] = ()
) -> DataFrame:
    """Add a random ``fold``. Fold sizes differ by at most one, overall and within each stratum."""
    return assign_round_robin_folds(
        df, [*stratify, *random_order(key_col, seed)], num_folds
    )


def fold_from_key(key_col: ColumnOrName, num_folds: int) -> Column:
    """Map an integer key to a fold from 1 to ``num_folds``. Assignments are stable as the table grows."""
    return (F.pmod(column(key_col), num_folds) + 1).cast("int")
