"""Data loading and feature preparation for the darts classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.numeric import all_finite, radial_distance
from tablelearn.operators.sampling import assign_round_robin_folds
from tablelearn.sources.tables import DART_THROWS, is_test, is_train, read_table

COORDINATES = ("x_coord", "y_coord")
LINEAR_FEATURES = (*COORDINATES, "dist_from_center")
FOLDS = 5


def read_valid_throws(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the throws that have finite coordinates."""
    return read_table(spark, input_dir, DART_THROWS).filter(all_finite(COORDINATES))


def with_model_columns(throws_df: DataFrame) -> DataFrame:
    """Add ``dist_from_center`` and a null ``fold`` column."""
    return throws_df.withColumns(
        {
            "dist_from_center": radial_distance(*COORDINATES),
            "fold": F.lit(None).cast("int"),
        }
    )


def read_train_test(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read valid throws as train and test sets, dropping unlabelled training rows. ``fold`` is null in both."""
    throws_df = with_model_columns(read_valid_throws(spark, input_dir))
    train_df = throws_df.filter(is_train() & F.col("competitor").isNotNull())
    return train_df.drop("split"), throws_df.filter(is_test()).drop("split")


def with_fixed_folds(train_df: DataFrame) -> DataFrame:
    """Assign stratified folds round-robin, ordered by competitor and throw ID, so no seed is needed."""
    return assign_round_robin_folds(train_df, ["competitor", "throw_id"], FOLDS)
