"""Predict the competitor for each throw with k-nearest neighbours (k-NN)."""

from pyspark.sql import DataFrame, SparkSession

from tablelearn.models.neighbours import NeighbourVotes
from tablelearn.models.selection import GridSearch
from tablelearn.plans.darts.throws import COORDINATES, read_train_test, with_fixed_folds

DEFAULT_K = 10
MAX_K = 30


def find_neighbour_votes(
    train_df: DataFrame, query_df: DataFrame, max_k: int
) -> NeighbourVotes:
    """Return the votes per competitor among each query row's nearest training throws."""
    return NeighbourVotes.search(train_df, query_df, COORDINATES, "competitor", max_k)


def tune_k(votes: NeighbourVotes, train_df: DataFrame) -> GridSearch:
    """Cross-validate every k covered by the neighbour search."""
    return GridSearch(votes.cross_validate(train_df), tolerance=1e-12)


def darts_knn_classify(
    spark: SparkSession, input_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Classify test throws using exact k-NN on the training set."""
    train_df, test_df = read_train_test(spark, input_dir)
    predictions_df = find_neighbour_votes(train_df, test_df, k).classify(test_df, k)
    return predictions_df.select(
        "throw_id", "competitor", "predicted", "votes", "voters"
    )


def darts_knn_out_of_fold(
    spark: SparkSession, input_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Return out-of-fold k-NN predictions on the training set, for use in stacking."""
    train_df = with_fixed_folds(read_train_test(spark, input_dir)[0])
    return (
        find_neighbour_votes(train_df, train_df, k)
        .classify(train_df, k)
        .select("throw_id", "fold", "competitor", "predicted")
    )


def darts_knn_grid_search(
    spark: SparkSession, input_dir: str, max_k: int = MAX_K
) -> DataFrame:
    """Return per-fold cross-validation accuracy for every k up to ``max_k``, flagging the best k."""
    train_df = with_fixed_folds(read_train_test(spark, input_dir)[0])
    search = tune_k(find_neighbour_votes(train_df, train_df, max_k), train_df)
    return search.fold_table(spark, "k").withColumnRenamed("samples", "throws")
