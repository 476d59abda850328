"""Label statistics and evaluation metrics, each computed in one pass with partial aggregation, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column, columns
from tablelearn.functions.numeric import log_loss
from tablelearn.operators.ordering import number_rows
from tablelearn.runtime import small_table


def hit_ratio(
    df: DataFrame, label_col: str, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Compute the ratio of true labels (``hits``) to non-null labels (``labelled``). Supports streaming input."""
    counts_df = df.groupBy(*columns(by)).agg(
        F.count("*").alias("samples"),
        F.count(column(label_col)).alias("labelled"),
        F.count_if(column(label_col)).alias("hits"),
    )
    return counts_df.withColumn("hit_ratio", F.try_divide("hits", "labelled"))


def class_distribution(df: DataFrame, label_col: str, by: Sequence[str]) -> DataFrame:
    """Return the row count and ``share`` of each class within its group. Null is treated as its own class."""
    counts_df = df.groupBy(*columns(by), column(label_col)).agg(
        F.count("*").alias("samples")
    )
    return counts_df.withColumn(
        "share",
        F.col("samples") / F.sum("samples").over(Window.partitionBy(*columns(by))),
    )


def accuracy(
    df: DataFrame, label_col: str, pred_col: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``samples``, ``correct`` and ``accuracy`` over labelled rows. Null predictions count as incorrect."""
    counts_df = (
        df.filter(column(label_col).isNotNull())
        .groupBy(*columns(by))
        .agg(
            F.count("*").alias("samples"),
            F.count_if(column(label_col) == column(pred_col)).alias("correct"),
        )
    )
    return counts_df.withColumn("accuracy", F.try_divide("correct", "samples"))


def confusion_matrix(
    df: DataFrame, label_col: str, pred_col: ColumnOrName, classes: Sequence
) -> DataFrame:
    """Count ``samples`` for every (``truth``, ``predicted``) class pair and compute ``class_error`` per true class."""
    pairs_df = df.select(
        column(label_col).alias("truth"),
        column(pred_col).alias("predicted"),
        F.lit(1).alias("samples"),
    )
    pairs_df = pairs_df.filter(
        F.col("truth").isin(*classes) & F.col("predicted").isin(*classes)
    )
    zero_counts = [
        (actual, predicted, 0) for actual in classes for predicted in classes
    ]
    counts_df = (
        pairs_df.unionByName(
            small_table(df.sparkSession, zero_counts, pairs_df.schema.toDDL())
        )
        .groupBy("truth", "predicted")
        .agg(F.sum("samples").alias("samples"))
    )
    class_window = Window.partitionBy("truth")
    misclassified = F.when(
        F.col("truth") != F.col("predicted"), F.col("samples")
    ).otherwise(0)
    error_rate = F.try_divide(
        F.sum(misclassified).over(class_window), F.sum("samples").over(class_window)
    )
    return counts_df.withColumn("class_error", error_rate)


def cross_entropy(
    df: DataFrame,
    is_positive: ColumnOrName,
    logit: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the sample count and the mean and maximum binary log loss over labelled rows, without clipping."""
    losses_df = df.filter(column(is_positive).isNotNull()).withColumn(
        "_loss", log_loss(logit, is_positive)
    )
    return losses_df.groupBy(*columns(by)).agg(
        F.count("*").alias("samples"),
        F.avg("_loss").alias("cross_entropy"),
        F.max("_loss").alias("worst_loss"),
    )


def squared_error(label_col: ColumnOrName, pred_col: ColumnOrName) -> Column:
    """Return the squared error, or null if either input is null."""
    error = column(pred_col) - column(label_col)
    return error * error


def rmse(label_col: ColumnOrName, pred_col: ColumnOrName) -> Column:
    """Return an aggregate expression for root mean squared error, ignoring rows where either input is null."""
    return F.sqrt(F.avg(squared_error(label_col, pred_col)))


def residual_table(
    df: DataFrame, key_col: str, label_col: str, pred_col: str
) -> DataFrame:
    """Return each row's ``squared_error`` and ``error_rank``, sorted by ascending error with nulls last."""
    errors_df = df.select(
        *columns([key_col, label_col, pred_col]),
        squared_error(label_col, pred_col).alias("squared_error")
    )
    return number_rows(
        errors_df, [F.asc_nulls_last("squared_error"), key_col], "error_rank"
    )
