"""Evaluation metrics for the predefined classifiers on the labelled images."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.metrics import accuracy, confusion_matrix, cross_entropy
from tablelearn.operators.reshape import unpivot_measures
from tablelearn.operators.roc import Roc, approximate_area
from tablelearn.plans.stairs.classifiers import (
    LINEAR_PERCEPTRON,
    PIXELS,
    SIGMOID_PERCEPTRON,
)
from tablelearn.plans.stairs.scoring import with_network_score
from tablelearn.sources.tables import STAIR_IMAGES, is_test, read_table


def stairs_model_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute train and test accuracy for both perceptrons and the two-unit network."""
    images = with_network_score(read_table(spark, input_dir, STAIR_IMAGES))
    predictions = {
        "linear": LINEAR_PERCEPTRON.fires(PIXELS),
        "sigmoid": SIGMOID_PERCEPTRON.fires(PIXELS),
        "network": F.col("predicted_stairs"),
    }
    long_df = unpivot_measures(
        images, predictions, "model", "verdict", keep=["split", "is_stairs"]
    )
    metrics = accuracy(
        long_df, "is_stairs", F.col("verdict").cast("int"), by=["model", "split"]
    )
    return metrics.withColumnRenamed("samples", "images")


def stairs_cross_entropy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the sigmoid perceptron's mean and maximum cross-entropy per split, without clipping extreme losses."""
    images = read_table(spark, input_dir, STAIR_IMAGES)
    losses = cross_entropy(
        images, _is_stairs(), SIGMOID_PERCEPTRON.score(PIXELS), by=["split"]
    )
    return losses.withColumnRenamed("samples", "images")


def stairs_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the linear perceptron's confusion matrix on the test set, with per-class error rates."""
    test_df = read_table(spark, input_dir, STAIR_IMAGES).filter(is_test())
    matrix = confusion_matrix(
        test_df,
        "is_stairs",
        LINEAR_PERCEPTRON.fires(PIXELS).cast("int"),
        classes=[0, 1],
    )
    return matrix.withColumnRenamed("samples", "images")


def stairs_roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the linear perceptron's full ROC curve per split, with one point per distinct score."""
    score = LINEAR_PERCEPTRON.numerator(PIXELS).cast("bigint")
    return Roc.of(
        read_table(spark, input_dir, STAIR_IMAGES), score, _is_stairs(), by=["split"]
    ).curve()


def approx_roc_auc(
    spark: SparkSession, input_dir: str, max_error: float = 0.002
) -> DataFrame:
    """Estimate the two-unit network's ROC AUC per split to within ``max_error``.

    The approximation avoids sorting the high-cardinality scores.
    """
    images = with_network_score(read_table(spark, input_dir, STAIR_IMAGES))
    return approximate_area(images, "prob_stairs", _is_stairs(), ["split"], max_error)


def _is_stairs() -> Column:
    return F.col("is_stairs") == 1
