"""Image scoring and sensitivity analysis for classifiers with fixed weights."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.numeric import argmax_label, clamp, logistic
from tablelearn.models.network import Network, Perceptron
from tablelearn.operators.reshape import unpivot_measures
from tablelearn.plans.stairs.classifiers import (
    BLACK,
    CLASSES,
    LINEAR_PERCEPTRON,
    NETWORKS,
    PIXELS,
    SIGMOID_PERCEPTRON,
    INITIAL_NETWORK,
)
from tablelearn.sources.tables import STAIR_IMAGES, read_table

CURVE_POINTS = 1_000
CURVE_LIMIT = 12


def with_network_score(
    images: DataFrame, network: Network = NETWORKS["two"]
) -> DataFrame:
    """Add the ``hidden`` activations, ``prob_stairs`` and ``predicted_stairs`` from a single-output network."""
    scored = network.forward(images, PIXELS).withColumn(
        "prob_stairs", F.col("output")[0]
    )
    return scored.withColumn("predicted_stairs", F.col("prob_stairs") > 0.5).drop(
        "output"
    )


def score_stairs_perceptrons(
    spark: SparkSession,
    input_dir: str,
    linear: Perceptron = LINEAR_PERCEPTRON,
    sigmoid: Perceptron = SIGMOID_PERCEPTRON,
) -> DataFrame:
    """Score every image with a linear perceptron and a sigmoid perceptron."""
    return read_table(spark, input_dir, STAIR_IMAGES).select(
        "image_id",
        linear.score(PIXELS).alias("linear_score"),
        linear.fires(PIXELS).alias("linear_stairs"),
        sigmoid.score(PIXELS).alias("z"),
        sigmoid.probability(PIXELS).alias("prob_stairs"),
        sigmoid.fires(PIXELS).alias("sigmoid_stairs"),
    )


def score_stairs_networks(
    spark: SparkSession, input_dir: str, networks: Mapping[str, Network] = NETWORKS
) -> DataFrame:
    """Score every image with each network in a single scan, including the hidden-layer activations."""
    images = read_table(spark, input_dir, STAIR_IMAGES)
    result_cols = {name: f"result_{index}" for index, name in enumerate(networks)}
    for name, network in networks.items():
        scored = with_network_score(images, network)
        images = scored.withColumn(
            result_cols[name], F.struct("hidden", "prob_stairs", "predicted_stairs")
        )
    return unpivot_measures(
        images, result_cols, "network", "result", keep=["image_id"]
    ).select("image_id", "network", "result.*")


def stairs_softmax_forward(
    spark: SparkSession, input_dir: str, network: Network = INITIAL_NETWORK
) -> DataFrame:
    """Run a softmax network's forward pass, returning hidden activations, class probabilities and the prediction."""
    hidden_cols = [
        F.col("hidden")[unit].alias(f"hidden_{unit + 1}")
        for unit in range(len(network.layers[-2]))
    ]
    prob_stairs = F.col("output")[0]
    prob_not_stairs = F.col("output")[1]
    return network.forward(read_table(spark, input_dir, STAIR_IMAGES), PIXELS).select(
        "image_id",
        *hidden_cols,
        prob_stairs.alias("prob_stairs"),
        prob_not_stairs.alias("prob_not_stairs"),
        argmax_label([prob_stairs, prob_not_stairs], CLASSES).alias("predicted"),
    )


def stairs_what_if(
    spark: SparkSession, input_dir: str, pixel: str = "r2c1", darken_by: int = 60
) -> DataFrame:
    """Score every image before and after darkening a pixel.

    The linear score changes in proportion to the change in intensity, while the sigmoid probability does not.
    """
    perturbed_col = f"{pixel}_after"
    perturbed_pixels = [perturbed_col if name == pixel else name for name in PIXELS]
    linear = LINEAR_PERCEPTRON
    sigmoid = SIGMOID_PERCEPTRON
    images = read_table(spark, input_dir, STAIR_IMAGES).withColumn(
        perturbed_col, clamp(F.col(pixel) + darken_by, 0, BLACK)
    )
    return images.select(
        "image_id",
        perturbed_col,
        linear.score(PIXELS).alias("linear_before"),
        linear.score(perturbed_pixels).alias("linear_after"),
        (
            (linear.numerator(perturbed_pixels) - linear.numerator(PIXELS))
            / linear.scale
        ).alias("linear_change"),
        sigmoid.probability(PIXELS).alias("prob_before"),
        sigmoid.probability(perturbed_pixels).alias("prob_after"),
        (sigmoid.fires(perturbed_pixels) & ~sigmoid.fires(PIXELS)).alias("flipped"),
    )


def sigmoid_curve_counts(
    spark: SparkSession,
    input_dir: str,
    height: float = 1.0,
    slope: float = 1.0,
    offset: float = 0.0,
) -> DataFrame:
    """Evaluate the logistic curve on a uniform grid, with image counts binned by the sigmoid perceptron's logit."""
    model = SIGMOID_PERCEPTRON
    num_intervals = CURVE_POINTS - 1
    # Use integer arithmetic until the final division so that scores exactly on a grid point are binned correctly.
    shifted_score = model.numerator(PIXELS).cast("bigint") + CURVE_LIMIT * model.scale
    bin_index = clamp(
        F.floor(shifted_score * num_intervals / (2 * CURVE_LIMIT * model.scale)),
        0,
        num_intervals,
    )
    binned = read_table(spark, input_dir, STAIR_IMAGES).select(
        bin_index.alias("id"), F.lit(1).alias("images")
    )
    grid = spark.range(CURVE_POINTS, numPartitions=1).withColumn("images", F.lit(0))
    counts = binned.unionByName(grid).groupBy("id").agg(F.sum("images").alias("images"))
    x = -CURVE_LIMIT + 2 * CURVE_LIMIT * F.col("id") / num_intervals
    y = logistic(x, height, slope, offset)
    return counts.select(
        F.col("id").cast("int").alias("point_no"), x.alias("x"), y.alias("y"), "images"
    )
