"""Training of the softmax stairs classifier using full-batch gradient descent on unscaled pixels.

Weights are checkpointed to the output directory during training, so an interrupted job resumes when rerun. With
``in_sql``, executors do not need Python, but each epoch incurs query planning overhead, which is slower on small data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.models.network import Network, NetworkTrainer, weight_table
from tablelearn.operators.joins import join_group_summary
from tablelearn.operators.metrics import accuracy
from tablelearn.plans.stairs.classifiers import CLASSES, PIXELS, INITIAL_NETWORK
from tablelearn.runtime import scratch_folder
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import STAIR_IMAGES, is_test, is_train, read_table

EPOCHS = 1_500
LEARNING_RATE = 0.1
HIDDEN_UNITS = 2
REPORT_EVERY = 100


def stairs_gradient_step(
    spark: SparkSession, input_dir: str, network: Network = INITIAL_NETWORK
) -> DataFrame:
    """Compute the gradient of the mean training loss with respect to each weight, and the weights after one step."""
    gradient = network.gradient(
        read_table(spark, input_dir, STAIR_IMAGES).filter(is_train()),
        PIXELS,
        _target_unit_index(),
    )
    return weight_table(
        spark,
        gradient=gradient,
        new_weight=network.stepped(gradient, LEARNING_RATE).layers,
    )


def stairs_training_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    epochs: int = EPOCHS,
    in_sql: bool = False,
) -> DataFrame:
    """Train the network and return its loss and accuracy per epoch. Publishes ``history`` and the final ``weights``."""
    images = read_table(spark, input_dir, STAIR_IMAGES)
    network, history = _train(images, INITIAL_NETWORK, epochs, output_dir, in_sql)
    with publish(spark, output_dir) as run:
        run.tables(weights=weight_table(spark, weight=network.layers))
        return run.table("history", history.withColumnRenamed("samples", "images"))


def classify_stairs_network(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    epochs: int = EPOCHS,
    seed: int | None = None,
    in_sql: bool = False,
) -> DataFrame:
    """Train the network and classify the test images.

    If ``seed`` is set, weights are initialised randomly between -0.01 and 0.01 instead of from ``INITIAL_NETWORK``.
    Publishes ``predictions``, the final ``weights``, and ``progress`` (metrics at epoch 0 and every 100 epochs).
    """
    images = read_table(spark, input_dir, STAIR_IMAGES)
    initial_network = (
        INITIAL_NETWORK
        if seed is None
        else Network.random([len(PIXELS), HIDDEN_UNITS, len(CLASSES)], seed)
    )
    network, history = _train(images, initial_network, epochs, output_dir, in_sql)
    scored = (
        network.forward(images.filter(is_test()), PIXELS)
        .select("image_id", "is_stairs", F.col("output")[0].alias("prob_stairs"))
        .withColumn("predicted", (F.col("prob_stairs") >= 0.5).cast("int"))
    )
    test_accuracy = accuracy(scored, "is_stairs", "predicted").select(
        F.col("accuracy").alias("test_accuracy")
    )
    with publish(spark, output_dir) as run:
        return run.tables(
            predictions=join_group_summary(scored, test_accuracy),
            weights=weight_table(spark, weight=network.layers),
            progress=history.filter(
                F.col("epoch").isin(*range(0, epochs + 1, REPORT_EVERY))
            ),
        )["predictions"]


def _train(
    images: DataFrame,
    initial_network: Network,
    epochs: int,
    output_dir: str | None,
    in_sql: bool,
) -> tuple[Network, DataFrame]:
    with NetworkTrainer(
        images.filter(is_train()), PIXELS, _target_unit_index(), in_sql
    ) as trainer:
        return trainer.train(
            initial_network,
            epochs,
            LEARNING_RATE,
            f"{output_dir or scratch_folder(images.sparkSession)}/state",
        )


def _target_unit_index() -> Column:
    return 1 - F.col("is_stairs")
