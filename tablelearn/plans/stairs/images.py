"""Reshaping, captioning and publishing the images."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.categories import ordinal_code
from tablelearn.functions.text import extract_integer, format_fraction
from tablelearn.operators.joins import join_group_summary
from tablelearn.operators.ordering import number_rows
from tablelearn.operators.reshape import unpivot_measures
from tablelearn.operators.sampling import DEFAULT_SEED, train_test_split
from tablelearn.plans.stairs.classifiers import (
    LINEAR_PERCEPTRON,
    NOT_STAIRS,
    PIXELS,
    STAIRS,
)
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import STAIR_IMAGES, read_table

TEST_SHARE = Fraction(1, 5)


def unpivot_pixels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the images to one row per pixel, with its coordinates and caption for plotting."""
    pixel_cols = {pixel.upper(): pixel for pixel in PIXELS}
    long_df = unpivot_measures(
        read_table(spark, input_dir, STAIR_IMAGES),
        pixel_cols,
        "pixel",
        "intensity",
        ["image_id", "is_stairs"],
    )
    return long_df.select(
        "image_id",
        "pixel",
        extract_integer("pixel", r"R(\d+)").alias("row_no"),
        extract_integer("pixel", r"C(\d+)").alias("col_no"),
        "intensity",
        F.when(F.col("is_stairs") == 1, STAIRS)
        .when(F.col("is_stairs") == 0, NOT_STAIRS)
        .alias("label"),
        F.concat(
            F.lit("x"),
            ordinal_code("pixel", list(pixel_cols)),
            F.lit(" = "),
            "intensity",
        ).alias("caption"),
    )


def order_score_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Caption each distinct image with its pixels, linear score and predicted class, and rank the captions by score."""
    images = read_table(spark, input_dir, STAIR_IMAGES)
    distinct_images = images.groupBy(*PIXELS).agg(
        F.count("*").alias("images"), F.min("image_id").alias("first_id")
    )
    model = LINEAR_PERCEPTRON
    score_text = format_fraction(model.numerator(PIXELS), model.scale, decimals=2)
    prediction = F.when(model.fires(PIXELS), STAIRS).otherwise(NOT_STAIRS)
    caption = F.concat(
        F.lit("x = ["),
        F.concat_ws(", ", *PIXELS),
        F.lit("]\nŷ = "),
        score_text,
        F.lit(" → "),
        prediction,
    )
    return number_rows(
        distinct_images, [model.numerator(PIXELS), "first_id"], "level_no"
    ).select(
        caption.alias("caption"),
        model.score(PIXELS).alias("score"),
        "images",
        "level_no",
    )


def publish_stair_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the images new ids in random order and hold out exactly 20% for testing.

    Publishes ``stair_images/train.csv`` and ``test.csv``, each sorted by the new id. Returns the rows read back from
    the published files, with their row number within each file.
    """
    images = read_table(spark, input_dir, STAIR_IMAGES).drop("split")
    split_df = train_test_split(images, "image_id", TEST_SHARE, seed, "new_id", "split")
    output_df = split_df.select("image_id", "new_id", *PIXELS, "is_stairs", "split")
    with publish(spark, output_dir) as run:
        published = run.csv_per_split("stair_images", output_df)
    # New ids are contiguous within each split.
    published = join_group_summary(
        published,
        split_df.groupBy("split").agg(F.min("new_id").alias("first_id")),
        ["split"],
    )
    file_row = F.col("new_id") - F.col("first_id") + 1
    return (
        published.withColumn("file_row", file_row)
        .drop("first_id")
        .withColumnRenamed("split", "new_split")
    )
