"""Approximate k-NN classification of embeddings, which are too high-dimensional for an exact spatial search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.numeric import is_finite
from tablelearn.models.approximate_neighbours import approximate_neighbours
from tablelearn.sources.tables import EMBEDDINGS, read_table


def approx_knn_neighbours(
    spark: SparkSession, input_dir: str, k: int = 10, dimensions: int = 64
) -> DataFrame:
    """Find the approximate nearest neighbours of each valid, labelled embedding and predict its label by vote."""
    is_valid = (F.array_size("embedding") == dimensions) & F.forall(
        "embedding", is_finite
    )
    valid_df = read_table(spark, input_dir, EMBEDDINGS).filter(
        F.col("label").isNotNull() & is_valid
    )
    return approximate_neighbours(valid_df, "vec_id", "embedding", "label", k)
