"""Batch inference on new throws using a saved stacking ensemble."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.models.persistence import load_model, publish_models
from tablelearn.operators.sampling import DEFAULT_SEED
from tablelearn.plans.darts.stacking import fit_stack
from tablelearn.runtime import scratch_folder
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import DART_THROWS, is_test, read_new_rows, read_table


def score_new_throws(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the fitted ensemble to the ``models`` subdirectory and use it to score test and unlabelled throws."""
    output_dir = output_dir or scratch_folder(spark)
    model_dirs = publish_models(
        spark, f"{output_dir}/models", stack=lambda: fit_stack(spark, input_dir, seed)
    )
    new_throws_df = read_table(spark, input_dir, DART_THROWS).filter(
        is_test() | F.col("competitor").isNull()
    )
    return predict_competitors(spark, new_throws_df, model_dirs["stack"], output_dir)


def predict_competitors(
    spark: SparkSession,
    throws: DataFrame | str,
    model_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a DataFrame or file of throws with a saved ensemble and publish ``predictions``. Labels are optional."""
    throws = read_new_rows(
        spark, throws, DART_THROWS.file_types, [DART_THROWS.label], DART_THROWS.key
    )
    with publish(spark, output_dir) as run:
        return run.table("predictions", load_model(spark, model_dir).predict(throws))
