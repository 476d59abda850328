"""Positional holdout split for job titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.ordering import number_rows
from tablelearn.sources.tables import JOB_TITLES, read_table


def slice_titles_by_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign row numbers in ``title_id`` order and return the last sixth of the titles as a holdout set."""
    numbered = number_rows(
        read_table(spark, input_dir, JOB_TITLES), ["title_id"], "row_no"
    )
    holdout = numbered.filter(F.col("row_no") > 5 * numbered.count() // 6)
    return holdout.select("title_id", "row_no", "job_title", "job_category")
