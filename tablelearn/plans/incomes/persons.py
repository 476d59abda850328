"""Readers and shared constants for person-level income data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.numeric import finite
from tablelearn.sources.tables import INCOMES, is_test, is_train, read_table

# Geographic levels mapped to their id columns, most granular first.
GEO_LEVELS = {"city": "city_id", "region": "region_id", "country": "country_id"}
# Prefixes for one-hot feature names, e.g. City17.
INDICATOR_PREFIXES = {"country_id": "Country", "region_id": "Region", "city_id": "City"}
GROUP_FEATURES = tuple(
    f"{level}_{stat}" for level in GEO_LEVELS for stat in ("count", "mean")
)
FOLDS = 5


def read_persons(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated persons with ``person_id`` and the given columns (all by default).

    Non-finite incomes are replaced with null.
    """
    persons = read_table(spark, input_dir, INCOMES).withColumn(
        "income", finite("income")
    )
    return (persons.select("person_id", *columns) if columns else persons).distinct()


def read_raw_test_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the test rows including duplicates, so that skewed join keys can be detected without a shuffle."""
    return read_table(spark, input_dir, INCOMES).filter(is_test())


def is_fitted() -> Column:
    """Return a predicate for the rows used to fit models: training rows with a non-null income."""
    return is_train() & F.col("income").isNotNull()
