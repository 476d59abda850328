"""Target encoding and one-hot encoding of each person's city, region and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.categories import indicator_name
from tablelearn.operators.encoding import LevelDictionary
from tablelearn.operators.sampling import fold_from_key
from tablelearn.operators.target_encoding import TargetEncoder, group_means
from tablelearn.plans.incomes.persons import (
    FOLDS,
    GROUP_FEATURES,
    INDICATOR_PREFIXES,
    GEO_LEVELS,
    is_fitted,
    read_persons,
    read_raw_test_rows,
)
from tablelearn.runtime import materialize
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import is_test, is_train


def income_level_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the person count and mean income per country, region and city, with test incomes masked.

    ``strict_mean`` is null unless every income in the group is known.
    """
    persons = read_persons(spark, input_dir).withColumn(
        "income", F.when(is_train(), F.col("income"))
    )
    return group_means(persons, GEO_LEVELS, "income").select(
        "level",
        "level_id",
        F.col("rows").alias("persons"),
        "known",
        F.col("mean").alias("mean_income"),
        F.when(F.col("known") == F.col("rows"), F.col("mean")).alias("strict_mean"),
    )


def income_target_encoding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each test person's city, region and country as its training count and mean income.

    Publishes the lookup tables ``city``, ``region`` and ``country``, from which a ``TargetEncoder`` can be rebuilt
    to encode new data.
    """
    persons = read_persons(spark, input_dir)
    encoder = TargetEncoder.fit(persons.filter(is_train()), GEO_LEVELS, "income")
    with publish(spark, output_dir) as run:
        run.tables(**encoder.tables)
    encoded = encoder.transform(
        persons.filter(is_test()), keys_from=read_raw_test_rows(spark, input_dir)
    )
    return encoded.select("person_id", *GROUP_FEATURES)


def income_out_of_fold_encoding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the out-of-fold count and mean income for each training person's city, region and country."""
    train_df = read_persons(spark, input_dir).filter(is_fitted()).drop("split")
    train_df = materialize(
        train_df.withColumn("fold", fold_from_key("person_id", FOLDS))
    )
    encoder = TargetEncoder.fit_out_of_fold(train_df, GEO_LEVELS, "income")
    return encoder.transform(train_df, keys_from=train_df).select(
        "person_id", "fold", *GROUP_FEATURES
    )


def income_sparse_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode country, region and city, returning the three non-zero matrix entries per person."""
    persons = materialize(
        read_persons(spark, input_dir, *INDICATOR_PREFIXES).withColumnsRenamed(
            INDICATOR_PREFIXES
        )
    )
    entries = LevelDictionary.fit(
        persons, list(INDICATOR_PREFIXES.values())
    ).sparse_matrix(persons, "person_id")
    name = indicator_name("feature", "level")
    return entries.select(
        "person_id",
        F.col("feature").alias("block"),
        "column_no",
        name.alias("feature_name"),
        "width",
    )
