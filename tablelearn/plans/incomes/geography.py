"""Geographic hierarchy lookups and dataset splits for the income data."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.joins import (
    anti_join,
    flatten_hierarchy,
    mark_matches,
    semi_join,
)
from tablelearn.operators.ordering import running_totals
from tablelearn.operators.reshape import repeat_rows, union_tables
from tablelearn.operators.sampling import (
    DEFAULT_SEED,
    assign_random_folds,
    train_test_split,
)
from tablelearn.plans.incomes.persons import FOLDS, read_persons
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import (
    GEO_CITIES,
    GEO_COUNTRIES,
    GEO_REGIONS,
    INCOMES,
    is_test,
    is_train,
    read_table,
)

TEST_SHARE = Fraction(1, 4)


def flatten_income_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up each person's city, region and country, and flag whether their reported ids match the hierarchy."""
    persons = read_persons(
        spark, input_dir, "country_id", "region_id", "city_id", "income"
    )
    persons = persons.withColumnsRenamed(
        {"region_id": "reported_region", "country_id": "reported_country"}
    )
    dimensions = [
        (read_table(spark, input_dir, GEO_CITIES).drop("planned_samples"), "city_id"),
        (read_table(spark, input_dir, GEO_REGIONS), "region_id"),
        (read_table(spark, input_dir, GEO_COUNTRIES), "country_id"),
    ]
    ids_match = F.equal_null("reported_region", "region_id") & F.equal_null(
        "reported_country", "country_id"
    )
    geo_cols = [
        "city_id",
        "city_name",
        "region_id",
        "region_name",
        "country_id",
        "country_name",
    ]
    flattened = flatten_hierarchy(
        persons, dimensions, keys_from=read_table(spark, input_dir, INCOMES)
    )
    return flattened.select("person_id", *geo_cols, "income", ids_match.alias("agrees"))


def incomes_known_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the test persons whose city also appears in the training set."""
    test_df, train_df = _test_persons_and_train_rows(spark, input_dir)
    return semi_join(test_df, train_df, "city_id")


def incomes_unseen_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return test persons from cities unseen in training, flagging whether their region and country were seen."""
    test_df, train_df = _test_persons_and_train_rows(spark, input_dir)
    unseen = mark_matches(
        anti_join(test_df, train_df, "city_id"), train_df, "region_id", "region_seen"
    )
    return mark_matches(unseen, train_df, "country_id", "country_seen")


def expand_city_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode cities into one row per planned sample, with a per-city sequence number and a global id."""
    cities = (
        read_table(spark, input_dir, GEO_CITIES)
        .drop("city_name")
        .filter(F.col("planned_samples") > 0)
    )
    cities = running_totals(cities, ["city_id"], {"last_id": "planned_samples"})
    sample_id = F.col("last_id") - F.col("planned_samples") + F.col("sample_no")
    return repeat_rows(cities, "planned_samples", "sample_no").select(
        "city_id",
        F.col("sample_no").cast("int"),
        "region_id",
        sample_id.alias("sample_id"),
    )


def income_folds(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign the training persons to five folds whose sizes differ by at most one."""
    train_df = read_persons(spark, input_dir, "split").filter(is_train())
    return assign_random_folds(train_df.select("person_id"), "person_id", FOLDS, seed)


def publish_income_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a new 75/25 train/test split, with region and country looked up from the hierarchy.

    Publishes ``incomes/train.csv``, ``test.csv`` and ``test_simple.csv`` (test persons whose city appears in
    training). Returns the rows read back from the published files.
    """
    dimensions = [
        (
            read_table(spark, input_dir, GEO_CITIES).select("city_id", "region_id"),
            "city_id",
        ),
        (
            read_table(spark, input_dir, GEO_REGIONS).select("region_id", "country_id"),
            "region_id",
        ),
    ]
    persons = read_persons(spark, input_dir, "city_id", "income")
    persons = flatten_hierarchy(
        persons, dimensions, keys_from=read_table(spark, input_dir, INCOMES)
    )
    persons = train_test_split(
        persons, "person_id", TEST_SHARE, seed, "position", "split"
    )
    with publish(spark, output_dir) as run:
        train_df = run.csv(
            "incomes/train", persons.filter(is_train()).select(*INCOMES.file_types)
        )
        test_df = run.csv(
            "incomes/test", persons.filter(is_test()).select(*INCOMES.file_types)
        )
        known_city_df = semi_join(
            persons.filter(is_test()), persons.filter(is_train()), "city_id"
        )
        test_simple_df = run.csv(
            "incomes/test_simple", known_city_df.select(*INCOMES.file_types)
        )
    test_df = test_df.join(
        test_simple_df.select("person_id", F.lit(True).alias("in_test_simple")),
        "person_id",
        "left",
    )
    combined = union_tables({"train": train_df, "test": test_df}, "new_split")
    return combined.fillna({"in_test_simple": False})


def _test_persons_and_train_rows(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    test_df = read_persons(spark, input_dir).filter(is_test()).drop("split")
    return test_df, read_table(spark, input_dir, INCOMES).filter(is_train())
