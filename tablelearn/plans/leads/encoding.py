"""Categorical feature encoding for leads, fitted on the training split only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.categories import indicator_array
from tablelearn.functions.numeric import finite
from tablelearn.operators.encoding import LevelDictionary, RareLevelPool
from tablelearn.operators.ordering import number_rows
from tablelearn.plans.leads.features import (
    AUDIENCE_COLUMNS,
    NUMERIC_FEATURES,
    read_leads,
)
from tablelearn.runtime import materialize, small_table
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import SPLITS, is_train

INDICATOR_FEATURES = ("type_of_business", "area_code", "website_kind")
AREA_PREFIX = "AC_"


def lump_business_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pool the business types seen fewer than twice in training. Publishes the fitted ``business_type_counts``."""
    leads = materialize(read_leads(spark, input_dir, "split", "type_of_business"))
    pool = RareLevelPool.fit(leads.filter(is_train()), "type_of_business")
    with publish(spark, output_dir) as run:
        run.tables(business_type_counts=pool.counts)
    return pool.transform(leads)


def lead_level_dictionary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Index the training levels of each categorical feature in both first-seen and sorted order."""
    train_df = read_leads(spark, input_dir, "split", *INDICATOR_FEATURES).filter(
        is_train()
    )
    dictionary = LevelDictionary.fit(
        train_df, INDICATOR_FEATURES, first_seen_by="lead_id"
    )
    levels = dictionary.table.select(
        "feature", "level", "samples", F.col("level_no").alias("first_seen_index")
    )
    return number_rows(levels, ["level"], "sorted_index", by=["feature"])


def area_code_indicators(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    drop_baseline: bool = False,
    table_width: int | None = None,
) -> DataFrame:
    """One-hot encode the area codes seen in training, returning each lead's indicators and active column name.

    Publishes ``train`` and ``test`` with the same schema, one column per code; ``drop_baseline`` omits the first
    code from those tables. Columns beyond ``table_width`` (default 1,000) overflow into ``train_2``, ``test_2``
    and so on, keyed by ``lead_id``. ``indicator_tables`` maps each column to the tables that contain it.
    """
    leads = materialize(read_leads(spark, input_dir, "split", "area_code"))
    dictionary = LevelDictionary.fit(
        leads.filter(is_train()), ["area_code"], null_is_level=False
    )
    with publish(spark, output_dir) as run:
        wide_dfs, manifest = (
            dictionary.one_hot_columns(
                leads, "area_code", AREA_PREFIX, drop_baseline, table_width
            ),
            [],
        )
        for table_no, wide_df in enumerate(wide_dfs, start=1):
            suffix = f"_{table_no}" if table_no > 1 else ""
            run.tables(
                **{
                    split
                    + suffix: wide_df.filter(F.col("split") == split).drop("split")
                    for split in SPLITS
                }
            )
            manifest += [
                (name, split, split + suffix)
                for name in wide_df.columns[len(leads.columns) :]
                for split in SPLITS
            ]
        run.table(
            "indicator_tables",
            small_table(
                spark, manifest, "indicator string, split string, table_name string"
            ),
        )
    return dictionary.encode(leads, "area_code", "level_no").select(
        "lead_id",
        "split",
        indicator_array("level_no", dictionary.width).alias("indicators"),
        F.when(
            F.col("level_no").isNotNull(), F.concat(F.lit(AREA_PREFIX), "area_code")
        ).alias("hot_column"),
    )


def lead_sparse_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the non-zero entries of the lead feature matrix: three numeric features, then three one-hot blocks."""
    leads, dictionary = _leads_and_dictionary(spark, input_dir)
    return dictionary.sparse_matrix(leads, "lead_id", NUMERIC_FEATURES)


def lead_feature_vectors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble the features of ``lead_sparse_matrix`` into one MLlib vector per lead.

    Publishes ``vectors`` with ``features`` and ``label`` columns. Returns each vector's zero-based ``indices`` and
    stored values (``cells``). Missing numeric values are null in ``cells`` and NaN in the vector.
    """
    leads, dictionary = _leads_and_dictionary(spark, input_dir, "target")
    vectors = dictionary.vectors(leads, NUMERIC_FEATURES, "features").withColumnRenamed(
        "target", "label"
    )
    with publish(spark, output_dir) as run:
        vectors = run.table(
            "vectors", vectors.select("lead_id", "split", "features", "label")
        )
    vector_struct = F.unwrap_udt("features")
    return vectors.select(
        "lead_id",
        F.coalesce(
            vector_struct["indices"],
            F.sequence(F.lit(0), F.array_size(vector_struct["values"]) - 1),
        ).alias("indices"),
        F.transform(vector_struct["values"], finite).alias("cells"),
    )


def _leads_and_dictionary(
    spark: SparkSession, input_dir: str, *extra_cols: str
) -> tuple[DataFrame, LevelDictionary]:
    leads = read_leads(
        spark,
        input_dir,
        "split",
        "contact_code",
        *AUDIENCE_COLUMNS,
        *INDICATOR_FEATURES,
        *extra_cols,
    )
    leads = materialize(leads.withColumnRenamed("contact_code", "contact"))
    return leads, LevelDictionary.fit(
        leads.filter(is_train()), INDICATOR_FEATURES, first_seen_by="lead_id"
    )
