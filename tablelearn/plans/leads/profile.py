"""Exploratory profiling of sales leads."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.metrics import hit_ratio
from tablelearn.operators.ordering import number_rows
from tablelearn.operators.reshape import unpivot_measures
from tablelearn.operators.roc import Roc, approximate_cutoffs
from tablelearn.plans.leads.features import AUDIENCE_COLUMNS, read_leads
from tablelearn.runtime import small_table
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import LEADS, is_test, is_train, read_table

CATEGORICAL_FEATURES = ("type_of_business", "contact", "area_code")
DECISION_MAKERS = ("manager", "owner")
TOP_PERCENTS = (10, 20)
# Features usable as standalone ranking scores, mapped to their numeric columns.
SCORES = {name: name for name in AUDIENCE_COLUMNS} | {"contact": "contact_code"}


def lead_hit_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the conversion rate of training leads, overall and per business type, contact and area code."""
    train_df = read_leads(
        spark, input_dir, "split", "sale", *CATEGORICAL_FEATURES
    ).filter(is_train())
    per_level = hit_ratio(
        unpivot_measures(
            train_df, CATEGORICAL_FEATURES, "feature", "level", keep=["sale"]
        ),
        "sale",
        ["feature", "level"],
    )
    overall = hit_ratio(train_df, "sale").withColumn("feature", F.lit("all"))
    return per_level.unionByName(overall, allowMissingColumns=True).withColumnRenamed(
        "hits", "sold"
    )


def lead_level_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which splits contain each category level, to identify levels that an encoder would treat as unseen."""
    long_df = unpivot_measures(
        read_leads(spark, input_dir, "split", *CATEGORICAL_FEATURES),
        CATEGORICAL_FEATURES,
        "feature",
        "level",
        keep=["split"],
    )
    counts = long_df.groupBy("feature", "level").agg(
        F.count_if(is_train()).alias("train_leads"),
        F.count_if(is_test()).alias("test_leads"),
    )
    found_in = F.when(F.col("test_leads") == 0, "train_only").when(
        F.col("train_leads") == 0, "test_only"
    )
    return counts.withColumn("found_in", found_in.otherwise("both"))


def decision_maker_leads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the open leads that have a phone number and whose contact is a manager or owner."""
    return (
        read_table(spark, input_dir, LEADS)
        .filter(
            F.col("contact").isin(*DECISION_MAKERS)
            & F.col("phone_number").isNotNull()
            & F.col("sale").isNull()
        )
        .select("lead_id", "company_name", "phone_number", "contact")
        .distinct()
    )


def rank_leads_by_likes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each lead a unique rank by likes, descending with nulls last. Publishes ``ranked_leads`` in that order."""
    leads = read_leads(spark, input_dir, "facebook_likes")
    ranked = number_rows(
        leads, [F.desc_nulls_last("facebook_likes"), "lead_id"], "likes_rank"
    )
    with publish(spark, output_dir) as run:
        return run.table("ranked_leads", ranked)


def lead_feature_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per split for likes, followers and contact as single-feature predictors of a sale."""
    return Roc.of(
        _single_feature_scores(spark, input_dir),
        "score",
        "sale",
        by=["score_name", "split"],
    ).area()


def lead_partial_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each feature score's partial AUC on the top 10% and 20% of test leads, since only those are called."""
    scores = _single_feature_scores(spark, input_dir).filter(is_test())
    partial_aucs = Roc.of(scores, "score", "sale", by=["score_name"]).partial_areas(
        TOP_PERCENTS
    )
    report_keys = small_table(
        spark, product(SCORES, TOP_PERCENTS), "score_name string, top_percent int"
    )
    return report_keys.join(partial_aucs, report_keys.columns, "left")


def approx_score_cutoffs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the like and follower thresholds for the top 10% and 20% of leads."""
    return approximate_cutoffs(
        read_leads(spark, input_dir, *AUDIENCE_COLUMNS), AUDIENCE_COLUMNS, TOP_PERCENTS
    )


def _single_feature_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    leads = read_leads(spark, input_dir, "split", "sale", *SCORES.values())
    return unpivot_measures(
        leads, SCORES, "score_name", "score", keep=["split", "sale"]
    )
