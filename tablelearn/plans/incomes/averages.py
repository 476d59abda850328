"""Baseline income predictions from group means, used as benchmarks for other models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.models.blend import LevelBlend
from tablelearn.operators.metrics import residual_table, rmse
from tablelearn.operators.sampling import fold_from_key
from tablelearn.operators.target_encoding import TargetEncoder
from tablelearn.plans.incomes.persons import (
    FOLDS,
    GEO_LEVELS,
    is_fitted,
    read_persons,
    read_raw_test_rows,
)
from tablelearn.runtime import materialize
from tablelearn.sources.tables import is_test, is_train

PREDICTORS = (*GEO_LEVELS, "overall")


def income_fallback_rmse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the test RMSE of each level's mean, falling back to coarser levels when it is missing.

    Reports results for all test persons and for those whose city has a training mean.
    """
    test_df = _test_persons_with_means(spark, input_dir).dropna(subset="income")
    labels = {
        "test": F.col("income"),
        "test_simple": F.when(F.col("city_mean").isNotNull(), F.col("income")),
    }
    metrics = [
        F.struct(
            F.lit(predictor),
            F.lit(test_set),
            F.count(label),
            rmse(label, _fallback_mean(predictor)),
        )
        for predictor in PREDICTORS
        for test_set, label in labels.items()
    ]
    summary = test_df.agg(F.array(*metrics).alias("results"))
    return summary.select(
        F.inline("results").alias("predictor", "test_set", "persons", "rmse")
    )


def income_residuals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each test person's residual against the most granular available mean, ranked smallest first."""
    test_df = _test_persons_with_means(spark, input_dir).withColumn(
        "predicted", _fallback_mean("city")
    )
    return residual_table(test_df, "person_id", "income", "predicted")


def income_level_blend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict test incomes with a learned blend of group means, shrinking small groups towards coarser levels."""
    persons = read_persons(spark, input_dir)
    train_df = (
        persons.filter(is_fitted())
        .drop("split")
        .withColumn("fold", fold_from_key(F.xxhash64("person_id"), FOLDS))
    )
    predictions = LevelBlend.fit(materialize(train_df), GEO_LEVELS, "income").predict(
        persons.filter(is_test())
    )
    blend_cols = [
        f"{predictor}_{suffix}"
        for suffix in ("mean", "weight")
        for predictor in PREDICTORS
    ]
    return predictions.select("person_id", *blend_cols, "predicted")


def _test_persons_with_means(spark: SparkSession, input_dir: str) -> DataFrame:
    persons = read_persons(spark, input_dir)
    encoder = TargetEncoder.fit(persons.filter(is_train()), GEO_LEVELS, "income")
    overall_mean = F.lit(encoder.overall_mean()).cast("double")
    encoded = encoder.transform(
        persons.filter(is_test()), keys_from=read_raw_test_rows(spark, input_dir)
    )
    return encoded.withColumn("overall_mean", overall_mean)


def _fallback_mean(predictor: str) -> Column:
    return F.coalesce(
        *[f"{level}_mean" for level in PREDICTORS[PREDICTORS.index(predictor) :]]
    )
