"""Batch inference on games with no result yet, using saved random forest models."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.models.persistence import load_model, publish_models
from tablelearn.models.trees.forest import Forest
from tablelearn.operators.reshape import union_tables
from tablelearn.plans.games.wins import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ONE_HOT_FEATURES,
    fit_game_forest,
    all_not_null,
)
from tablelearn.runtime import scratch_folder
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import GAMES, read_new_rows, read_table

OK = "ok"
MISSING_FEATURE = "missing_feature"
UNKNOWN_OPPONENT = "unknown_opponent"


def forecast_open_games(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both forests to the ``models`` subdirectory and score all unlabelled games with each."""
    output_dir = output_dir or scratch_folder(spark)
    games_df = read_table(spark, input_dir, GAMES)
    model_dirs = publish_models(
        spark,
        f"{output_dir}/models",
        categorical=partial(fit_game_forest, games_df, CATEGORICAL_FEATURES),
        one_hot=partial(fit_game_forest, games_df, ONE_HOT_FEATURES),
    )
    return forecast_games(
        spark, games_df.filter(F.col("won").isNull()), model_dirs, output_dir
    )


def forecast_games(
    spark: SparkSession,
    games: DataFrame | str,
    model_dirs: Mapping[str, str],
    output_dir: str | None = None,
) -> DataFrame:
    """Score a DataFrame or file of games with each saved model and publish ``forecasts``. Labels are optional.

    ``status`` flags a missing feature or, failing that, an opponent unseen in training. Games with a missing feature
    get a null forecast. Games with an unseen opponent can only be scored by a forest that uses one-hot encoding.
    """
    games = read_new_rows(
        spark, games, GAMES.file_types, [GAMES.label], GAMES.key
    ).select(*GAMES.file_types)
    forecasts_by_model = {
        name: _forecast(load_model(spark, path), games)
        for name, path in model_dirs.items()
    }
    forecasts_df = union_tables(forecasts_by_model, "model").select(
        "model", "game_id", "status", "prob_won"
    )
    with publish(spark, output_dir) as run:
        return run.table(
            "forecasts",
            forecasts_df.withColumn("predicted_won", F.col("prob_won") > 0.5),
        )


def _forecast(forest: Forest, games_df: DataFrame) -> DataFrame:
    status = (
        F.when(~all_not_null(NUMERIC_FEATURES), MISSING_FEATURE)
        .when(F.col("level").isNull(), UNKNOWN_OPPONENT)
        .otherwise(OK)
    )
    if forest.space.features.indicators:
        prob_won = F.when(status != MISSING_FEATURE, F.col("probability"))
    else:
        prob_won = F.when(status == OK, F.col("vote_share"))
    scored_df = forest.space.dictionary.encode(
        forest.predict(games_df), "opponent", "level"
    )
    return scored_df.select(
        "game_id", status.alias("status"), prob_won.alias("prob_won")
    )
