"""Random forest jobs for football win prediction and model interpretation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.models.persistence import publish_with_models
from tablelearn.models.trees.features import FeatureSpace, TreeFeatures
from tablelearn.models.trees.forest import Forest, ForestSettings, fit_forest
from tablelearn.operators.encoding import LevelDictionary
from tablelearn.operators.joins import join_group_summary
from tablelearn.operators.metrics import confusion_matrix
from tablelearn.runtime import run_concurrently, materialize
from tablelearn.sources.outputs import publish
from tablelearn.sources.tables import GAMES, is_train, read_table

NUMERIC_FEATURES = ("opp_rk", "at_home", "expert1_pred_win", "expert2_pred_win")
CATEGORICAL_FEATURES = TreeFeatures(
    NUMERIC_FEATURES, nominal=["opponent"], null_is_level=False
)
ONE_HOT_FEATURES = TreeFeatures(
    NUMERIC_FEATURES, indicators={"opponent": "opponent_"}, null_is_level=False
)

FOREST_SETTINGS = ForestSettings(trees=101)
IMPORTANCE_FOREST_SETTINGS = replace(FOREST_SETTINGS, candidates=3)


def encode_games(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode all games numerically, label-encoding opponents with the levels from the training split."""
    games = read_table(spark, input_dir, GAMES)
    opponent_encoder = LevelDictionary.fit(
        games.filter(is_train()), ["opponent"], null_is_level=False
    )
    flag_aliases = {
        "at_home": "home",
        "expert1_pred_win": "expert1",
        "expert2_pred_win": "expert2",
        "won": "label",
    }
    return opponent_encoder.encode(games, "opponent", "opponent_code").select(
        "game_id",
        "split",
        F.when(F.col("opponent_code").isNotNull(), F.col("opponent")).alias(
            "opponent_level"
        ),
        F.col("opponent_code").cast("int"),
        "opp_rk",
        *[F.col(name).cast("int").alias(alias) for name, alias in flag_aliases.items()],
    )


def predict_games_forest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all games with a forest that treats the opponent as categorical. Unseen opponents get a null score.

    Publishes the ``model``, the ``predictions``, the ``out_of_bag_confusion`` matrix, the ``second_tree``, and the
    ``impurity_importance`` and ``permutation_importance`` of a forest with three candidate features per split.
    """
    games = read_table(spark, input_dir, GAMES)
    train_df, space = _training_set(games)
    forest, importance_forest = _fit_forests(train_df, space)
    games = space.dictionary.encode(games, "opponent", "known_opponent")
    with publish(spark, output_dir) as run:
        return publish_with_models(
            run,
            {"model": forest},
            predictions=lambda: _predictions(
                forest.predict(games),
                "vote_share",
                [*NUMERIC_FEATURES, "known_opponent"],
            ),
            out_of_bag_confusion=lambda: _confusion(_out_of_bag(forest, train_df)),
            second_tree=lambda: forest.node_table(tree_no=2),
            impurity_importance=importance_forest.impurity_importance,
            permutation_importance=lambda: importance_forest.permutation_importance(
                train_df, "game_id", "won"
            ),
        )["predictions"]


def predict_games_forest_one_hot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all games with a forest that one-hot encodes the opponent, so unseen opponents are also scored.

    Publishes the ``model``, the ``predictions``, the ``second_tree_importance``, and the ``impurity_importance`` of a
    forest with three candidate features per split.
    """
    games = read_table(spark, input_dir, GAMES)
    train_df, space = _training_set(games, ONE_HOT_FEATURES)
    forest, importance_forest = _fit_forests(train_df, space)
    with publish(spark, output_dir) as run:
        return publish_with_models(
            run,
            {"model": forest},
            predictions=lambda: _predictions(
                forest.predict(games), "probability", NUMERIC_FEATURES
            ),
            second_tree_importance=lambda: forest.impurity_importance(tree_no=2),
            impurity_importance=importance_forest.impurity_importance,
        )["predictions"]


def games_out_of_bag_votes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate out-of-bag error by scoring each training game with only the trees that were not trained on it.

    Publishes the ``out_of_bag_confusion`` matrix.
    """
    train_df, space = _training_set(read_table(spark, input_dir, GAMES))
    votes_df = materialize(
        _out_of_bag(_fit(train_df, space, FOREST_SETTINGS), train_df)
    )
    with publish(spark, output_dir) as run:
        run.tables(out_of_bag_confusion=_confusion(votes_df))
    oob_error = F.avg((F.col("oob_predicted") != F.col("won")).cast("int"))
    return join_group_summary(votes_df, votes_df.agg(oob_error.alias("oob_error")))


def games_impurity_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank features by normalized Gini importance in the forest, and report their importance in its second tree."""
    forest = _fit(
        *_training_set(read_table(spark, input_dir, GAMES)), IMPORTANCE_FOREST_SETTINGS
    )
    forest_importance_df = forest.impurity_importance().withColumnRenamed(
        "share", "forest_share"
    )
    tree_importance_df = forest.impurity_importance(tree_no=2).withColumnRenamed(
        "share", "second_tree_share"
    )
    # An unpartitioned window is safe here because there is only one row per feature.
    rank = F.row_number().over(Window.orderBy(F.desc("forest_share"), "feature"))
    return forest_importance_df.join(tree_importance_df, "feature").withColumn(
        "importance_rank", rank
    )


def games_permutation_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the decrease in the trees' out-of-bag accuracy when each feature is permuted."""
    train_df, space = _training_set(read_table(spark, input_dir, GAMES))
    return _fit(train_df, space, IMPORTANCE_FOREST_SETTINGS).permutation_importance(
        train_df, "game_id", "won"
    )


def games_forest_tree_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per node for every tree in the forest."""
    forest = _fit(*_training_set(read_table(spark, input_dir, GAMES)), FOREST_SETTINGS)
    return (
        forest.node_table()
        .drop("missing_left")
        .withColumnRenamed("predicted", "predicted_won")
    )


def fit_game_forest(games: DataFrame, features: TreeFeatures) -> Forest:
    """Fit the same forest that the prediction job uses for the given features."""
    return _fit(*_training_set(games, features), FOREST_SETTINGS)


def all_not_null(col_names: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return ~F.array_contains(
        F.array(*[F.col(name).isNull() for name in col_names]), True
    )


def _training_set(
    games: DataFrame, features: TreeFeatures = CATEGORICAL_FEATURES
) -> tuple[DataFrame, FeatureSpace]:
    """Return the labelled training games with no missing features, and the feature space fitted on them.

    With one-hot encoding, games with a null opponent are kept and encoded as all zeros.
    """
    train_df = games.filter(is_train()).dropna(
        subset=["won", *features.ordered, *features.nominal]
    )
    return train_df, FeatureSpace.fit(train_df, features)


def _fit(fitted: DataFrame, space: FeatureSpace, settings: ForestSettings) -> Forest:
    return fit_forest(fitted, "game_id", "won", space, settings)


def _fit_forests(fitted: DataFrame, space: FeatureSpace) -> list[Forest]:
    fit_tasks = [
        partial(_fit, fitted, space, settings)
        for settings in (FOREST_SETTINGS, IMPORTANCE_FOREST_SETTINGS)
    ]
    return run_concurrently(fitted.sparkSession, *fit_tasks)


def _predictions(
    scored_df: DataFrame, score_col: str, required_cols: Sequence[str]
) -> DataFrame:
    prob_won = F.when(all_not_null(required_cols), F.col(score_col))
    return scored_df.select(
        "game_id",
        "split",
        "won",
        prob_won.alias("prob_won"),
        (prob_won > 0.5).alias("predicted_won"),
    )


def _out_of_bag(forest: Forest, fitted: DataFrame) -> DataFrame:
    oob_prediction = F.when(
        F.col("oob_trees") > 0, 2 * F.col("oob_votes") > F.col("oob_trees")
    )
    return forest.out_of_bag_votes(fitted, "game_id").select(
        "game_id",
        "won",
        "oob_trees",
        F.col("oob_votes").alias("oob_wins"),
        oob_prediction.alias("oob_predicted"),
    )


def _confusion(votes_df: DataFrame) -> DataFrame:
    return confusion_matrix(votes_df, "won", "oob_predicted", classes=[False, True])
