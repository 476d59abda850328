"""Games: predict whether a football team wins."""

from tablelearn.plans.games.forecasts import forecast_open_games
from tablelearn.plans.games.wins import (
    encode_games,
    games_forest_tree_table,
    games_impurity_importance,
    games_out_of_bag_votes,
    games_permutation_importance,
    predict_games_forest,
    predict_games_forest_one_hot,
)

__all__ = [
    "encode_games",
    "forecast_open_games",
    "games_forest_tree_table",
    "games_impurity_importance",
    "games_out_of_bag_votes",
    "games_permutation_importance",
    "predict_games_forest",
    "predict_games_forest_one_hot",
]
