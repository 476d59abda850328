import pytest

from tablelearn.plans import games
from tablelearn.plans.games.wins import NUMERIC_FEATURES
from tablelearn.sources.outputs import read_output
from tests.support import to_pandas


@pytest.fixture(scope="module")
def table(db):
    return db.sql("SELECT * FROM games ORDER BY game_id").df()


@pytest.fixture(scope="module")
def fitted(table):
    return table[table.split == "train"].dropna()


@pytest.mark.parametrize(
    "job", [games.predict_games_forest, games.predict_games_forest_one_hot]
)
def test_forests_score_valid_games_and_beat_expert_baseline(
    spark, input_dir, table, fitted, job
):
    result = to_pandas(job(spark, input_dir), "game_id")
    is_scorable = table[list(NUMERIC_FEATURES)].notna().all(axis=1)
    if job is games.predict_games_forest:
        is_scorable &= table.opponent.isin(fitted.opponent)
    assert result.prob_won.notna().equals(
        is_scorable
    ) and result.predicted_won.notna().equals(is_scorable)
    assert (
        result.prob_won.groupby(
            [table[name] for name in ("opponent", *NUMERIC_FEATURES)]
        )
        .nunique()
        .max()
        == 1
    )
    assert (result.predicted_won[fitted.index] == fitted.won).sum() > (
        fitted.expert1_pred_win == fitted.won
    ).sum()


def test_out_of_bag_error_beats_majority_class_baseline(
    spark, input_dir, fitted, tmp_path
):
    votes = to_pandas(
        games.games_out_of_bag_votes(spark, input_dir, str(tmp_path)), "game_id"
    )
    assert (
        votes.game_id.tolist() == fitted.game_id.tolist()
        and 35 < votes.oob_trees.mean() < 39
    )
    assert votes.oob_error[0] == pytest.approx(
        ((2 * votes.oob_wins > votes.oob_trees) != votes.won).mean()
    )
    assert votes.oob_error[0] < fitted.won.value_counts(normalize=True).min()
    confusion = to_pandas(
        read_output(spark, str(tmp_path), "out_of_bag_confusion"), "truth", "predicted"
    )
    assert (
        confusion.samples.tolist()
        == votes.groupby(["won", "oob_predicted"]).size().tolist()
    )


def test_impurity_importance_ranks_opponent_rank_above_weak_features(spark, input_dir):
    importance = to_pandas(
        games.games_impurity_importance(spark, input_dir), "importance_rank"
    ).set_index("feature")
    assert importance[
        ["forest_share", "second_tree_share"]
    ].sum().tolist() == pytest.approx([1, 1])
    assert importance.forest_share.is_monotonic_decreasing
    assert (
        importance.importance_rank["opp_rk"]
        < importance.importance_rank[["at_home", "expert2_pred_win"]].min()
    )


def test_permutation_importance_is_highest_for_opponent_rank_and_near_zero_for_noise(
    spark, input_dir
):
    importance = (
        to_pandas(games.games_permutation_importance(spark, input_dir))
        .set_index("feature")
        .mean_drop
    )
    assert (
        len(importance) == 5
        and importance.idxmax() == "opp_rk"
        and abs(importance["expert2_pred_win"]) < 0.02
    )


def test_non_root_nodes_have_exactly_one_parent(spark, tiny_input_dir):
    nodes = to_pandas(games.games_forest_tree_table(spark, tiny_input_dir))
    assert nodes.feature.isna().equals(nodes.predicted_won.notna())
    assert nodes.left_levels.notna().equals(nodes.feature == "opponent")
    assert sorted(nodes.tree_no.unique()) == list(range(1, 102))
    for _, tree in nodes.groupby("tree_no"):
        assert sorted(
            [1, *tree.left_child.dropna(), *tree.right_child.dropna()]
        ) == sorted(tree.node_no)
