"""Tests that saved models reproduce the training job's predictions on new rows, including from unlabelled files."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tablelearn.plans import darts, games
from tablelearn.plans.darts.new_throws import predict_competitors
from tablelearn.plans.games.forecasts import forecast_games
from tablelearn.plans.games.wins import NUMERIC_FEATURES
from tablelearn.sources.outputs import current_run
from tests.support import assert_same_rows, to_pandas

GEO_COLUMNS = ["city_id", "region_id", "country_id"]


def saved_model_dirs(spark, output_dir, *names):
    return {
        name: f"{current_run(spark, f'{output_dir}/models')}/{name}" for name in names
    }


def test_saved_stacked_model_matches_stacking_job_predictions(
    spark, input_dir, db, tmp_path
):
    new_throws = db.sql(
        "SELECT * FROM dart_throws WHERE split = 'test' OR competitor IS NULL ORDER BY throw_id"
    )
    result = darts.score_new_throws(spark, input_dir, str(tmp_path))
    throws = new_throws.df()
    predictions = to_pandas(result, "throw_id")
    has_valid_coords = np.isfinite(throws.x_coord) & np.isfinite(throws.y_coord)
    assert predictions.throw_id.equals(throws.throw_id) and not has_valid_coords.all()
    assert all(
        predictions[name].notna().equals(has_valid_coords)
        for name in ("pred_knn", "pred_svm", "pred_stacked")
    )
    test_predictions = predictions[
        has_valid_coords & (throws.split == "test")
    ].reset_index(drop=True)
    assert test_predictions.equals(
        to_pandas(darts.classify_darts_stacked(spark, input_dir), "throw_id")
    )

    new_throws.select("y_coord, x_coord, throw_id").write_csv(
        path := str(tmp_path / "new.csv")
    )
    csv_predictions = predict_competitors(
        spark, path, saved_model_dirs(spark, tmp_path, "stack")["stack"]
    )
    assert_same_rows(
        csv_predictions.drop("competitor"), result.drop("competitor").collect()
    )


def test_saved_forests_forecast_open_games_or_report_error_status(
    spark, input_dir, db, tmp_path
):
    result = games.forecast_open_games(spark, input_dir, str(tmp_path))
    all_games = db.sql("SELECT * FROM games ORDER BY game_id")
    train = all_games.filter("split = 'train'").df().dropna()
    open_games = all_games.filter("won IS NULL").df()
    error_masks = [
        open_games[list(NUMERIC_FEATURES)].isna().any(axis=1),
        ~open_games.opponent.isin(train.opponent),
    ]
    expected_status = np.select(
        error_masks, ["missing_feature", "unknown_opponent"], "ok"
    )
    assert len(set(expected_status)) == 3
    for name, job in {
        "categorical": games.predict_games_forest,
        "one_hot": games.predict_games_forest_one_hot,
    }.items():
        forecasts = to_pandas(result.filter(result.model == name), "game_id")
        assert forecasts.status.tolist() == expected_status.tolist()
        assert forecasts.prob_won.equals(
            to_pandas(job(spark, input_dir).filter("won IS NULL"), "game_id").prob_won
        )
        assert (
            forecasts.prob_won.groupby(open_games.opp_rk > 16).mean().diff().iloc[-1]
            >= 0.2
        )

    all_games.filter("won IS NULL").select("* EXCLUDE (won, split)").write_csv(
        path := str(tmp_path / "open.csv")
    )
    assert_same_rows(
        forecast_games(
            spark, path, saved_model_dirs(spark, tmp_path, "categorical", "one_hot")
        ),
        result.collect(),
    )
