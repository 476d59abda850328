from dataclasses import replace

import numpy as np
import pytest

from tablelearn.plans import incomes
from tests.support import assert_same_rows, to_pandas

LEVELS = ("city", "region", "country", "overall")


@pytest.fixture(scope="module")
def persons(db):
    mean_exprs = ", ".join(
        f"avg(income) FILTER (split = 'train') OVER (PARTITION BY {level}_id) AS {level}_mean"
        for level in LEVELS
    )
    dedup_query = "SELECT DISTINCT * REPLACE (if(isfinite(income), income, NULL) AS income), 0 AS overall_id FROM incomes"
    df = db.sql(f"SELECT *, {mean_exprs} FROM ({dedup_query}) ORDER BY person_id").df()
    return df.assign(
        finest=df[[f"{level}_mean" for level in LEVELS]].bfill(axis=1).iloc[:, 0]
    )


@pytest.fixture(scope="module")
def held_out(persons):
    return persons[persons.split == "test"].reset_index(drop=True)


def rmse(y_true, y_pred):
    return np.sqrt(np.nanmean((y_true - y_pred) ** 2))


def country_means_cv_error(train, folds):
    """Return the mean cross-validation RMSE of predicting income with out-of-fold country means."""
    country = train.country_id.fillna(0)
    means = {
        fold: train.income[folds != fold].groupby(country).mean() for fold in set(folds)
    }
    return np.mean(
        [
            rmse(train.income[folds == fold], country[folds == fold].map(means[fold]))
            for fold in means
        ]
    )


def assert_predicts_all_persons(result, persons):
    assert (
        result.person_id.tolist() == persons.person_id.tolist()
        and np.isfinite(result.predicted).all()
    )
    for _, split_df in result.groupby("split"):
        assert split_df.rmse.tolist() == pytest.approx(
            [rmse(split_df.income, split_df.predicted)] * len(split_df)
        )


def test_level_blend_has_lower_rmse_than_most_granular_mean(spark, input_dir, held_out):
    blend = to_pandas(incomes.income_level_blend(spark, input_dir), "person_id")
    means, weights = (
        blend[[f"{level}_{suffix}" for level in LEVELS]].to_numpy()
        for suffix in ("mean", "weight")
    )
    np.testing.assert_allclose(means, held_out[[f"{level}_mean" for level in LEVELS]])
    assert (weights >= 0).all() and not weights[np.isnan(means)].any()
    np.testing.assert_allclose(weights.sum(axis=1), 1)
    np.testing.assert_allclose(blend.predicted, np.nansum(means * weights, axis=1))
    assert rmse(held_out.income, blend.predicted) < rmse(
        held_out.income, held_out.finest
    )


def test_residuals_are_ranked_by_ascending_squared_error(spark, input_dir, held_out):
    residuals = to_pandas(incomes.income_residuals(spark, input_dir), "person_id")
    np.testing.assert_allclose(
        residuals.squared_error, (held_out.finest - held_out.income) ** 2, atol=1e-6
    )
    ordered = residuals.sort_values(["squared_error", "person_id"])
    assert ordered.error_rank.tolist() == list(range(1, len(held_out) + 1))


def test_folds_are_balanced_overall_and_within_largest_city(spark, input_dir, persons):
    folds = to_pandas(incomes.income_folds(spark, input_dir)).merge(persons)
    assert (
        len(folds) == (persons.split == "train").sum()
        and np.ptp(folds.fold.value_counts()) <= 1
    )
    largest_city = folds[folds.city_id.isin(folds.city_id.mode())]
    assert largest_city.fold.value_counts(normalize=True).tolist() == pytest.approx(
        [0.2] * 5, abs=0.03
    )


def test_published_files_contain_each_person_once(spark, input_dir, db):
    published = incomes.publish_income_files(spark, input_dir)
    expected = db.sql(
        "SELECT DISTINCT person_id, r.country_id, c.region_id, city_id, if(isfinite(income), income, NULL)"
        " FROM incomes LEFT JOIN geo_cities c USING (city_id) LEFT JOIN geo_regions r ON r.region_id = c.region_id"
    ).fetchall()
    assert_same_rows(published.drop("new_split", "in_test_simple"), expected)
    result = to_pandas(published)
    is_test = result.new_split == "test"
    assert is_test.sum() == round(len(result) / 4)
    assert result.in_test_simple.equals(
        is_test & result.city_id.isin(result.city_id[~is_test])
    )
