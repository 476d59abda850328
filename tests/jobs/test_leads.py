from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tablelearn.plans import leads
from tablelearn.plans.leads.features import CONTACTS
from tablelearn.sources.outputs import current_run, read_output
from tablelearn.sources.tables import read_table
from tests.support import assert_same_rows, to_pandas, pairwise_auc


@pytest.fixture(scope="module")
def table(db):
    deduped_df = (
        db.sql(
            "SELECT DISTINCT *, phone_number[:3] AS area FROM leads ORDER BY lead_id"
        )
        .df()
        .set_index("lead_id")
    )
    return deduped_df.assign(
        code=deduped_df.contact.map(
            {name: code for code, name in enumerate(CONTACTS, start=1)}
        )
    )


def dense_logistic(x, y, ridge):
    """Fit logistic regression by Newton's method on a dense design matrix; return the weights and inverse Hessian."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        inverse_hessian = np.linalg.inv(x.T * (p * (1 - p)) @ x + np.diag(ridge))
        weights -= inverse_hessian @ (x.T @ (p - y) + ridge * weights)
    return weights, inverse_hessian


def penalised_probabilities(table, train_mask):
    areas = table.area[train_mask].dropna().unique()
    x = np.column_stack(
        [
            np.ones(len(table)),
            table.code.fillna(0),
            *[table.area == area for area in areas],
        ]
    )
    weights, _ = dense_logistic(
        x[train_mask], table.sale[train_mask].to_numpy(float), np.arange(x.shape[1]) > 0
    )
    return pd.Series(1 / (1 + np.exp(-x @ weights)), table.index)


def assert_is_ranking(ranked, table):
    assert sorted(ranked.lead_id) == table.index[table.split == "test"].tolist()
    ordered = ranked.sort_values(["prob_sale", "lead_id"], ascending=[False, True])
    assert ordered.sale_rank.tolist() == list(range(1, len(ranked) + 1))
    assert ranked.prob_sale.dropna().between(0, 1).all()
    assert ranked.test_auc.tolist() == pytest.approx(
        [pairwise_auc(ranked.prob_sale, ranked.sale)] * len(ranked)
    )


def test_call_lists_fill_daily_slots_by_descending_sale_probability(
    spark, input_dir, table
):
    call_lists = to_pandas(leads.daily_call_lists(spark, input_dir))
    call_lists = call_lists.sort_values(
        ["prob_sale", "lead_id"], ascending=[False, True]
    )
    assert (
        sorted(call_lists.lead_id)
        == table.index[table.sale.isna() & table.phone_number.notna()].tolist()
    )
    assert list(zip(call_lists.call_day - 1, call_lists.slot - 1)) == [
        divmod(i, 100) for i in range(len(call_lists))
    ]
    expected = penalised_probabilities(table, table.sale.notna())[call_lists.lead_id]
    assert call_lists.prob_sale.tolist() == pytest.approx(expected.tolist(), rel=1e-8)


def test_approximate_cutoffs_are_within_rank_error_bound(spark, input_dir, table):
    cutoffs = leads.approx_score_cutoffs(spark, input_dir).collect()
    assert len(cutoffs) == 4
    for score_col, percent, scored_count, cutoff in cutoffs:
        scores = table[score_col].dropna()
        assert scored_count == len(scores)
        assert (
            (scores > cutoff).mean() - 0.001
            <= percent / 100
            <= (scores >= cutoff).mean() + 0.001
        )


def test_apply_call_outcomes_is_idempotent(spark, input_dir, tmp_path):
    output_dir = str(tmp_path)
    leads.apply_call_outcomes(spark, input_dir, output_dir)
    expected = read_output(spark, output_dir, "leads").collect()
    run_dir = current_run(spark, output_dir)
    spark.read.parquet(f"{input_dir}/lead_calls.parquet").write.parquet(
        f"{run_dir}/lead_calls.parquet"
    )
    leads.apply_call_outcomes(spark, run_dir, output_dir)
    assert_same_rows(read_output(spark, output_dir, "leads"), expected)
