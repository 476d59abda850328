import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.ordering import first_rows, number_rows, running_totals
from tablelearn.runtime import small_table
from tests.support import to_pandas

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def table():
    """Return skewed data in which the largest group and the most common score both span partitions."""
    rng = np.random.default_rng(0)
    groups = rng.choice(
        np.array(["hot", "a", "z", None]), 2_000, p=[0.7, 0.1, 0.1, 0.1]
    )
    return pd.DataFrame(
        {"id": rng.permutation(2_000), "g": groups, "score": rng.poisson(0.4, 2_000)}
    )


@pytest.fixture
def rows(spark, table):
    return small_table(
        spark, table.itertuples(index=False), "id bigint, g string, score bigint"
    )


def test_rows_are_numbered_and_returned_in_order(rows, table):
    actual = to_pandas(number_rows(rows, [F.desc("score"), "id"], "n"))
    assert actual.n.tolist() == list(range(1, 2_001))
    assert (
        actual.id.tolist()
        == table.sort_values(["score", "id"], ascending=[False, True]).id.tolist()
    )


def test_number_rows_handles_empty_input(rows):
    assert number_rows(rows.filter("id < 0"), ["id"], "n", by=["g"]).count() == 0


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals_match_pandas_cumsum(rows, table, by):
    expected = table.sort_values("id").reset_index(drop=True)
    expected = (expected.groupby("g", dropna=False) if by else expected).score.cumsum()
    assert (
        to_pandas(
            running_totals(rows, ["id"], {"total": "score"}, by), "id"
        ).total.tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("count", [3, 1_200])
def test_first_rows_returns_top_n_per_group(rows, table, count):
    expected = table.sort_values("id")
    expected = expected.assign(
        n=expected.groupby("g", dropna=False).cumcount() + 1
    ).query("n <= @count")
    actual = to_pandas(first_rows(rows, ["id"], count, "n", by=["g"]), "id")
    assert actual[["id", "n"]].values.tolist() == expected[["id", "n"]].values.tolist()
