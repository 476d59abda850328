"""Shared test helpers for assertions, brute-force reference metrics and query plan inspection."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Collect all rows into a pandas DataFrame, sorted by ``sort_cols`` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols)).reset_index(drop=True) if sort_cols else pdf


def assert_same_rows(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within a relative ``tolerance``."""
    actual_rows = sorted(
        zip(*(column.to_pylist() for column in actual.toArrow().columns)), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(scores: Iterable[float], labels: Iterable[bool | None]) -> float:
    """Compute ROC AUC over all positive-negative pairs, ignoring rows with a missing score or label."""
    valid_pdf = pd.DataFrame({"score": list(scores), "label": list(labels)}).dropna()
    is_positive = valid_pdf.label.astype(bool)
    score_diffs = (
        valid_pdf.score[is_positive].to_numpy()[:, None]
        - valid_pdf.score[~is_positive].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the ``with`` block, including checkpoints.

    The yielded list is populated only when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    plans, previous_id = [], get_last_execution_id()
    yield plans
    plans += [
        status_store.execution(i).get().physicalPlanDescription()
        for i in range(previous_id + 1, get_last_execution_id() + 1)
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-13)
    return actual == expected
