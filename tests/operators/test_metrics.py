import numpy as np
import pytest

from tablelearn.operators.metrics import confusion_matrix
from tablelearn.runtime import small_table
from tests.support import assert_same_rows


def test_confusion_matrix_includes_zero_count_cells(spark):
    df = small_table(
        spark, [(1, 1), (1, 0), (1, 1), (None, 1), (1, None)], "y int, guess int"
    )
    expected = [(0, 0, 0, None), (0, 1, 0, None), (1, 0, 1, 1 / 3), (1, 1, 2, 1 / 3)]
    assert_same_rows(confusion_matrix(df, "y", "guess", [0, 1]), expected)
