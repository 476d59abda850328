import pytest

from tablelearn.operators.encoding import COLUMNS_PER_GROUP, LevelDictionary
from tablelearn.runtime import small_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def dictionary(spark):
    train_df = small_table(
        spark, [("b & c",), ("a.`x`",), (None,), ("b & c",)], "`kind.of` string"
    )
    return LevelDictionary.fit(train_df, ["kind.of"])


def test_one_hot_encodes_new_rows_with_training_levels(spark, dictionary):
    df = small_table(spark, [("b & c",), ("unseen",), (None,)], "`kind.of` string")
    (encoded_df,) = dictionary.one_hot_columns(df, "kind.of", "K_")
    assert encoded_df.columns == ["kind.of", "K_NA_Val", "K_a.`x`", "K_b & c"]
    assert_same_rows(
        encoded_df, [("b & c", 0, 0, 1), ("unseen", 0, 0, 0), (None, 1, 0, 0)]
    )
    assert (
        next(
            dictionary.one_hot_columns(df, "kind.of", "K_", drop_baseline=True)
        ).columns[1:]
        == encoded_df.columns[2:]
    )


def test_high_cardinality_encoding_is_split_into_column_groups(spark):
    df = spark.range(20_001)
    groups = [
        group.columns
        for group in LevelDictionary.fit(df, ["id"]).one_hot_columns(df, "id", "K_")
    ]
    assert all(
        key == "id" and len(names) <= COLUMNS_PER_GROUP for key, *names in groups
    )
    assert [name for _, *names in groups for name in names] == [
        f"K_{level}" for level in range(20_001)
    ]
