from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from tablelearn.models.selection import (
    FoldCount,
    GridSearch,
    parameter_grid,
    predict_out_of_fold,
)
from tablelearn.operators.encoding import LevelDictionary
from tablelearn.operators.metrics import accuracy
from tablelearn.operators.sampling import fold_from_key
from tests.support import assert_same_rows


def test_parameter_grid_is_sorted_and_one_indexed():
    assert parameter_grid([2, 1], "ba") == {
        1: (1, "a"),
        2: (1, "b"),
        3: (2, "a"),
        4: (2, "b"),
    }


def test_grid_search_weights_folds_equally_and_breaks_ties_by_first_setting():
    higher_macro_accuracy = [FoldCount(1, 1, 1), FoldCount(2, 100, 10)]
    higher_micro_accuracy = [FoldCount(1, 1, 0), FoldCount(2, 100, 100)]
    search = GridSearch(
        {1: higher_micro_accuracy, 2: higher_macro_accuracy, 3: higher_macro_accuracy}
    )
    assert (search.best, search.scores[2]) == (2, 0.55)


def test_cross_validates_mllib_estimator_on_encoded_vectors(spark):
    df = spark.range(60).withColumns(
        {
            "kind": (F.col("id") % 3).cast("string"),
            "label": (F.col("id") % 3 == 0).cast("double"),
        }
    )
    vectors = (
        LevelDictionary.fit(df, ["kind"])
        .vectors(df, [], "features")
        .withColumn("fold", fold_from_key("id", 2))
    )
    scored = predict_out_of_fold(
        vectors,
        2,
        lambda train, test: DecisionTreeClassifier().fit(train).transform(test),
    )
    assert_same_rows(
        accuracy(scored, "label", "prediction", by=["fold"]),
        [(1, 30, 30, 1.0), (2, 30, 30, 1.0)],
    )
