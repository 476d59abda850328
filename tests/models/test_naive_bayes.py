import pytest

from tablelearn.models.naive_bayes import NaiveBayes
from tablelearn.runtime import small_table
from tests.support import assert_same_rows

SCHEMA = "id int, terms array<string>, label string"


def test_predict_breaks_ties_by_smallest_label_and_ignores_unknown_terms(spark):
    model = NaiveBayes.fit(
        small_table(spark, [(1, ["x", "x"], "b"), (2, ["y"], "a")], SCHEMA),
        "terms",
        "label",
    )
    test_df = small_table(
        spark, [(1, [], None), (2, ["y", "x", "new"], None), (3, ["x"], None)], SCHEMA
    )
    expected = [
        (1, 1.0, [0.5, 0.5], "a"),
        (2, 1.0, [0.5, 0.5], "a"),
        (3, 1.0, [0.2, 0.8], "b"),
    ]
    assert_same_rows(model.predict(test_df, ["id"], "terms", [1.0]), expected)


@pytest.mark.parametrize(
    ("terms", "label", "expected"), [(["x"], None, ([], None)), ([], "a", ([1.0], "a"))]
)
def test_handles_training_data_without_labels_or_terms(spark, terms, label, expected):
    documents = small_table(spark, [(1, terms, label)], SCHEMA)
    predictions = NaiveBayes.fit(documents, "terms", "label").predict(
        documents, ["id"], "terms", [1.0]
    )
    assert_same_rows(predictions.select("posterior", "predicted"), [expected])
