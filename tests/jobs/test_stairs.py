from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tablelearn.plans import stairs
from tablelearn.plans.stairs.classifiers import PIXELS, INITIAL_NETWORK
from tablelearn.sources.outputs import current_run, read_output
from tests.support import assert_same_rows, to_pandas, pairwise_auc


@pytest.fixture(scope="module")
def images(db):
    return db.sql("SELECT * FROM stair_images ORDER BY image_id").df()


def forward(images, w1, w2):
    """Return the inputs and hidden activations, each with a leading bias column, and the probability of stairs."""
    inputs = np.column_stack([np.ones(len(images)), images[list(PIXELS)]])
    hidden = np.column_stack([np.ones(len(images)), 1 / (1 + np.exp(-inputs @ w1.T))])
    return inputs, hidden, 1 / (1 + np.exp(hidden @ (w2[1] - w2[0])))


def test_initial_epochs_match_reference_gradient_descent(spark, input_dir, images):
    train = images[images.split == "train"].dropna()
    (w1, w2), y_true, expected = (
        map(np.array, INITIAL_NETWORK.layers),
        train.is_stairs.to_numpy(float),
        [],
    )
    for epoch in range(11):
        inputs, hidden, p = forward(train, w1, w2)
        expected.append(
            (
                epoch,
                len(train),
                -np.log(np.where(y_true, p, 1 - p)).mean(),
                ((p >= 0.5) == y_true).mean(),
            )
        )
        error = (p - y_true) / len(train)
        w1 = (
            w1
            - 0.1
            * (np.outer(error, w2[0] - w2[1]) * hidden * (1 - hidden))[:, 1:].T
            @ inputs
        )
        w2 = w2 - 0.1 * np.outer([1, -1], error @ hidden)
    assert_same_rows(
        stairs.stairs_training_history(spark, input_dir, epochs=10),
        expected,
        tolerance=1e-7,
    )


def test_held_out_images_are_scored_with_published_weights(
    spark, input_dir, images, tmp_path
):
    scored = to_pandas(
        stairs.classify_stairs_network(
            spark, input_dir, str(tmp_path), epochs=100, seed=1
        ),
        "image_id",
    )
    weights = to_pandas(
        read_output(spark, str(tmp_path), "weights"), "layer", "unit", "input_no"
    ).weight.to_numpy()
    *_, expected = forward(
        images[images.split == "test"],
        weights[:10].reshape(2, 5),
        weights[10:].reshape(2, 3),
    )
    np.testing.assert_allclose(scored.prob_stairs, expected)
    labelled = scored.dropna()
    assert scored.test_accuracy[0] == pytest.approx(
        (labelled.predicted == labelled.is_stairs).mean()
    )
    progress = to_pandas(read_output(spark, str(tmp_path), "progress"), "epoch")
    assert progress.epoch.tolist() == [0, 100] and progress.loss.is_monotonic_decreasing


def test_full_training_meets_accuracy_and_loss_thresholds(spark, input_dir, tmp_path):
    assert (
        stairs.classify_stairs_network(spark, input_dir, str(tmp_path))
        .first()
        .test_accuracy
        >= 0.7
    )
    history = to_pandas(
        stairs.stairs_training_history(spark, input_dir, str(tmp_path)), "epoch"
    )
    assert (
        history.epoch.tolist() == list(range(1_501))
        and history.loss[-100:].mean() < 0.5
    )


def test_approximate_roc_auc_is_within_error_bound(spark, input_dir, images):
    scores = to_pandas(
        stairs.score_stairs_networks(spark, input_dir).filter("network = 'two'")
    ).merge(images)
    for split, positives, negatives, auc in stairs.approx_roc_auc(
        spark, input_dir
    ).collect():
        split_df = scores[scores.split == split]
        assert [
            negatives,
            positives,
        ] == split_df.is_stairs.value_counts().sort_index().tolist()
        assert auc == pytest.approx(
            pairwise_auc(split_df.prob_stairs, split_df.is_stairs), abs=0.002
        )


def test_published_files_are_sorted_by_new_id(
    spark, input_dir, db, tmp_path, many_partitions
):
    published = stairs.publish_stair_files(spark, input_dir, str(tmp_path))
    expected = db.sql("SELECT * EXCLUDE (split) FROM stair_images").fetchall()
    assert_same_rows(published.drop("new_id", "new_split", "file_row"), expected)
    result = to_pandas(published, "new_id")
    assert result.new_id.tolist() == list(range(1, len(result) + 1))
    assert (result.new_split == "test").sum() == round(len(result) / 5)
    for split, split_df in result.groupby("new_split"):
        files = sorted(
            Path(current_run(spark, str(tmp_path))).glob(
                f"stair_images/{split}.csv/part-*"
            )
        )
        assert [
            new_id for file in files for new_id in pd.read_csv(file).new_id
        ] == split_df.new_id.tolist()
        assert split_df.file_row.tolist() == list(range(1, len(split_df) + 1))
