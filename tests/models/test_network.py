from itertools import count

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tablelearn.models.network import NumpyBackend, Network, NetworkTrainer
from tablelearn.runtime import small_table
from tests.support import assert_same_rows, executed_plans, to_pandas

INITIAL_NETWORK = Network.random([2, 3, 2, 3], seed=1, limit=1.0)


@pytest.fixture(scope="module")
def rows(spark):
    values = np.random.default_rng(6).normal(size=(50, 2))
    data = [(i, *features, i % 3) for i, features in enumerate(values)] + [
        (50, 1e6, -1e6, 0)
    ]
    return small_table(
        spark, data + data[20:30], "id int, a double, b double, unit int"
    )


@pytest.fixture(scope="module")
def trainer(rows):
    with NetworkTrainer(rows, ["a", "b"], "unit") as network_trainer:
        yield network_trainer


def test_gradient_matches_finite_differences(trainer):
    direction = [
        np.array(layer)
        for layer in Network.random([2, 3, 2, 3], seed=2, limit=1.0).layers
    ]
    loss_plus, loss_minus = (
        trainer.evaluate(INITIAL_NETWORK.stepped(direction, step)).loss
        for step in (-1e-6, 1e-6)
    )
    derivative = sum(
        (grad * delta).sum()
        for grad, delta in zip(trainer.evaluate(INITIAL_NETWORK).gradient, direction)
    )
    assert derivative == pytest.approx((loss_plus - loss_minus) / 2e-6, rel=1e-5)


def test_sql_gradient_matches_numpy_backend(rows, trainer):
    for actual, expected in zip(
        INITIAL_NETWORK.gradient(rows, ["a", "b"], "unit"),
        trainer.evaluate(INITIAL_NETWORK).gradient,
        strict=True,
    ):
        assert actual == pytest.approx(expected)


def test_sql_training_matches_numpy_backend_without_python_udfs(
    spark, rows, trainer, tmp_path
):
    expected, expected_history = trainer.train(
        INITIAL_NETWORK, 3, 0.1, str(tmp_path / "blocks")
    )
    with executed_plans(spark) as plans, NetworkTrainer(
        rows, ["a", "b"], "unit", in_sql=True
    ) as sql_trainer:
        network, history = sql_trainer.train(
            INITIAL_NETWORK, 3, 0.1, str(tmp_path / "sql")
        )
    assert not any("Arrow" in plan or "Python" in plan for plan in plans)
    assert_same_rows(history, expected_history.collect())
    for layer, expected_layer in zip(network.layers, expected.layers, strict=True):
        np.testing.assert_allclose(layer, expected_layer)


def test_training_loss_matches_inference_loss(rows, trainer):
    loss = (
        INITIAL_NETWORK.forward(rows, ["a", "b"])
        .agg(F.avg(-F.log(F.col("output")[F.col("unit")])))
        .first()[0]
    )
    assert trainer.evaluate(INITIAL_NETWORK).loss == pytest.approx(loss)


def test_gradient_descent_matches_mllib(rows, trainer, tmp_path):
    def flatten_weights(network):
        layers = map(np.array, network.layers)
        return np.concatenate(
            [np.append(layer[:, 1:].ravel(order="F"), layer[:, 0]) for layer in layers]
        )

    estimator = MultilayerPerceptronClassifier(
        labelCol="unit",
        layers=[2, 3, 2, 3],
        solver="gd",
        stepSize=0.1,
        maxIter=5,
        tol=0.0,
        blockSize=1,
    ).setInitialWeights(flatten_weights(INITIAL_NETWORK))
    expected = estimator.fit(
        rows.withColumn("features", array_to_vector(F.array("a", "b")))
    ).weights.toArray()
    assert flatten_weights(
        trainer.train(INITIAL_NETWORK, 5, 0.1, str(tmp_path / "state"))[0]
    ) == pytest.approx(expected)


def test_resumed_training_matches_uninterrupted_training(
    trainer, tmp_path, monkeypatch
):
    expected, expected_history = trainer.train(
        INITIAL_NETWORK, 7, 0.1, str(tmp_path / "whole")
    )
    original_evaluate = trainer.evaluate
    call_counter = count(1)

    def interrupt_on_sixth_call(network):
        if next(call_counter) == 6:
            raise KeyboardInterrupt
        return original_evaluate(network)

    monkeypatch.setattr(trainer, "evaluate", interrupt_on_sixth_call)
    with pytest.raises(KeyboardInterrupt):
        trainer.train(INITIAL_NETWORK, 7, 0.1, str(tmp_path / "resumed"), save_every=2)
    resumed, history = trainer.train(INITIAL_NETWORK, 7, 0.1, str(tmp_path / "resumed"))
    assert resumed == expected and to_pandas(history, "epoch").equals(
        to_pandas(expected_history, "epoch")
    )
    assert next(call_counter) == 6 + len(range(4, 8)) + 1


def test_checkpoint_from_different_data_is_ignored(rows, trainer, tmp_path):
    trainer.train(INITIAL_NETWORK, 2, 0.1, str(tmp_path))
    with NetworkTrainer(rows.filter("id < 9"), ["a", "b"], "unit") as subset_trainer:
        _, history = subset_trainer.train(INITIAL_NETWORK, 2, 0.1, str(tmp_path))
    assert to_pandas(history).samples.tolist() == [9, 9, 9]


def test_millions_of_narrow_rows_fit_in_one_task_wave(spark):
    backend = NumpyBackend(
        spark.range(4_000_000).selectExpr("id", "0 AS unit", "1 AS copies")
    )
    backend.release()
    assert backend._blocks.tasks == spark.sparkContext.defaultParallelism
