"""Perceptrons and feed-forward networks: scored as column expressions, trained by full-batch gradient descent."""

import hashlib
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column, columns
from tablelearn.functions.numeric import (
    all_finite,
    logistic,
    mean_outer_product,
    weighted_sum,
)
from tablelearn.models.arrays import narrowed, to_matrix
from tablelearn.models.blocks import BLOCK_ROWS, Blocks, add_up
from tablelearn.models.network_queries import SqlBackend
from tablelearn.models.persistence import saveable
from tablelearn.operators.probabilities import softmax
from tablelearn.runtime import materialize, small_table
from tablelearn.sources.filesystem import exists

logger = logging.getLogger(__name__)

_MIN_TASK_ROWS = 16_000
# Narrow rows need larger blocks: at the default block size, task startup overhead would dominate each pass.
_BLOCK_VALUES = 1_500_000
_CACHED_ROWS = 4_096
_HISTORY_SCHEMA = "epoch int, samples bigint, loss double, accuracy double, layers array<array<array<double>>>"


@saveable("perceptron")
@dataclass(frozen=True)
class Perceptron:
    """A linear score ``(weights . inputs + bias) / scale``. Its sign is exact for integer weights and inputs."""

    weights: Sequence[float]
    bias: float
    scale: int = 1

    def numerator(self, inputs: Sequence[ColumnOrName]) -> Column:
        """Return the score before dividing by ``scale``."""
        return weighted_sum(inputs, self.weights, self.bias)

    def score(self, inputs: Sequence[ColumnOrName]) -> Column:
        """Return the linear output."""
        return self.numerator(inputs) / self.scale

    def probability(self, inputs: Sequence[ColumnOrName]) -> Column:
        """Return the sigmoid of the score."""
        return logistic(self.score(inputs))

    def fires(self, inputs: Sequence[ColumnOrName]) -> Column:
        """Return whether the score is positive."""
        return self.numerator(inputs) > 0


@saveable("network")
@dataclass(frozen=True)
class Network:
    """A feed-forward network of sigmoid units. The output layer uses sigmoid for one unit and softmax otherwise.

    Attributes:
        layers: For each layer and unit, the bias followed by one weight per input.
    """

    layers: Sequence[Sequence[Sequence[float]]]

    @classmethod
    def random(cls, sizes: Sequence[int], seed: int, limit: float = 0.01) -> Self:
        """Initialise weights uniformly from ``-limit`` to ``limit``. ``sizes`` lists the input and layer widths."""
        uniform = np.random.default_rng(seed).uniform
        return cls(
            [
                uniform(-limit, limit, (fan_out, fan_in + 1)).tolist()
                for fan_in, fan_out in pairwise(sizes)
            ]
        )

    def forward(self, rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
        """Run a forward pass, adding the array columns ``hidden`` (last hidden layer's activations) and ``output``."""
        activations = columns(inputs)
        for layer in self.layers[:-1]:
            rows = rows.withColumn(
                "hidden", F.array(*map(logistic, _pre_activations(layer, activations)))
            )
            activations = [F.col("hidden")[unit] for unit in range(len(layer))]
        logits = _pre_activations(self.layers[-1], activations)
        if len(logits) == 1:
            return rows.withColumn("output", F.array(logistic(logits[0])))
        return softmax(rows, logits, "output")

    def gradient(
        self, rows: DataFrame, inputs: Sequence[str], target_col: ColumnOrName
    ) -> list[np.ndarray]:
        """Compute the per-layer gradient of a softmax network's mean cross-entropy in a single aggregation.

        Only uses rows with finite inputs and a non-null ``target_col``, the zero-based index of the true class.
        """
        rows = _select_labelled_rows(rows, inputs, target_col)
        activations = [columns(inputs)]
        for depth, layer in enumerate(self.layers[:-1]):
            rows, outputs = _with_named_columns(
                rows,
                f"_hidden_{depth}",
                map(logistic, _pre_activations(layer, activations[-1])),
            )
            activations.append(outputs)
        rows = softmax(
            rows, _pre_activations(self.layers[-1], activations[-1]), "_output"
        )
        errors = [
            F.col("_output")[i] - (F.col("_unit") == i).cast("int")
            for i in range(len(self.layers[-1]))
        ]
        gradient_exprs = []
        for depth, (layer, layer_inputs) in reversed(
            list(enumerate(zip(self.layers, activations)))
        ):
            rows, errors = _with_named_columns(rows, f"_error_{depth}", errors)
            gradient_exprs.insert(
                0, mean_outer_product(errors, [F.lit(1), *layer_inputs])
            )
            input_grads = [
                weighted_sum(errors, weights) for weights in list(zip(*layer))[1:]
            ]
            errors = [
                grad * activation * (1 - activation)
                for grad, activation in zip(input_grads, layer_inputs)
            ]
        num_samples, *gradient = rows.agg(F.count("*"), *gradient_exprs).first()
        if not num_samples:
            raise ValueError("There are no rows to train on.")
        return list(map(np.array, gradient))

    def stepped(self, gradient: Sequence[np.ndarray], learning_rate: float) -> Self:
        """Return a new network after one gradient descent step."""
        return type(self)(
            [
                (layer - learning_rate * grad).tolist()
                for layer, grad in zip(self.layers, gradient)
            ]
        )


class Evaluation(NamedTuple):
    """A network's mean cross-entropy loss, accuracy and per-layer loss gradient over all rows."""

    samples: int
    loss: float
    accuracy: float
    gradient: list[np.ndarray]


class NumpyBackend:
    """Stores deduplicated rows as NumPy blocks, so each pass takes only a few matrix multiplications."""

    def __init__(self, weighted_rows: DataFrame):
        """Pack ``weighted_rows``, whose columns are the inputs, the true class index and the occurrence count."""
        *inputs, target_col, count_col = weighted_rows.columns

        def pack_block(table: pa.Table) -> list[np.ndarray]:
            fields = (
                np.ascontiguousarray(to_matrix(table, inputs).T),
                table[target_col],
                table[count_col],
            )
            return [narrowed(np.asarray(field)) for field in fields]

        block_rows = max(BLOCK_ROWS, _BLOCK_VALUES // len(weighted_rows.columns))
        self._blocks = Blocks(
            weighted_rows, pack_block, [*inputs, target_col], _MIN_TASK_ROWS, block_rows
        )

    def release(self) -> None:
        """Release the blocks from executor memory."""
        self._blocks.release()

    def sums(self, layers: Sequence) -> Sequence:
        """Return the total loss, the number of correct predictions and the summed gradient for each layer."""
        return self._blocks.aggregate(_backpropagate_block, layers)


class NetworkTrainer:
    """Evaluates and trains softmax networks on one labelled dataset. Use it as a context manager."""

    def __init__(
        self,
        rows: DataFrame,
        inputs: Sequence[str],
        target_col: ColumnOrName,
        in_sql: bool = False,
    ):
        """Select the same rows as :meth:`Network.gradient`, then deduplicate them and weight each by its count.

        Args:
            in_sql: Run each pass as a SQL query, without Python workers. Suitable for up to about 100 weights.
        """
        labelled = _select_labelled_rows(rows, inputs, target_col)
        weighted_rows = materialize(
            labelled.groupBy(*columns(labelled.columns)).agg(
                F.count("*").alias("_copies")
            )
        )
        digest = F.bit_xor(F.xxhash64(*columns(weighted_rows.columns)))
        self._samples, self._digest = weighted_rows.agg(
            F.sum("_copies"), digest
        ).first()
        self._spark = rows.sparkSession
        self._passes = (
            SqlBackend(weighted_rows) if in_sql else NumpyBackend(weighted_rows)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._passes.release()

    def evaluate(self, network: Network) -> Evaluation:
        """Compute the loss, accuracy and gradient in one pass over all rows."""
        loss, correct, *gradient = self._passes.sums(network.layers)
        size = self._samples
        return Evaluation(
            size,
            float(loss / size),
            float(correct / size),
            [grad / size for grad in gradient],
        )

    def train(
        self,
        initial_network: Network,
        epochs: int,
        learning_rate: float,
        checkpoint_dir: str,
        save_every: int = 100,
    ) -> tuple[Network, DataFrame]:
        """Take one step per epoch. Returns the final network and ``epoch, samples, loss, accuracy`` from epoch 0.

        Writes a checkpoint under ``checkpoint_dir`` every ``save_every`` epochs. A run with the same rows, initial
        network and learning rate resumes from its checkpoint; any other run starts from scratch.
        """
        run_key = repr((self._digest, initial_network.layers, learning_rate))
        run_dir = (
            f"{checkpoint_dir}/{hashlib.sha256(run_key.encode()).hexdigest()[:16]}"
        )
        checkpoint = (
            exists(self._spark, run_dir)
            and self._history(run_dir, epochs).orderBy(F.desc("epoch")).first()
        )
        network = Network(checkpoint.layers) if checkpoint else initial_network
        result = self.evaluate(network)
        pending_records = (
            []
            if checkpoint
            else [(0, result.samples, result.loss, result.accuracy, network.layers)]
        )
        for epoch in range(checkpoint.epoch + 1 if checkpoint else 1, epochs + 1):
            network = network.stepped(result.gradient, learning_rate)
            result = self.evaluate(network)
            pending_records.append(
                (epoch, result.samples, result.loss, result.accuracy, network.layers)
            )
            if epoch % save_every == 0:
                logger.info(
                    "Epoch %d: loss %.6f, accuracy %.4f",
                    epoch,
                    result.loss,
                    result.accuracy,
                )
                self._save(pending_records, run_dir)
                pending_records = []
        if pending_records:
            self._save(pending_records, run_dir)
        return network, self._history(run_dir, epochs).drop("layers")

    def _save(self, records: list[tuple], run_dir: str) -> None:
        # Write one file per checkpoint so an interrupted save persists either all of its epochs or none.
        small_table(self._spark, records, _HISTORY_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(run_dir)

    def _history(self, run_dir: str, max_epoch: int) -> DataFrame:
        return (
            self._spark.read.schema(_HISTORY_SCHEMA)
            .parquet(run_dir)
            .filter(F.col("epoch") <= max_epoch)
        )


def weight_table(spark: SparkSession, **named_layers: Sequence) -> DataFrame:
    """Return one row per ``layer``, ``unit`` and ``input_no`` (0 is the bias), with a column per keyword argument."""
    rows = [
        (layer_no, unit_no, input_no, *map(float, values))
        for layer_no, layers in enumerate(zip(*named_layers.values()), start=1)
        for unit_no, units in enumerate(zip(*layers), start=1)
        for input_no, values in enumerate(zip(*units))
    ]
    value_schema = ", ".join(f"{name} double" for name in named_layers)
    return small_table(
        spark, rows, f"layer int, unit int, input_no int, {value_schema}"
    )


def _pre_activations(
    layer: Sequence[Sequence[float]], inputs: Sequence[Column]
) -> list[Column]:
    return [weighted_sum(inputs, weights, bias) for bias, *weights in layer]


def _select_labelled_rows(
    rows: DataFrame, inputs: Sequence[str], target_col: ColumnOrName
) -> DataFrame:
    valid_rows = rows.filter(column(target_col).isNotNull() & all_finite(inputs))
    return valid_rows.select(
        *columns(inputs), column(target_col).cast("int").alias("_unit")
    )


def _with_named_columns(
    rows: DataFrame, prefix: str, exprs: Iterable[Column]
) -> tuple[DataFrame, list[Column]]:
    """Add the expressions as named columns, so later expressions reference them instead of inlining them."""
    named_exprs = {f"{prefix}_{i}": expr for i, expr in enumerate(exprs)}
    return rows.withColumns(named_exprs), columns(named_exprs)


def _backpropagate_block(block: list[np.ndarray], weights: Sequence) -> list:
    """Backpropagate over the block in chunks that fit in the CPU cache."""
    chunks = (
        [field[..., i : i + _CACHED_ROWS] for field in block]
        for i in range(0, len(block[1]), _CACHED_ROWS)
    )
    return add_up([_backpropagate(chunk, weights) for chunk in chunks], None)


def _backpropagate(block: list[np.ndarray], weights: Sequence) -> list:
    """Return the block's total loss, number of correct predictions and summed gradient for each layer."""
    inputs = block[0].astype(float)
    targets = block[1]
    counts = block[2].astype(float)
    layers = [np.array(layer) for layer in weights]
    activations = [inputs]
    for layer in layers[:-1]:
        # Clip to prevent overflow in exp and to avoid subnormal products, which are very slow.
        activations.append(
            1
            / (
                1
                + np.exp(
                    -np.clip(layer[:, 1:] @ activations[-1] + layer[:, :1], -300, 300)
                )
            )
        )
    logits = layers[-1][:, 1:] @ activations[-1] + layers[-1][:, :1]
    logits -= logits.max(axis=0)
    exp_logits = np.exp(logits)
    exp_sum = exp_logits.sum(axis=0)
    class_idx = np.arange(len(logits))[:, None]
    target_logit = (logits * (class_idx == targets)).sum(axis=0)
    is_correct = (target_logit == 0) & ~((logits == 0) & (class_idx < targets)).any(
        axis=0
    )

    error = (exp_logits / exp_sum - (class_idx == targets)) * counts
    gradient = []
    for layer, layer_inputs in zip(reversed(layers), reversed(activations)):
        gradient.insert(0, np.column_stack([error.sum(axis=1), error @ layer_inputs.T]))
        if layer_inputs is not inputs:
            error = (layer[:, 1:].T @ error) * layer_inputs * (1 - layer_inputs)
    return [(np.log(exp_sum) - target_logit) @ counts, is_correct @ counts, *gradient]
