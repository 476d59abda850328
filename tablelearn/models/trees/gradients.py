"""Executor-side boosting computations: gradients of each round's sampled rows, aggregated by feature pattern.

Multiple models are boosted together. For each hyperparameter setting, model 0 is fitted on all rows and model f on the
rows outside fold f. Each round adds one tree per model and output: tree ``m * outputs + k`` is output k of model m.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablelearn.models.arrays import narrowed
from tablelearn.models.trees.nodes import Nodes, route_all_trees, scramble
from tablelearn.models.trees.training import Entries

SQUARED, LOGISTIC, SOFTMAX = LOSSES = ("squared", "logistic", "softmax")


class Block(NamedTuple):
    """A block's per-pattern arrays, with patterns on the last axis, and the row-level data needed for sampling.

    Attributes:
        squared_deviations: Sum of squared deviations of the pattern's targets from their mean (irreducible error).
        is_fitted: Whether the pattern is in each model's training set.
        scores: Raw scores summed over the completed rounds, per model and output.
        per_row: Each row's seed, pattern and targets, or None if every round uses all rows.
        gradients: Residuals and Hessians for each tree being grown. The Hessian is zero for patterns the tree skips.
        squared_errors: Each model's squared error on its held-out rows and on its training rows.
        reached: The pattern's current node in each tree being grown, if cached.
        margins: Scores accumulated from the base score in the same order as in a fitted model, so that ties match.
        bundle: The columns that the trainer aggregates together, if any.
    """

    values: np.ndarray
    codes: np.ndarray
    rows: np.ndarray
    target_sums: np.ndarray
    squared_deviations: np.ndarray
    is_fitted: np.ndarray
    scores: np.ndarray
    per_row: tuple[np.ndarray, np.ndarray, np.ndarray] | None
    gradients: tuple[np.ndarray, np.ndarray] | None = None
    squared_errors: np.ndarray | None = None
    reached: np.ndarray | None = None
    margins: np.ndarray | None = None
    bundle: tuple | None = None


@dataclass(frozen=True)
class Gradients:
    """The gradient boosting objective.

    Values are quantized before aggregation so that their sums are exact. Splits are therefore independent of
    Spark's summation order, and a given seed produces the same trees on any cluster.

    Attributes:
        precision: The quantization step for values of order one, such as probabilities.
        target_scale: A power of two close to the magnitude of the targets.
        with_squares: Whether to also compute sums of squares, which are only needed for multi-value bins.
        with_margins: Whether blocks track ``margins``, which are only needed for ROC AUC.
    """

    loss: str
    outputs: int
    folds: int
    models: int
    row_sample: float
    precision: float
    target_scale: float
    with_squares: bool
    with_margins: bool

    def pack(
        self,
        table: pa.Table,
        values: np.ndarray,
        codes: np.ndarray,
        fold: np.ndarray,
        pattern: np.ndarray,
    ) -> Block:
        """Build a block by aggregating the targets per pattern."""
        target = np.asarray(table["_target"])[None]
        targets = (
            target == np.arange(self.outputs)[:, None]
            if self.loss == SOFTMAX
            else self._rounded(target)
        )
        counts = np.bincount(pattern)
        sums = np.array([np.bincount(pattern, output) for output in targets])
        deviations = targets - (sums / counts)[:, pattern]
        return Block(
            values,
            codes,
            counts,
            sums,
            squared_deviations=np.bincount(pattern, (deviations**2).sum(axis=0)),
            is_fitted=fold != np.arange(self.models)[:, None] % (self.folds + 1),
            scores=np.zeros((self.models, self.outputs, len(fold))),
            per_row=(
                (np.asarray(table["_seed"]), narrowed(pattern), targets)
                if self.row_sample < 1
                else None
            ),
        )

    def scores_after(
        self, base: np.ndarray, rounds: Sequence[Nodes], block: Block
    ) -> dict[str, np.ndarray]:
        """Return the block's running scores after adding ``rounds``. Any ``reached`` nodes apply to the first round."""
        sums, reached = {"scores": block.scores}, block.reached
        if self.with_margins:
            sums["margins"] = (
                np.tile(base[:, :, None], len(block.rows))
                if block.margins is None
                else block.margins
            )
        for nodes in rounds:
            delta = nodes.value.take(
                route_all_trees(nodes, block.values, base.size, reached)
            ).reshape(block.scores.shape)
            sums, reached = {name: total + delta for name, total in sums.items()}, None
        return sums

    def next_round(
        self, block: Block, progress: tuple[np.ndarray, Sequence[Nodes], int]
    ) -> Block:
        """Prepare a block for a round, given the base scores, the rounds not yet applied, and the round number."""
        base, pending_rounds, round_no = progress
        block = block._replace(**self.scores_after(base, pending_rounds, block))
        predicted = prediction(self.loss, block.scores + base[:, :, None])
        counts, target_sums = self._sample(block, round_no)
        residual = target_sums - counts * self._rounded(predicted)
        hessian = self._curvature(counts, predicted) * block.is_fitted[:, None]
        gradients = residual.reshape(-1, len(counts)), hessian.reshape(-1, len(counts))
        errors = _squared_errors(block, predicted)
        return block._replace(gradients=gradients, squared_errors=errors, reached=None)

    def next_round_apart(
        self,
        pair: tuple[Block, tuple],
        progress: tuple[np.ndarray, Sequence[Nodes], int],
    ) -> Block:
        """Run :meth:`next_round` on a block and its :func:`single_rows` data, omitting that data from the result."""
        block, per_row = pair
        return self.next_round(block._replace(per_row=per_row), progress)._replace(
            per_row=None
        )

    def entries(self, block: Block, trees: np.ndarray, context: None) -> Entries:
        """Return the gradient sums for ``trees``, along with each model's held-out and training squared error."""
        active_patterns = [
            np.flatnonzero(block.gradients[1][tree] > 0) for tree in trees
        ]
        residual, hessian = (
            np.concatenate(
                [stat[tree].take(idx) for tree, idx in zip(trees, active_patterns)],
                dtype=float,
            )
            for stat in block.gradients
        )
        sums = (
            [residual, hessian, residual**2 / hessian]
            if self.with_squares
            else [residual, hessian]
        )
        tree = trees.astype(np.int64).repeat(list(map(len, active_patterns)))
        return Entries(
            tree, np.concatenate(active_patterns), sums, block.squared_errors
        )

    def _sample(self, block: Block, round_no: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row count and target sums per pattern for this round's sample."""
        if block.per_row is None:
            return block.rows, block.target_sums
        seed, pattern, targets = block.per_row
        skipped = np.flatnonzero(
            scramble(seed, round_no) >= int(self.row_sample * 2**64)
        )
        n_patterns = len(block.rows)
        skipped_sums = [
            np.bincount(pattern[skipped], output[skipped], n_patterns)
            for output in targets
        ]
        return (
            block.rows - np.bincount(pattern[skipped], minlength=n_patterns),
            block.target_sums - skipped_sums,
        )

    def _curvature(self, counts: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        if self.loss == SQUARED:
            return np.broadcast_to(narrowed(counts), predicted.shape)
        # All classes are updated simultaneously, and twice the diagonal is a safe bound on the full softmax Hessian.
        hessian = predicted * (1 - predicted) * (2 if self.loss == SOFTMAX else 1)
        return counts * (
            np.maximum(np.round(hessian / self.precision), 1) * self.precision
        )

    def _rounded(self, values: np.ndarray) -> np.ndarray:
        step = self.precision * self.target_scale
        return np.round(values / step) * step


def single_rows(block: Block) -> tuple | None:
    """Return the row-level data, used only for per-round sampling. It dominates blocks with many rows per pattern."""
    return block.per_row


def model_totals(block: Block, _request: None) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's training row count and target sums."""
    return block.is_fitted @ block.rows, block.is_fitted @ block.target_sums.T


def add_rounds(
    scores: np.ndarray, values: np.ndarray, rounds: Sequence[Nodes]
) -> np.ndarray:
    """Add each round's leaf values to ``scores``, whose last axis indexes rows and whose other axes index trees."""
    for nodes in rounds:
        leaves = route_all_trees(nodes, values, math.prod(scores.shape[:-1]))
        scores = scores + nodes.value.take(leaves).reshape(scores.shape)
    return scores


def prediction(loss: str, scores: np.ndarray) -> np.ndarray:
    """Convert raw scores to predicted values or probabilities. The last two axes are outputs and rows."""
    if loss == SQUARED:
        return scores
    if loss == LOGISTIC:
        return np.exp(-np.logaddexp(0, -scores))
    exp_scores = np.exp(scores - scores.max(axis=-2, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-2, keepdims=True)


def _squared_errors(block: Block, predicted: np.ndarray) -> np.ndarray:
    errors = block.squared_deviations + block.rows * (
        (predicted - block.target_sums / block.rows) ** 2
    ).sum(axis=1)
    return np.array(
        [
            (errors * ~block.is_fitted).sum(axis=1),
            (errors * block.is_fitted).sum(axis=1),
        ]
    )
