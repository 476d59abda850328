"""Histogram-based split finding.

Let G be a node's target sum and H its weight. The gain of a split is the sum of G^2 / (H + l2) over both children minus
that of the parent, where G is first soft-thresholded by l1. For gradients and Hessians this is the second-order
boosting gain (Chen and Guestrin, 2016); for 0/1 labels and bootstrap weights it is half the decrease in Gini impurity.

Nodes are processed in batches and identified by their ``position`` in the batch. A ``sums`` array holds G in its first
row and H in its second. In boosting, a third row holds the sum of g^2 / h, which measures the spread within a bin.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np

from tablelearn.models.arrays import group_by_key

# A column's sparse histogram: the ascending keys (position * size + code) and the sums of its non-empty cells.
Histogram = tuple[np.ndarray, np.ndarray]

# Up to this many possible keys per row, aggregating into a dense array is faster than sorting.
_DENSE_KEYS_PER_ROW = 8
_ROUNDING_TOLERANCE = 1e-14
# Sums of squares are inexact, so they are inflated by this relative tolerance when used in bounds.
SQUARES_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SplitRule:
    """Split constraints and regularization. The depth, weight and gain limits and the penalties may be set per tree.

    Attributes:
        candidates: The number of features to sample, or None for all.
        bagging: Whether to sample features per node instead of per tree, and grow until the leaves are pure.
        min_gain: The gain that a split must exceed.
        min_gap: Values that are closer than this are never separated.
        ties: The relative tolerance within which a gain ties with the best.
    """

    max_depth: float | np.ndarray = math.inf
    min_child_weight: float | np.ndarray = 1.0
    l2: float | np.ndarray = 0.0
    candidates: int | None = None
    bagging: bool = False
    l1: float | np.ndarray = 0.0
    min_gain: float | np.ndarray = 0.0
    min_gap: float = 0.0
    ties: float = 0.0

    def at(self, indices: np.ndarray) -> Self:
        """Return the rule with each array-valued field indexed by ``indices``."""
        array_fields = {
            name: value[indices]
            for name, value in vars(self).items()
            if isinstance(value, np.ndarray)
        }
        return replace(self, **array_fields) if array_fields else self

    def gain(self, left: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """Return the gain of splitting ``left`` from ``parent``, or 0 if a child's weight or the gain is too small."""
        right = parent - left
        is_allowed = np.minimum(left[1], right[1]) >= self.min_child_weight
        split_score = self._fit(left) + self._fit(right)
        gain = split_score - self._fit(parent)
        return np.where(
            is_allowed & (gain > self.min_gain + _ROUNDING_TOLERANCE * split_score),
            gain,
            0.0,
        )

    def most_gain(
        self, prefix: np.ndarray, bin_sums: np.ndarray, parent: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the :meth:`gain` of splitting off ``prefix`` plus any subset of a bin's rows.

        By Cauchy-Schwarz, a subset's G deviates from its proportional share of the bin's G by at most half the square
        root of H * sum(g^2 / h) - G^2; 0/1 labels equal their squares. This confines the left child's sums to a
        parallelogram, and the gain is convex in them, so its maximum is at a vertex.
        """
        target = bin_sums[0]
        weight = bin_sums[1]
        squares = bin_sums[0 if self.bagging else 2]
        max_deviation = (
            np.sqrt(
                np.maximum(squares * weight * (1 + SQUARES_TOLERANCE) - target**2, 0)
            )
            / 2
        )
        min_weight = np.maximum(self.min_child_weight - prefix[1], 0)
        max_weight = np.minimum(parent[1] - self.min_child_weight - prefix[1], weight)
        bounds = np.array([[min_weight], [max_weight]])
        left = (
            prefix[0] + bounds * (target / weight) + [-max_deviation, max_deviation],
            prefix[1] + bounds,
        )
        score = (
            self._fit(left) + self._fit((parent[0] - left[0], parent[1] - left[1]))
        ).max(axis=(0, 1))
        gain = score * (1 + _ROUNDING_TOLERANCE / 2) - self._fit(parent)
        return np.where(
            (min_weight <= max_weight)
            & (gain > self.min_gain + _ROUNDING_TOLERANCE * score),
            gain,
            0.0,
        )

    def shrunk(self, target: np.ndarray) -> np.ndarray:
        """Soft-threshold a target sum by the L1 penalty."""
        return (
            target - np.clip(target, -self.l1, self.l1) if np.any(self.l1) else target
        )

    def _fit(self, sums: Sequence[np.ndarray]) -> np.ndarray:
        return self.shrunk(sums[0]) ** 2 / (
            np.maximum(sums[1], self.min_child_weight) + self.l2
        )


class HistogramCells(NamedTuple):
    """The cells of one column's histogram. ``whole`` holds the totals of each cell's node."""

    position: np.ndarray
    code: np.ndarray
    sums: np.ndarray
    whole: np.ndarray


class SplitCandidates(NamedTuple):
    """Candidate splits. Each routes values from ``low`` to ``high`` to the left child, whose sums are ``left``."""

    position: np.ndarray
    gain: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray


def sum_by_key(keys: np.ndarray, sums: np.ndarray) -> Histogram:
    """Group by key and sum each statistic in ``sums``."""
    if keys.max(initial=0) < _DENSE_KEYS_PER_ROW * len(keys):
        dense = [np.bincount(keys, stat) for stat in sums]
        unique_keys = np.flatnonzero(dense[1] != 0)
        return unique_keys, np.array([stat[unique_keys] for stat in dense])
    order, unique_keys, counts = group_by_key(keys)
    group_ids = np.arange(len(counts)).repeat(counts)
    return unique_keys, np.array(
        [np.bincount(group_ids, stat[order]) for stat in sums], dtype=float
    )


def indicator_offers(cells: HistogramCells, rule: SplitRule) -> SplitCandidates:
    """Return a one-vs-rest split candidate for every level with positive gain."""
    gain = rule.gain(cells.sums, cells.whole)
    idx = np.flatnonzero((gain > 0) & (cells.code > 0))
    return SplitCandidates(
        cells.position[idx],
        gain[idx],
        cells.code[idx],
        cells.code[idx],
        cells.sums[:, idx],
    )


def order_by_mean(cells: HistogramCells) -> HistogramCells:
    """Sort each node's levels by their mean target; the best subset is then a prefix (Breiman et al., 1984)."""
    order = np.lexsort((cells.sums[0] / cells.sums[1], cells.position))
    return cells._replace(code=cells.code[order], sums=cells.sums[:, order])


def subset_offers(cells: HistogramCells, rule: SplitRule) -> SplitCandidates:
    """Return each node's best split of cells sorted by mean target. Here ``low`` and ``high`` are cell indices.

    The side with less weight goes left, so that levels unseen at the node follow the majority.
    """
    first, last, prefix = _cumsum_by_node(cells)
    gain = rule.gain(prefix, cells.whole)
    best = _best_cells(cells, gain)
    prefix, suffix = prefix[:, best], cells.whole[:, best] - prefix[:, best]
    prefix_is_left = prefix[1] <= suffix[1]
    low = np.where(prefix_is_left, first[best], best + 1)
    high = np.where(prefix_is_left, best, last[best])
    return SplitCandidates(
        cells.position[best],
        gain[best],
        low,
        high,
        np.where(prefix_is_left, prefix, suffix),
    )


def group_argmax(group_ids: np.ndarray, *criteria: np.ndarray) -> np.ndarray:
    """Return the index of each group's maximum entry. Ties are broken by later criteria, then by first occurrence."""
    idx = np.arange(len(group_ids))
    for values in criteria:
        idx = idx[values[idx] == group_maxima(group_ids[idx], values[idx])]
    return idx[np.unique(group_ids[idx], return_index=True)[1]]


def group_maxima(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the maximum value of each entry's group."""
    maxima = np.full(group_ids.max(initial=0) + 1, -np.inf)
    np.maximum.at(maxima, group_ids, values.astype(float, copy=False))
    return maxima[group_ids]


def segmented_cumsum(sums: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute row-wise cumulative sums that reset at ``starts``. Totals never span segments, so they stay exact."""
    increments = sums.copy()
    increments[:, starts[1:]] -= np.add.reduceat(sums, starts, axis=1)[:, :-1]
    return increments.cumsum(axis=1)


def _cumsum_by_node(cells: HistogramCells) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each cell, return its node's first and last cell indices and the inclusive prefix sums within that node."""
    counts = np.bincount(cells.position)
    ends = counts.cumsum()
    starts = ends - counts
    return (
        starts[cells.position],
        ends[cells.position] - 1,
        segmented_cumsum(cells.sums, starts[counts > 0]),
    )


def _best_cells(cells: HistogramCells, gain: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(gain > 0)
    return candidates[group_argmax(cells.position[candidates], gain[candidates])]
