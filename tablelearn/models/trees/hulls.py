"""Convex hull pruning of candidate split thresholds for the sort column.

Consecutive blocks contain all rows in a value range of that column, except for its first and last value. Each threshold
in the range maps to a point: the cumulative weight and target sum to its left. Rows before the range shift all points
by the same offset, and the gain is convex in the points, so regardless of those rows, only a vertex of the convex hull
can be optimal. Cells between vertices are merged within each task, and again when adjacent tasks' results are combined.

The hull of noisy sums has few vertices, so a single pass finds the exact threshold at any cardinality. A leaf with
more vertices than the column has bins falls back to those bins, which ``thresholds`` then refines.

All profiles in this module cover only the sort column, and their ``leaf`` field holds the leaf's position.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tablelearn.models.trees.features import FeatureLayout
from tablelearn.models.trees.splits import sum_by_key, segmented_cumsum
from tablelearn.models.trees.thresholds import ValueProfile

# Each pass roughly halves the points on a noisy curve. Extra points left after the last pass are harmless.
_MAX_PRUNING_PASSES = 16
# Above this many entries per leaf, it is worth pruning each leaf's boundaries separately.
_MIN_ENTRIES_TO_PRUNE = 400


def build_value_profile(
    column: int, values: np.ndarray, entries: tuple[np.ndarray, np.ndarray, Sequence]
) -> ValueProfile:
    """Build one cell per leaf and value, from ascending ``values`` and each entry's position, pattern and sums."""
    (position, pattern, sums), is_new = entries, np.append(
        True, values[1:] != values[:-1]
    )
    distinct = values[is_new]
    rank = is_new.cumsum() - 1
    keys, totals = sum_by_key(position * len(distinct) + rank[pattern], sums)
    leaf = keys // len(distinct)
    value = distinct[keys - leaf * len(distinct)]
    return ValueProfile(
        leaf, np.full(len(keys), column), value, value, np.ones(len(keys)), totals
    )


def build_pruned_profile(
    column: int,
    values: np.ndarray,
    entries: tuple[np.ndarray, np.ndarray, Sequence],
    min_child_weight: float,
) -> ValueProfile:
    """Like :func:`build_value_profile`, but prune most non-vertex boundaries. Patterns must ascend within each leaf."""
    position, pattern, sums = entries
    sizes = np.bincount(position)
    leaves = np.flatnonzero(sizes)
    if len(position) <= _MIN_ENTRIES_TO_PRUNE * len(leaves):
        return build_value_profile(column, values, entries)
    order = np.argsort(position.astype(np.min_scalar_type(len(sizes))), kind="stable")
    value, sums = values.take(pattern.take(order)), [stat.take(order) for stat in sums]
    boundaries = [
        start
        + _candidate_boundaries(
            value[start:end], sums[0][start:end], sums[1][start:end], min_child_weight
        )
        for start, end in pairwise([0, *sizes[leaves].cumsum()])
    ]
    leaf = leaves.repeat(list(map(len, boundaries)))
    last = np.concatenate(boundaries)
    first = np.append(0, last[:-1] + 1)
    totals = np.array([np.add.reduceat(stat, first) for stat in sums])
    return ValueProfile(
        leaf,
        np.full(len(last), column),
        value[first],
        value[last],
        np.ones(len(last)),
        totals,
    )


def concat_profiles(profiles: Sequence[tuple]) -> ValueProfile:
    """Concatenate the profiles of consecutive ranges, summing the cells of any value that spans several ranges."""
    cells = ValueProfile(*(np.concatenate(field, axis=-1) for field in zip(*profiles)))
    cells = cells.take(np.argsort(cells.leaf, kind="stable"))
    return _merged(cells, _is_last(cells) | (cells.highest < np.roll(cells.lowest, -1)))


def prune_to_hull(
    cells: ValueProfile, min_child_weight: float | np.ndarray, layout: FeatureLayout
) -> ValueProfile:
    """Merge a range's cells across boundaries that cannot be the optimal split.

    Near either end of the range, it is not yet known whether both sides of a boundary meet ``min_child_weight``.
    Those boundaries are always kept and are never used to prune others.
    """
    if not len(cells.leaf):
        return cells
    last = np.flatnonzero(_is_last(cells))
    lengths = np.diff(last, prepend=-1)
    first = last - lengths + 1
    target, weight = segmented_cumsum(cells.sums[:2], first)
    weight_after_first = weight - weight[first].repeat(lengths)
    weight_before_last = (weight[last] - cells.sums[1, last]).repeat(lengths) - weight
    is_allowed = np.minimum(weight_after_first, weight_before_last) > min_child_weight
    is_open = cells.unsettled > 1
    keep = ~is_allowed | is_open | np.roll(is_open, -1)
    idx = np.flatnonzero(is_allowed)
    leaf = cells.leaf[idx]
    weight = weight[idx]
    target = target[idx]
    for height in (target, -target):
        keep[_upper_hull_vertices(idx, leaf, weight, height)] = True
    return _bin_excess_cells(_merged(cells, keep), layout)


def _candidate_boundaries(
    value: np.ndarray, target: np.ndarray, weight: np.ndarray, min_child_weight: float
) -> np.ndarray:
    """Return the indices of a leaf's entries that may precede a hull vertex, plus all boundaries near either end.

    A vertex's signed distance from any straight line is more extreme than that of all earlier or all later points.
    """
    boundaries = np.append(np.flatnonzero(value[1:] != value[:-1]), len(value) - 1)
    target = target.cumsum().take(boundaries)
    weight = weight.cumsum().take(boundaries)
    start = weight.searchsorted(weight[0] + min_child_weight, "right")
    end = weight.searchsorted(weight[max(len(boundaries) - 2, 0)] - min_child_weight)
    if start >= end:
        return boundaries
    height = target[start:end] - weight[start:end] * (target[-1] / weight[-1])
    keep = np.ones(len(boundaries), bool)
    keep[start:end] = False
    for accumulate, peak in (
        (np.maximum.accumulate, height.argmax()),
        (np.minimum.accumulate, height.argmin()),
    ):
        keep[start:end] |= height == np.concatenate(
            [accumulate(height[:peak]), accumulate(height[peak:][::-1])[::-1]]
        )
    return boundaries[keep]


def _upper_hull_vertices(
    point_ids: np.ndarray, curve_ids: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Iteratively drop points on or below the line between their neighbours, and return the remaining IDs."""
    for _ in range(_MAX_PRUNING_PASSES):
        # Slopes from the end of one curve to the start of the next are meaningless and are ignored.
        with np.errstate(divide="ignore", invalid="ignore"):
            slope = (y[1:] - y[:-1]) / (x[1:] - x[:-1])
        keep = np.ones(len(point_ids), bool)
        keep[1:-1] = ~(slope[:-1] <= slope[1:]) | (curve_ids[:-2] != curve_ids[2:])
        if len(idx := np.flatnonzero(keep)) == len(point_ids):
            break
        point_ids = point_ids[idx]
        curve_ids = curve_ids[idx]
        x = x[idx]
        y = y[idx]
    return point_ids


def _bin_excess_cells(cells: ValueProfile, layout: FeatureLayout) -> ValueProfile:
    """For leaves with more cells than bins, merge interior cells in the same bin into one open (unresolved) cell."""
    column = cells.column[0]
    exceeds_bins = (np.bincount(cells.leaf) > layout.sizes[column])[cells.leaf]
    if not exceeds_bins.any():
        return cells
    low = layout.bin_of(column, cells.lowest)
    high = layout.bin_of(column, cells.highest)
    is_last = _is_last(cells)
    keep = (
        ~exceeds_bins
        | is_last
        | np.roll(is_last, 1)
        | np.roll(is_last, -1)
        | (low != np.roll(high, -1))
    )
    unresolved = np.where(
        np.roll(keep, 1), cells.unsettled, layout.bins[column][high, 2]
    )
    return _merged(cells._replace(unsettled=unresolved), keep)


def _is_last(cells: ValueProfile) -> np.ndarray:
    return np.diff(cells.leaf, append=-1) != 0


def _merged(cells: ValueProfile, is_group_end: np.ndarray) -> ValueProfile:
    last = np.flatnonzero(is_group_end)
    first = np.flatnonzero(np.roll(is_group_end, 1))
    return cells.take(last)._replace(
        lowest=cells.lowest[first], sums=np.add.reduceat(cells.sums, first, axis=1)
    )
