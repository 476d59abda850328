"""Exact best-threshold search for an ordered column of any cardinality, using branch and bound.

A histogram gives the gain at every bin boundary and an upper bound on the gain of any threshold inside a bin. A bin
whose bound reaches the best gain so far stays *open* and is subdivided in the next pass; the other bins are merged.
This repeats until no bin is open. Bins are subdivided evenly by rank among all doubles, so a few passes always exhaust
the 64 bits, and one is usually enough. The result matches an exhaustive search, regardless of the initial binning.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from tablelearn.models.trees.features import MISSING, FeatureLayout, midpoint
from tablelearn.models.trees.splits import (
    SplitCandidates,
    SplitRule,
    sum_by_key,
    group_maxima,
    segmented_cumsum,
)

MIN_PARTS, MAX_PARTS = 16, 4_096
# A fine histogram key packs the open cell index into the high bits and the subcell index into this many low bits.
_PART_BITS = 46


class ValueProfile(NamedTuple):
    """Sorted histogram cells covering the values of each ``leaf`` and ordered ``column``, with missing values first.

    Attributes:
        unsettled: Upper bound on the number of values in a cell if it may contain the best threshold, otherwise 1.
    """

    leaf: np.ndarray
    column: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    unsettled: np.ndarray
    sums: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the cells at the given indices."""
        return ValueProfile(*(field.take(indices, axis=-1) for field in self))

    def next_to_cut(self, max_cells: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the open cells to refine and their subcell counts, allowing at most ``max_cells`` non-empty subcells.

        If not all fit, the narrowest go first. This makes the search depth-first, so open cells cannot accumulate.
        """
        open_idx = np.flatnonzero(self.unsettled > 1)
        widths = _ordinal(self.highest[open_idx]) - _ordinal(self.lowest[open_idx])
        open_idx = np.sort(
            open_idx[
                np.argsort(widths, kind="stable")[: max(1, max_cells // MIN_PARTS)]
            ]
        )
        num_parts = np.clip(max_cells // max(len(open_idx), 1), MIN_PARTS, MAX_PARTS)
        return open_idx, np.where(
            self.unsettled[open_idx] <= num_parts, 2**_PART_BITS, num_parts
        ).astype(np.uint64)

    def with_parts(self, refined_idx: np.ndarray, fine: "FineCells") -> Self:
        """Return the profile with the cells at ``refined_idx`` replaced by their non-empty subcells."""
        repeats = np.ones(len(self.leaf), int)
        repeats[refined_idx] = np.bincount(
            fine.keys >> _PART_BITS, minlength=len(refined_idx)
        )
        source_idx = np.arange(len(repeats)).repeat(repeats)
        refined = self.take(source_idx)
        new_idx = np.flatnonzero(np.isin(source_idx, refined_idx))
        refined.lowest[new_idx], refined.highest[new_idx], refined.sums[:, new_idx] = (
            fine.lowest,
            fine.highest,
            fine.sums,
        )
        refined.unsettled[new_idx[fine.lowest == fine.highest]] = 1
        return refined


class FineCells(NamedTuple):
    """A histogram over the subcells of open cells, with the ``lowest`` and ``highest`` value in each subcell."""

    keys: np.ndarray
    sums: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


class BoundarySplits:
    """Candidate splits at the upper boundary of each profile cell, with missing values sent to either side.

    At least one value goes left. If the leaf has no missing values in training, they default to the majority side.
    """

    def __init__(
        self,
        profile: ValueProfile,
        position: np.ndarray,
        leaf_sums: np.ndarray,
        rule: SplitRule,
    ):
        """``position`` maps each cell to its leaf's index in ``leaf_sums``, and in ``rule`` if that varies by leaf."""
        is_start = (np.diff(profile.leaf, prepend=-1) != 0) | (
            np.diff(profile.column, prepend=-1) != 0
        )
        starts = np.flatnonzero(is_start)
        segment = is_start.cumsum() - 1
        self._profile = profile
        self._is_last = np.roll(is_start, -1)
        self._is_missing = profile.lowest == MISSING
        non_missing = np.flatnonzero(~self._is_missing)
        with_missing = np.flatnonzero(self._is_missing[starts][segment[non_missing]])
        self._cell = cell = np.append(non_missing, non_missing[with_missing])
        self._line = segment[cell]
        self._position = position[cell]
        self._left = segmented_cumsum(profile.sums, starts).take(cell, axis=1)
        self._left[:, with_missing] -= profile.sums[:, starts[self._line[with_missing]]]
        self._whole, self._rule = leaf_sums.take(self._position, axis=1), rule.at(
            self._position
        )
        self._missing_left = 2 * self._left[1] > self._whole[1]
        self._missing_left[with_missing], self._missing_left[len(non_missing) :] = (
            False,
            True,
        )
        self._gain = self._rule.gain(self._left, self._whole)
        if rule.min_gap:
            self._gain *= (
                self._is_last
                | (np.roll(profile.lowest, -1) >= profile.highest + rule.min_gap)
            )[cell]

    def offers(self) -> tuple[SplitCandidates, np.ndarray]:
        """Return the best splits per leaf and column, including the value range sent left, and their columns."""
        best = np.flatnonzero(
            self._reaches(self._gain, group_maxima(self._line, self._gain))
        )
        profile, cell = self._profile, self._cell[best]
        threshold = midpoint(
            profile.highest[cell], profile.lowest.take(cell + 1, mode="wrap")
        )
        low = np.where(self._missing_left[best], MISSING, np.finfo(float).min)
        high = np.where(self._is_last[cell], np.finfo(float).max, threshold)
        return (
            SplitCandidates(
                self._position[best], self._gain[best], low, high, self._left[:, best]
            ),
            profile.column[cell],
        )

    def narrowed(
        self, competing_gain: np.ndarray, per_column: np.ndarray
    ) -> ValueProfile:
        """Return the profile pruned of boundaries and open cells that cannot yield the best split.

        Args:
            competing_gain: For each position, the best gain among the other split types.
            per_column: For each position, whether to keep the best split of every column, even if its gain is low.
        """
        profile = self._profile
        cell = self._cell
        position = self._position
        best_gain = np.maximum(
            group_maxima(position, self._gain), competing_gain[position]
        )
        required_gain = np.where(
            per_column[position], group_maxima(self._line, self._gain), best_gain
        )
        idx = np.flatnonzero(profile.unsettled[cell] > 1)
        sums = profile.sums.take(cell[idx], axis=1)
        bound = self._rule.at(idx).most_gain(
            self._left.take(idx, axis=1) - sums, sums, self._whole.take(idx, axis=1)
        )
        is_open = np.zeros(len(profile.leaf), bool)
        is_open[cell[idx[self._reaches(bound, required_gain[idx])]]] = True

        keep_boundary = (
            is_open | np.roll(is_open, -1) | self._is_last | self._is_missing
        )
        keep_boundary[cell[self._reaches(self._gain, required_gain)]] = True
        ends = np.flatnonzero(keep_boundary)
        starts = np.flatnonzero(np.roll(keep_boundary, 1))
        return profile.take(ends)._replace(
            lowest=profile.lowest[starts],
            unsettled=np.where(is_open[ends], profile.unsettled[ends], 1),
            sums=np.add.reduceat(profile.sums, starts, axis=1),
        )

    def _reaches(self, gain: np.ndarray, best_gain: np.ndarray) -> np.ndarray:
        return (gain > 0) & (gain >= best_gain * (1 - self._rule.ties))


def build_fine_cells(
    cells: ValueProfile,
    part_counts: np.ndarray,
    layout: FeatureLayout,
    block: tuple[np.ndarray, np.ndarray],
    entries: tuple[np.ndarray, np.ndarray, Sequence[np.ndarray]],
) -> FineCells:
    """Aggregate the entries that fall within ``cells`` by cell and subcell.

    Args:
        cells: The cells to refine, with leaf positions in the ``leaf`` field.
        block: The values and codes of the patterns.
        entries: The position, pattern and sums of each entry.
    """
    (values, codes), (position, pattern, sums), matches = block, entries, []
    for column in np.unique(cells.column):
        idx = np.flatnonzero(cells.column == column)
        size = layout.sizes[column]
        idx = idx[np.argsort(cells.leaf[idx], kind="stable")]
        # Few bins contain an open cell, so a lookup table filters out most entries before the binary search.
        open_bins = cells.leaf[idx] * size + layout.bin_of(column, cells.lowest[idx])
        entry = np.flatnonzero(
            np.isin(position * size + codes[column][pattern], open_bins, kind="table")
        )
        value = values[column][pattern[entry]]
        # Complex numbers sort by real part first, so they serve as a composite (leaf, value) key.
        cell = idx[
            (cells.leaf[idx] + 1j * cells.lowest[idx]).searchsorted(
                position[entry] + 1j * value, "right"
            )
            - 1
        ]
        in_cell = (
            (cells.leaf[cell] == position[entry])
            & (cells.lowest[cell] <= value)
            & (value <= cells.highest[cell])
        )
        matches.append((entry[in_cell], cell[in_cell], value[in_cell]))
    entry, cell, value = map(np.concatenate, zip(*matches))
    min_rank = _ordinal(cells.lowest)
    max_rank = _ordinal(cells.highest)
    part = (_ordinal(value) - min_rank[cell]) // (
        (max_rank - min_rank) // part_counts + 1
    )[cell]
    return merge_fine_cells(
        cell << _PART_BITS | part.astype(np.int64),
        [stat[entry] for stat in sums],
        value,
        value,
    )


def merge_fine_cells(
    keys: np.ndarray,
    sums: Sequence[np.ndarray],
    lowest: np.ndarray,
    highest: np.ndarray,
) -> FineCells:
    """Merge cells that share a key."""
    unique_keys, totals = sum_by_key(keys, sums)
    cell = unique_keys.searchsorted(keys)
    bounds = np.full((2, len(unique_keys)), [[np.inf], [-np.inf]])
    np.minimum.at(bounds[0], cell, lowest)
    np.maximum.at(bounds[1], cell, highest)
    return FineCells(unique_keys, totals, *bounds)


def _ordinal(values: np.ndarray) -> np.ndarray:
    """Return each value's rank among all doubles. Adding zero normalises -0.0 to 0.0."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >> 63, ~bits, bits | 2**63)
