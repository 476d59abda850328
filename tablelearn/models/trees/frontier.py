"""Feature sampling, histogram building and split selection for the open leaves of growing trees."""

import math
from collections.abc import Iterable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from tablelearn.models.trees.features import INDICATORS, NOMINAL, FeatureLayout
from tablelearn.models.trees.hulls import (
    prune_to_hull,
    concat_profiles,
    build_pruned_profile,
)
from tablelearn.models.trees.nodes import Nodes, member_keys, scramble, split_leaves
from tablelearn.models.trees.splits import (
    HistogramCells,
    Histogram,
    SplitCandidates,
    SplitRule,
    sum_by_key,
    group_argmax,
    group_maxima,
    indicator_offers,
    order_by_mean,
    subset_offers,
)
from tablelearn.models.trees.thresholds import BoundarySplits, ValueProfile

_SPLIT_GENERATORS = {NOMINAL: subset_offers, INDICATORS: indicator_offers}


class SelectedSplits(NamedTuple):
    """The splits selected for a set of leaves, in the representation used by ``Nodes``."""

    leaf: np.ndarray
    column: np.ndarray
    gain: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left_sums: np.ndarray
    members: np.ndarray


class SplitShortlist(NamedTuple):
    """Remaining candidates: each leaf's best categorical split and the ``profile`` of its ordered columns."""

    rivals: SelectedSplits
    profile: ValueProfile


class Frontier:
    """The open leaves waiting to be split, identified by their position in ``leaves``.

    Each leaf ranks the features with a random affine map modulo a prime and samples the lowest ranks. This gives an
    exact sample size without enumerating the features, of which there may be millions. Ties are broken by sampling
    rank (or feature index if all features are used), then by the smaller left child weight.
    """

    def __init__(
        self, nodes: Nodes, leaves: np.ndarray, layout: FeatureLayout, rule: SplitRule
    ):
        self._nodes = nodes
        self._leaves = leaves
        self._layout = layout
        self._rule = rule.at(nodes.tree[leaves])
        self._tree_rule = rule
        self._sums = nodes.sums[leaves].T
        *self._first_feature, num_features = layout.first_features
        if rule.candidates is None:
            return
        self._prime = _next_prime(num_features)
        seed = nodes.seed[leaves if rule.bagging else nodes.tree[leaves]]
        self._scale = 1 + (scramble(seed, 1) % (self._prime - 1)).astype(np.int64)
        self._shift = (scramble(seed, 2) % self._prime).astype(np.int64)
        self._rank_limit = np.where(
            nodes.widened[leaves], num_features, rule.candidates or num_features
        )
        # Unused indices between the last feature and the prime also occupy ranks, so raise the limit to compensate.
        for unused_rank in np.sort(
            self._rank(slice(None), np.arange(num_features, self._prime)[:, None]),
            axis=0,
        ):
            self._rank_limit += unused_rank < self._rank_limit

    def positions(self, node: np.ndarray) -> np.ndarray:
        """Return each node's position in the frontier, or -1 if it is not an open leaf."""
        position = np.full(len(self._nodes.left), -1)
        position[self._leaves] = np.arange(len(self._leaves))
        return position.take(node)

    def histograms(
        self,
        codes: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        sums: Sequence[np.ndarray],
        columns: Sequence[int] | None = None,
    ) -> list[Histogram]:
        """Aggregate ``sums`` by position and code for each leaf's sampled features in ``columns`` (default: all)."""
        histograms = []
        for column in range(len(codes)) if columns is None else columns:
            col_codes = codes[column]
            size = self._layout.sizes[column]
            idx = self._drawn(column, position, col_codes, row)
            histograms.append(
                _sum_by_code(
                    position[idx],
                    col_codes[row[idx]],
                    size,
                    [stat[idx] for stat in sums],
                )
            )
        return histograms

    def prune(
        self, column: int, histogram: Histogram, unfinished: Sequence[int]
    ) -> Histogram:
        """Prune an indicator histogram to each leaf's best level and the partially aggregated ``unfinished`` levels."""
        cells = self._cells(column, histogram)
        keep = np.isin(cells.code, unfinished, kind="sort")
        gain = self._rule.at(cells.position).gain(cells.sums, cells.whole)
        gain[keep | (cells.code == 0)] = 0
        idx = np.flatnonzero((gain > 0) & self._may_win(cells.position, gain))
        keep[
            idx[
                self._winners(
                    cells.position[idx],
                    gain[idx],
                    self._feature(column, cells.code[idx]),
                )
            ]
        ] = True
        return histogram[0][keep], histogram[1].compress(keep, axis=1)

    def corners(
        self,
        column: int,
        values: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        sums: Sequence,
    ) -> tuple:
        """Build convex hull cells instead of a histogram for a block's sort column. ``values`` must be ascending."""
        idx = self._drawn(column, position, values, row)
        entries = position[idx], row[idx], [stat[idx] for stat in sums]
        return self._between_corners(
            build_pruned_profile(
                column, values, entries, np.max(self._rule.min_child_weight)
            )
        )

    def joined_corners(self, ranges: Sequence[tuple]) -> tuple:
        """Merge the :meth:`corners` results of consecutive block ranges."""
        return (
            self._between_corners(concat_profiles(ranges))
            if len(ranges) > 1
            else ranges[0]
        )

    def shortlist(
        self, histograms: Sequence[Histogram], hull_column: int | None = None
    ) -> SplitShortlist:
        """Shortlist splits from all columns' histograms. The entry for ``hull_column`` comes from :meth:`corners`."""
        profiles = [
            ValueProfile(
                *np.empty((2, 0), int),
                *np.empty((3, 0)),
                np.empty((len(self._sums), 0)),
            )
        ]
        for column, (bins, histogram) in enumerate(zip(self._layout.bins, histograms)):
            if column == hull_column:
                position, *fields = histogram
            else:
                position, code = np.divmod(histogram[0], len(bins))
                fields = (
                    np.full(len(code), column),
                    *bins.T.take(code, axis=1),
                    histogram[1],
                )
            profiles.append(ValueProfile(self._leaves[position], *fields))
        return self.narrowed(
            SplitShortlist(
                self._best_categories(histograms),
                ValueProfile(*concat_fields(profiles)),
            )
        )

    def narrowed(self, shortlist: SplitShortlist) -> SplitShortlist:
        """Mark cells that cannot contain the best threshold as resolved."""
        categorical, profile = shortlist
        if (profile.unsettled == 1).all():
            return shortlist
        gain = np.bincount(
            self.positions(categorical.leaf), categorical.gain, len(self._leaves)
        )
        return SplitShortlist(
            categorical,
            self._borders(profile).narrowed(gain, self._nodes.widened[self._leaves]),
        )

    def split(self, resolved: SplitShortlist) -> np.ndarray:
        """Apply each leaf's best split, if it has one, and return the next set of open leaves."""
        (position, *split), column = self._borders(resolved.profile).offers()
        thresholds = SelectedSplits(
            self._leaves[position], column, *split, members=np.empty(0, np.int64)
        )
        leaf, column, gain, low, high, left_sums, members = concat_fields(
            [resolved.rivals, thresholds]
        )
        best = self._winners(
            self.positions(leaf), gain, self._feature(column, low), -left_sums[1]
        )
        members = members[
            np.isin(members >> 32, leaf[best][np.isnan(high[best])], kind="table")
        ]
        split_fields = {
            "column": column[best],
            "gain": gain[best],
            "low": low[best],
            "high": high[best],
        }
        return self._still_open(
            split_leaves(
                self._nodes, leaf[best], left_sums.T[best], members, **split_fields
            )
        )

    def _between_corners(self, cells: ValueProfile) -> tuple:
        return tuple(
            prune_to_hull(
                cells, self._rule.at(cells.leaf).min_child_weight, self._layout
            )
        )

    def _borders(self, profile: ValueProfile) -> BoundarySplits:
        return BoundarySplits(
            profile, self.positions(profile.leaf), self._sums, self._rule
        )

    def _best_categories(self, histograms: Sequence[Histogram]) -> SelectedSplits:
        kinds = self._layout.kinds
        categorical_cols = np.arange(len(self._layout.bins), len(histograms))
        cells = {i: self._cells(i, histograms[i]) for i in categorical_cols}
        by_column = [
            _SPLIT_GENERATORS[kinds[i]](hist, self._rule.at(hist.position))
            for i, hist in cells.items()
        ]
        column = categorical_cols.repeat(
            np.array([len(splits.gain) for splits in by_column], int)
        )
        candidates = SplitCandidates(
            *concat_fields(
                [SplitCandidates(*np.empty((4, 0), int), self._sums[:, :0]), *by_column]
            )
        )

        best = self._winners(
            candidates.position, candidates.gain, self._feature(column, candidates.low)
        )
        position, gain, low, high, left_sums = (
            field[..., best] for field in candidates
        )
        leaf = self._leaves[position]
        column = column[best]
        members = [np.empty(0, np.int64)]
        bounds = np.array([low, high], float)
        for i in np.flatnonzero(np.equal(kinds, NOMINAL)):
            mask = column == i
            members.append(
                member_keys(leaf[mask], cells[i].code, low[mask], high[mask])
            )
            bounds[:, mask] = [[0], [np.nan]]
        return SelectedSplits(
            leaf, column, gain, *bounds, left_sums, np.concatenate(members)
        )

    def _still_open(self, children: np.ndarray) -> np.ndarray:
        nodes = self._nodes
        retry_leaves = self._leaves[
            self._rule.bagging
            & (nodes.left[self._leaves] < 0)
            & ~nodes.widened[self._leaves]
        ]
        nodes.widened[retry_leaves] = True
        leaves = np.concatenate([retry_leaves, children])
        (target, weight), rule = nodes.sums[leaves, :2].T, self._tree_rule.at(
            nodes.tree[leaves]
        )
        is_pure = rule.bagging & ((target == 0) | (target == weight))
        return leaves[
            (nodes.depth[leaves] < rule.max_depth)
            & (weight >= 2 * rule.min_child_weight)
            & ~is_pure
        ]

    def _cells(self, column: int, histogram: Histogram) -> HistogramCells:
        keys, sums = histogram
        position = keys // (size := self._layout.sizes[column])
        cells = HistogramCells(
            position, keys - position * size, sums, self._sums.take(position, axis=1)
        )
        return order_by_mean(cells) if self._layout.kinds[column] == NOMINAL else cells

    def _drawn(
        self, column: int, position: np.ndarray, values: np.ndarray, row: np.ndarray
    ) -> np.ndarray | slice:
        """Return an index selecting the entries whose feature in this column was sampled by their leaf."""
        if self._rule.candidates is None:
            return slice(None)
        offset = self._first_feature[column]
        size = self._layout.sizes[column]
        if self._layout.kinds[column] != INDICATORS:
            return np.flatnonzero(
                (self._rank(slice(None), offset) < self._rank_limit)[position]
            )
        if len(self._leaves) * size > len(position):
            return np.flatnonzero(
                self._rank(position, values[row] + np.int64(offset - 1))
                < self._rank_limit[position]
            )
        is_sampled = (
            self._rank(slice(None), np.arange(size)[:, None] + (offset - 1))
            < self._rank_limit
        )
        return np.flatnonzero(is_sampled.T.take(position * size + values[row]))

    def _feature(self, column: int | np.ndarray, code: np.ndarray) -> np.ndarray:
        level = np.where(
            np.take(self._layout.kinds, column) == INDICATORS, code, 1
        ).astype(np.int64)
        return np.take(self._first_feature, column) + level - 1

    def _rank(
        self, position: np.ndarray | slice, feature: np.ndarray | int
    ) -> np.ndarray:
        rank = self._scale[position] * feature + self._shift[position]
        # In NumPy, floor division by a scalar is several times faster than modulo.
        rank -= rank // self._prime * self._prime
        return rank

    def _may_win(self, position: np.ndarray, gain: np.ndarray) -> np.ndarray:
        is_tied = gain >= group_maxima(position, gain) * (1 - self._rule.ties)
        return is_tied | self._nodes.widened[self._leaves][position]

    def _winners(
        self,
        position: np.ndarray,
        gain: np.ndarray,
        feature: np.ndarray,
        *tiebreakers: np.ndarray,
    ) -> np.ndarray:
        """Return the index of each leaf's best split. A ``widened`` leaf uses the first splittable feature by rank."""
        idx = np.flatnonzero(self._may_win(position, gain))
        rank = (
            feature[idx]
            if self._rule.candidates is None
            else self._rank(position[idx], feature[idx])
        )
        return idx[
            group_argmax(
                position[idx], -rank, *(criterion[idx] for criterion in tiebreakers)
            )
        ]


def concat_fields(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate tuples of arrays field by field along the last axis."""
    return [np.concatenate(field, axis=-1) for field in zip(*parts)]


def _sum_by_code(
    position: np.ndarray, code: np.ndarray, size: int, sums: Sequence[np.ndarray]
) -> Histogram:
    """Sum by position and code. A sorted block spans few codes of a high-cardinality column, so it needs no sort."""
    min_code, span = (
        (int(code.min()), int(np.ptp(code)) + 1) if len(code) else (0, size)
    )
    if 2 * span > size:
        return sum_by_key(position * size + code, sums)
    keys, totals = sum_by_key(position * span + (code - min_code), sums)
    return keys + keys // span * (size - span) + min_code, totals


def _next_prime(minimum: int) -> int:
    return next(
        n
        for n in count(max(minimum, 2))
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    )
