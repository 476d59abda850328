"""Level-wise tree training: one pass over the training rows grows many trees by one level.

If the best threshold may lie inside a bin, refinement passes locate it; see ``thresholds``. The leading sort column
usually needs no refinement; see ``hulls``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from types import SimpleNamespace
from typing import Any, NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import column
from tablelearn.models.arrays import narrowed
from tablelearn.models.blocks import BLOCK_ROWS, Blocks
from tablelearn.models.trees.features import (
    INDICATORS,
    INPUTS_COLUMN,
    ORDERED,
    FeatureSpace,
    FeatureLayout,
    to_feature_matrix,
)
from tablelearn.models.trees.frontier import (
    SelectedSplits,
    Frontier,
    SplitShortlist,
    concat_fields,
)
from tablelearn.models.trees.nodes import (
    Nodes,
    route_all_trees,
    route_from_nodes,
    portable,
)
from tablelearn.models.trees.splits import (
    SQUARES_TOLERANCE,
    Histogram,
    SplitRule,
    sum_by_key,
)
from tablelearn.models.trees.thresholds import (
    FineCells,
    ValueProfile,
    merge_fine_cells,
    build_fine_cells,
)

# Maximum histogram cells per result. If the leaves do not fit, they are batched and their splits are selected in tasks.
MAX_HISTOGRAM_CELLS = 1_000_000
# Up to this many cells, returning an indicator block unpruned is cheaper than an extra pass to compute the root sums.
MAX_UNPRUNED_CELLS = 200_000
# A batch usually returns few cells, but returns all of them if no bin can be pruned. This caps memory use in that case.
MAX_BATCHES_PER_PASS = 8
# After this many levels, blocks cache each row's current node so that later passes resume routing from there.
LEVELS_PER_STORE = 4
# Below this many (tree, pattern) pairs per task, Spark's caching overhead outweighs the work saved.
MIN_CACHED_ENTRIES = 100_000
# Columns are bundled as long as a block has at least this many patterns per combination of their codes.
PATTERNS_PER_COMBINATION = 16


class Entries(NamedTuple):
    """A block's contribution to a pass: ``sums`` per ``tree`` and ``pattern``, plus auxiliary metrics in ``figures``.

    Patterns are in ascending order within each tree.
    """

    tree: np.ndarray
    pattern: np.ndarray
    sums: Sequence[np.ndarray]
    figures: np.ndarray | int = 0


class Objective(Protocol):
    """Defines the row data that a tree model stores and the statistics that it splits on."""

    def pack(
        self,
        rows: pa.Table,
        values: np.ndarray,
        codes: np.ndarray,
        fold: np.ndarray,
        pattern: np.ndarray,
    ) -> Any:
        """Pack the rows into a named tuple with the patterns' ``values`` and ``codes``, and ``reached`` set to None.

        Unless the trees are bagged, the tuple must also have a ``bundle`` field.
        """

    def entries(self, block: Any, trees: np.ndarray, context: Any) -> Entries:
        """Return a block's entries for at least the given trees, using the context of the current pass."""


class _HistogramRequest(NamedTuple):
    """A request for the histograms of a set of leaves. Tasks can only ``prune`` if the leaf sums are already known.

    Attributes:
        is_derived: Whether each leaf's histograms are derived by subtracting its sibling's from its parent's.
        cut: The open cells and their subcell counts, for threshold refinement.
    """

    nodes: Nodes
    leaves: np.ndarray
    context: Any
    histograms: bool = True
    prune: bool = True
    is_derived: np.ndarray | None = None
    cut: tuple | None = None

    def portable(self) -> Self:
        return SimpleNamespace(**self._asdict() | {"nodes": portable(self.nodes)})


class _HistogramResult(NamedTuple):
    """Sums over a range of blocks. ``edges`` are the widest column's boundary levels, which other blocks may share."""

    totals: np.ndarray
    histograms: list[Histogram]
    edges: Sequence[int]
    figures: np.ndarray | int


def row_seed(key: str, seed: int) -> Column:
    """Return the per-row seed from which all random sampling of that row is derived."""
    return F.xxhash64(F.lit("tree sample"), F.lit(seed).cast("bigint"), column(key))


class TreeTrainer:
    """Grows trees on training rows stored in sorted blocks. Use it as a context manager.

    Sorting co-locates duplicate rows, and each block encodes a distinct row, or *pattern*, only once. The leading
    sort key is the widest indicator block, so a range of blocks contains every row of its levels, except for the
    first and last level. Tasks can therefore evaluate those levels locally and return only the best, which keeps
    the result size of a pass independent of the number of levels. Without indicators, the leading sort key is the
    highest-cardinality ordered column, for which tasks return only the thresholds that could be optimal.

    When siblings share features, as in boosting, tasks aggregate the other columns only for the lower-weight sibling.

    Attributes:
        caches: Whether tasks are large enough that caching results shared across passes is cheaper than recomputing.
    """

    def __init__(
        self,
        rows: DataFrame,
        space: FeatureSpace,
        rule: SplitRule,
        objective: Objective,
        min_task_rows: int,
        entries_per_row: float,
        block_rows: int = BLOCK_ROWS,
    ):
        """Pack rows into blocks. Requires the feature columns, ``_seed`` (:func:`row_seed`), ``_fold`` and ``_target``."""
        layout = space.layout
        column_indices = range(len(layout.kinds))
        widest = _widest_column(layout, rule)
        self.rule = rule
        self._pass = _HistogramPass(layout, rule, objective, widest)
        self._parents, self._unstored_levels = None, 0
        hull_column = self._pass.hulled
        self._widest_size = 0 if widest == hull_column else layout.sizes[widest]
        self._leaves_per_batch = MAX_HISTOGRAM_CELLS // (
            sum(layout.sizes) - self._widest_size + 3
        )
        if not self._leaves_per_batch:
            raise ValueError(
                "Only one block of indicators may have this many levels. Pool the others' rare levels."
            )
        columns_by_size = sorted(
            self._pass.narrow_columns, key=layout.sizes.__getitem__
        )

        def pack_block(table: pa.Table) -> Any:
            values = np.vstack(
                [to_feature_matrix(table[INPUTS_COLUMN]), np.asarray(table["_fold"])]
            )
            patterns, row_to_pattern = _deduplicate_rows(values, hull_column)
            codes = narrowed(layout.codes(patterns[:-1]))
            block = objective.pack(
                table, patterns[:-1], codes, patterns[-1], row_to_pattern
            )
            return (
                block
                if rule.bagging
                else block._replace(bundle=_bundle_columns(codes, columns_by_size))
            )

        sort_keys = [
            F.col(INPUTS_COLUMN)[idx]
            for idx in sorted(column_indices, key=lambda idx: idx != widest)
        ]
        encoded_df = space.encode(rows).select(
            INPUTS_COLUMN, F.col("_fold").cast("int"), "_seed", "_target"
        )
        self.blocks = Blocks(
            encoded_df,
            pack_block,
            [*sort_keys, "_fold", "_seed"],
            min_task_rows,
            block_rows,
            by_range=True,
        )
        self.caches = (
            self.blocks.size * entries_per_row >= self.blocks.tasks * MIN_CACHED_ENTRIES
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.release()

    def split_roots(
        self, nodes: Nodes, context: Any = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the sums of new roots and split them. Return the open leaves and the pass's auxiliary metrics."""
        roots = np.arange(len(nodes.left))
        single_pass = (
            len(roots) * self._widest_size <= MAX_UNPRUNED_CELLS
            and len(roots) <= self._leaves_per_batch
        )
        request = _HistogramRequest(
            nodes, roots, context, histograms=single_pass, prune=False
        )
        result = self._count(request)
        nodes.sums[:], self._parents, self._unstored_levels = (
            result.totals.T,
            None,
            int(single_pass),
        )
        if not single_pass:
            return self.split(nodes, roots, context), result.figures
        refined = self._settled([self._shortlist(result.histograms, request)], request)
        return self._pass.frontier(request).split(refined), result.figures

    def split(
        self, nodes: Nodes, leaves: np.ndarray, context: Any = None
    ) -> np.ndarray:
        """Split leaves whose sums are known and return the resulting open leaves."""
        if self.caches and self._unstored_levels >= LEVELS_PER_STORE:
            self.blocks.advance(_route_block, portable(nodes))
            self._unstored_levels = 0
        self._unstored_levels += 1
        request = _HistogramRequest(nodes, leaves, context)
        batches = _batch_leaves(nodes.tree[leaves], self._leaves_per_batch)
        if len(batches) == 1:
            refined = [
                self._settled(
                    [self._shortlist(self._histograms(request), request)], request
                )
            ]
        else:
            self._parents, refined = None, []
            for start in range(0, len(batches), MAX_BATCHES_PER_PASS):
                pass_batches = batches[start : start + MAX_BATCHES_PER_PASS]
                requests = [
                    request._replace(leaves=leaves[batch]).portable()
                    for batch in pass_batches
                ]
                parts = self.blocks.aggregate_each(
                    self._pass.count, requests, self._pass.merge, self._pass.shortlist
                )
                refined.append(self._settled(parts, request))
        return self._pass.frontier(request).split(_concat_shortlists(refined))

    def _count(self, request: _HistogramRequest) -> _HistogramResult:
        return _HistogramResult(
            *self.blocks.aggregate(
                self._pass.count, request.portable(), self._pass.merge
            )
        )

    def _histograms(self, request: _HistogramRequest) -> list[Histogram]:
        """Build histograms in one pass, deriving those of each higher-weight sibling by histogram subtraction."""
        if self._parents is None:
            return self._count(request).histograms
        (parents, parent_histograms), nodes, frontier = (
            self._parents,
            request.nodes,
            self._pass.frontier(request),
        )
        parent = np.flatnonzero(nodes.left[parents] >= 0)
        left = nodes.left[parents[parent]]
        left_is_larger = nodes.sums[left, 1] > nodes.sums[left + 1, 1]
        smaller, larger = frontier.positions(left + left_is_larger), frontier.positions(
            left + ~left_is_larger
        )
        parent, smaller, larger = (
            position[(smaller >= 0) & (larger >= 0)]
            for position in (parent, smaller, larger)
        )
        larger_child = np.full(len(parents), -1)
        larger_sibling = np.full(len(request.leaves), -1)
        larger_child[parent], larger_sibling[smaller] = larger, larger

        request = request._replace(
            is_derived=np.isin(np.arange(len(larger_sibling)), larger)
        )
        histograms = self._count(request).histograms
        for column in self._pass.narrow_columns:
            computed = histograms[column]
            size = self._pass.layout.sizes[column]
            parent_hist = _remap_histogram(
                parent_histograms[column],
                larger_child,
                size,
                [1, 1, 1 + SQUARES_TOLERANCE],
            )
            keys, sums = _merged(
                [
                    computed,
                    parent_hist,
                    _remap_histogram(computed, larger_sibling, size, [-1, -1, -1]),
                ]
            )
            histograms[column] = keys[sums[1] > 0], sums.compress(sums[1] > 0, axis=1)
        return histograms

    def _shortlist(
        self, histograms: list[Histogram], request: _HistogramRequest
    ) -> SplitShortlist:
        self._parents = None if self.rule.bagging else (request.leaves, histograms)
        return self._pass.frontier(request).shortlist(histograms, self._pass.hulled)

    def _settled(
        self, parts: Sequence[tuple], request: _HistogramRequest
    ) -> SplitShortlist:
        """Refine the open cells of the given shortlists, one pass at a time, until none remain."""
        competing, profile = _concat_shortlists(parts)
        while (profile.unsettled > 1).any():
            idx, part_counts = profile.next_to_cut(MAX_HISTOGRAM_CELLS)
            leaves, position = np.unique(profile.leaf[idx], return_inverse=True)
            subrequest = request._replace(
                leaves=leaves,
                cut=(tuple(profile.take(idx)._replace(leaf=position)), part_counts),
            )
            fine = FineCells(
                *self.blocks.aggregate(
                    self._pass.count_finely, subrequest.portable(), _merge_fine_results
                )
            )
            _, profile = self._pass.frontier(request).narrowed(
                SplitShortlist(competing, profile.with_parts(idx, fine))
            )
        return SplitShortlist(competing, profile)


@dataclass(frozen=True)
class _HistogramPass:
    """The steps of a histogram pass that can run on executors."""

    layout: FeatureLayout
    rule: SplitRule
    objective: Objective
    widest: int | None

    @property
    def hulled(self) -> int | None:
        """The index of the widest column if it is ordered, otherwise None."""
        return (
            self.widest
            if self.widest is not None and self.layout.kinds[self.widest] == ORDERED
            else None
        )

    @property
    def narrow_columns(self) -> list[int]:
        return [
            column for column in range(len(self.layout.kinds)) if column != self.widest
        ]

    def frontier(self, request: _HistogramRequest) -> Frontier:
        return Frontier(request.nodes, request.leaves, self.layout, self.rule)

    def count(self, block: Any, request: _HistogramRequest) -> _HistogramResult:
        position, pattern, sums, metrics = self._open_entries(block, request)
        totals = (
            []
            if request.prune
            else [np.bincount(position, stat, len(request.leaves)) for stat in sums]
        )
        frontier = self.frontier(request)
        levels = block.codes[self.widest or 0]
        histograms = []
        edges = int(levels.min()), int(levels.max())
        if request.histograms:
            idx = (
                slice(None)
                if request.is_derived is None
                else np.flatnonzero(~request.is_derived[position])
            )
            histograms = self._count_narrow(
                block,
                frontier,
                pattern[idx],
                position[idx],
                [stat[idx] for stat in sums],
            )
            if (hull_col := self.hulled) is not None:
                histograms.insert(
                    hull_col,
                    frontier.corners(
                        hull_col, block.values[hull_col], pattern, position, sums
                    ),
                )
            elif self.widest is not None:
                (widest,) = frontier.histograms(
                    block.codes, pattern, position, sums, [self.widest]
                )
                histograms.insert(
                    self.widest,
                    (
                        frontier.prune(self.widest, widest, edges)
                        if request.prune
                        else widest
                    ),
                )
        return _HistogramResult(np.array(totals), histograms, edges, metrics)

    def merge(
        self, parts: Sequence[_HistogramResult], request: _HistogramRequest
    ) -> _HistogramResult:
        (totals, partial_histograms, edges, metrics), frontier = zip(
            *parts
        ), self.frontier(request)
        histograms = [
            (
                frontier.joined_corners(partials)
                if column == self.hulled
                else _merged(partials)
            )
            for column, partials in enumerate(zip(*partial_histograms))
        ]
        edges = edges[0][0], edges[-1][-1]
        if request.prune and self.widest != self.hulled:
            histograms[self.widest] = frontier.prune(
                self.widest, histograms[self.widest], edges
            )
        return _HistogramResult(sum(totals), histograms, edges, sum(metrics))

    def shortlist(self, result: tuple, request: _HistogramRequest) -> list[tuple]:
        return list(
            map(
                tuple,
                self.frontier(request).shortlist(
                    _HistogramResult(*result).histograms, self.hulled
                ),
            )
        )

    def count_finely(self, block: Any, request: _HistogramRequest) -> FineCells:
        (cells, part_counts), (*entries, _) = request.cut, self._open_entries(
            block, request
        )
        return build_fine_cells(
            ValueProfile(*cells),
            part_counts,
            self.layout,
            (block.values, block.codes),
            entries,
        )

    def _count_narrow(
        self,
        block: Any,
        frontier: Frontier,
        pattern: np.ndarray,
        position: np.ndarray,
        sums: Sequence[np.ndarray],
    ) -> list[Histogram]:
        """Build the histograms of the narrow columns. The block's bundled columns share a single aggregation."""
        by_column = {}
        if not self.rule.bagging and block.bundle:
            bundled, combination, examples = block.bundle
            keys, totals = sum_by_key(
                position * len(examples) + combination[pattern], sums
            )
            leaf, combo_idx = np.divmod(keys, len(examples))
            by_column.update(
                zip(
                    bundled,
                    frontier.histograms(
                        block.codes, examples[combo_idx], leaf, totals, bundled
                    ),
                )
            )
        unbundled = [
            column for column in self.narrow_columns if column not in by_column
        ]
        by_column.update(
            zip(
                unbundled,
                frontier.histograms(block.codes, pattern, position, sums, unbundled),
            )
        )
        if not self.rule.bagging and len(sums) > 2:
            # Sums of squares only bound the gain of thresholds inside a bin. Zero the rest so they compress well.
            for column, (keys, totals) in by_column.items():
                is_ordered = self.layout.kinds[column] == ORDERED
                totals[2] *= (
                    is_ordered
                    and self.layout.bins[column][keys % self.layout.sizes[column], 2]
                    > 1
                )
        return [by_column[column] for column in self.narrow_columns]

    def _open_entries(self, block: Any, request: _HistogramRequest) -> tuple:
        """Return the block's entries in the requested leaves, with the tree index replaced by the leaf position."""
        trees = np.unique(request.nodes.tree[request.leaves])
        tree, pattern, sums, metrics = self.objective.entries(
            block, trees, request.context
        )
        leaf = route_from_nodes(
            request.nodes, block.values, pattern, tree, block.reached
        )
        position = self.frontier(request).positions(leaf)
        selected = (
            np.flatnonzero(position >= 0) if (position < 0).any() else slice(None)
        )
        return (
            position[selected],
            pattern[selected],
            [stat[selected] for stat in sums],
            metrics,
        )


def _widest_column(layout: FeatureLayout, rule: SplitRule) -> int | None:
    """Return the largest indicator block, else the highest-cardinality ordered column with multi-value bins, if any.

    Ordered columns are skipped if the rule needs near-ties or a minimum gap, since a convex hull supports neither.
    """
    widths = {
        column: size
        for column, size in enumerate(layout.sizes)
        if layout.kinds[column] == INDICATORS
    }
    if not (widths or rule.ties or rule.min_gap):
        widths = {
            column: bins[:, 2].sum()
            for column, bins in enumerate(layout.bins)
            if bins[:, 2].max() > 1
        }
    return max(widths, key=widths.get, default=None)


def _bundle_columns(
    codes: np.ndarray, columns: Sequence[int]
) -> tuple[list[int], np.ndarray, np.ndarray] | None:
    """Return columns with few code combinations, each pattern's combination and an example pattern per combination."""
    bundled = []
    combination = np.zeros(codes.shape[1], np.int64)
    examples = None
    for column in columns:
        _, first_idx, inverse = np.unique(
            combination << 32 | codes[column], return_index=True, return_inverse=True
        )
        if len(first_idx) * PATTERNS_PER_COMBINATION <= len(inverse):
            bundled = [*bundled, column]
            combination = inverse
            examples = first_idx
    return (bundled, narrowed(combination), examples) if len(bundled) > 1 else None


def _route_block(block: Any, nodes: Nodes) -> Any:
    return block._replace(
        reached=route_all_trees(
            nodes, block.values, nodes.tree.max() + 1, block.reached
        )
    )


def _concat_shortlists(shortlists: Sequence[tuple]) -> SplitShortlist:
    competing, profiles = zip(*shortlists)
    return SplitShortlist(
        SelectedSplits(*concat_fields(competing)),
        ValueProfile(*concat_fields(profiles)),
    )


def _remap_histogram(
    histogram: Histogram, position_map: np.ndarray, size: int, factors: Sequence[float]
) -> Histogram:
    """Re-key cells using ``position_map``, dropping those mapped to -1, and scale each statistic by its factor."""
    position, code = np.divmod(histogram[0], size)
    mapped_idx = np.flatnonzero(position_map[position] >= 0)
    sums = histogram[1].take(mapped_idx, axis=1)
    return (
        position_map[position[mapped_idx]] * size + code[mapped_idx],
        sums * np.array(factors)[: len(sums), None],
    )


def _batch_leaves(trees: np.ndarray, size: int) -> list[np.ndarray]:
    """Batch leaf positions, given each leaf's tree, so that every batch spans few trees."""
    return np.array_split(
        np.argsort(trees, kind="stable"), math.ceil(len(trees) / size)
    )


def _merge_fine_results(
    parts: Sequence[FineCells], _request: _HistogramRequest
) -> FineCells:
    return merge_fine_cells(*map(np.hstack, zip(*parts)))


def _merged(partials: Sequence[Histogram]) -> Histogram:
    if len(partials) == 1:
        return partials[0]
    keys, sums = map(np.hstack, zip(*partials))
    # Each partial histogram is already sorted by key, which a stable sort takes advantage of.
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(
        sums.take(order, axis=1), starts, axis=1
    )


def _deduplicate_rows(
    values: np.ndarray, ascending: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a ``(columns, rows)`` matrix and the index of each input row among them."""
    order = np.lexsort(values if ascending is None else [*values, values[ascending]])
    is_new = np.append(
        True, (values[:, order[1:]] != values[:, order[:-1]]).any(axis=0)
    )
    row_to_pattern = np.empty(len(order), np.int32)
    row_to_pattern[order] = is_new.cumsum() - 1
    return values.take(order[is_new], axis=1), row_to_pattern
