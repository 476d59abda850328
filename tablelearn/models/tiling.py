"""Spatial partitioning into tiles with similar point counts, and nearest-neighbour search within a tile.

All distances are squared and summed over the axes in the same order, so floating-point rounding can never make a point
appear closer than the boundary of its tile.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np

_MAX_PAIRS_PER_BATCH = 4_000_000
_EMPTY_INDEXES = np.empty(0, int)


class Tiling:
    """Tiles built by recursive axis-aligned splits, as in a k-d tree, so they adapt to the point density.

    Attributes:
        size: The number of tiles. Tile IDs start at 0.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        """Split until each tile has at most ``leaf_size`` points or contains only identical points."""
        nodes, queue = [], deque([points])
        while queue:
            node_points = queue.popleft()
            split = (
                _find_median_split(node_points)
                if len(node_points) > leaf_size
                else None
            )
            if split is None:
                nodes.append((0, 0.0, -1))
                continue
            nodes.append((*split, len(nodes) + len(queue) + 1))
            is_upper = node_points[:, split[0]] >= split[1]
            queue += [node_points[~is_upper], node_points[is_upper]]
        self._axis, self._cut, self._lower_child = map(np.array, zip(*nodes))
        self._tile = np.cumsum(self._lower_child < 0, dtype=np.int32) - 1
        self.size = int(self._tile[-1]) + 1

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the tile that contains each point."""
        node_ids = np.zeros(len(points), int)
        while len(active_idx := np.flatnonzero(self._lower_child[node_ids] >= 0)):
            node = node_ids[active_idx]
            node_ids[active_idx] = self._lower_child[node] + (
                points[active_idx, self._axis[node]] >= self._cut[node]
            )
        return self._tile[node_ids]

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indexes and tile IDs for every tile within a point's radius."""
        matches = [(_EMPTY_INDEXES, _EMPTY_INDEXES)]
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), int)
        axis_distances = np.zeros(points.shape)
        while len(point_idx):
            is_internal = self._lower_child[node] >= 0
            matches.append((point_idx[~is_internal], node[~is_internal]))
            point_idx = point_idx[is_internal]
            node = node[is_internal]
            axis_distances = axis_distances[is_internal]
            offset = points[point_idx, self._axis[node]] - self._cut[node]
            far_axis_distances = axis_distances.copy()
            far_axis_distances[np.arange(len(point_idx)), self._axis[node]] = (
                offset * offset
            )
            crosses = sum(far_axis_distances.T) <= radius[point_idx]
            near = self._lower_child[node] + (offset >= 0)
            far = self._lower_child[node] + (offset < 0)
            point_idx = np.concatenate([point_idx, point_idx[crosses]])
            node = np.concatenate([near, far[crosses]])
            axis_distances = np.concatenate(
                [axis_distances, far_axis_distances[crosses]]
            )
        point_idx, node = map(np.concatenate, zip(*matches))
        return point_idx, self._tile[node]


def nearest_points(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Find each query's k nearest neighbours within its ``radius``, including ties.

    The last column of both matrices is the fold. Returns the query index, point index and distance of each match,
    plus each query's radius reduced to the distance of its k-th match.
    """
    leaf_size = max(64, 4 * k)
    cells = Tiling(points[:, :-1], leaf_size)
    points_by_cell = dict(_group_indexes(cells.home(points[:, :-1])))
    cell_ids = cells.home(queries[:, :-1])
    top_k = np.repeat(radius[:, None], k, axis=1)
    matches = [(_EMPTY_INDEXES, _EMPTY_INDEXES, np.empty(0))]

    def search_cells(query_idx: np.ndarray, target_cells: np.ndarray) -> None:
        for cell_id, positions in _group_indexes(target_cells):
            cell_queries = query_idx[positions]
            cell_points = points_by_cell.get(cell_id, _EMPTY_INDEXES)
            distances = _pairwise_distances(queries[cell_queries], points[cell_points])
            top_k[cell_queries] = np.partition(
                np.hstack([top_k[cell_queries], distances]), k - 1, axis=1
            )[:, :k]
            row, col = np.nonzero(distances <= top_k[cell_queries, -1:])
            matches.append((cell_queries[row], cell_points[col], distances[row, col]))

    # Search each query's own cell first to tighten its radius, which prunes the other cells.
    for batch in np.array_split(
        np.argsort(cell_ids),
        1 + len(cell_ids) * (cells.size + leaf_size) // _MAX_PAIRS_PER_BATCH,
    ):
        search_cells(batch, cell_ids[batch])
        positions, candidate_cells = cells.within(queries[batch, :-1], top_k[batch, -1])
        is_other_cell = candidate_cells != cell_ids[batch[positions]]
        search_cells(batch[positions[is_other_cell]], candidate_cells[is_other_cell])
    query_idx, point_idx, distance = map(np.concatenate, zip(*matches))
    in_top_k = distance <= top_k[query_idx, -1]
    return query_idx[in_top_k], point_idx[in_top_k], distance[in_top_k], top_k[:, -1]


def _find_median_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the axis with the widest interquartile range and its most balanced threshold, or None if unsplittable."""
    ordered = np.sort(points, axis=0)
    q1_idx = len(points) // 4
    axis = np.lexsort(
        (ordered[-1] - ordered[0], ordered[-1 - q1_idx] - ordered[q1_idx])
    )[-1]
    split_idx = 1 + np.flatnonzero(ordered[1:, axis] > ordered[:-1, axis])
    return (
        (axis, ordered[split_idx[np.abs(split_idx - len(points) / 2).argmin()], axis])
        if len(split_idx)
        else None
    )


def _pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the squared distance from each query to each point, with NaN for pairs in the same fold."""
    *axis_diffs, fold_diff = (
        query_col[:, None] - point_col
        for query_col, point_col in zip(queries.T, points.T)
    )
    return np.where(fold_diff == 0, np.nan, sum(diff * diff for diff in axis_diffs))


def _group_indexes(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indexes at which it occurs."""
    order = np.argsort(keys, kind="stable")
    distinct_keys, starts = np.unique(keys[order], return_index=True)
    return zip(distinct_keys, np.split(order, starts[1:]))
