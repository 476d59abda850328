"""Search sorted lists for strings at edit distance one, computing one edit-matrix row per shared prefix."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablelearn.llm.texts import lengths_to_offsets

MAX_ROWS_AT_ONCE = 500_000

# Sentinel for any distance greater than one, and for cells outside the matrix.
_DISTANCE_CAP = 2


class _RangeScans(NamedTuple):
    """Queries paired with ranges ``[first, end)`` whose strings share a prefix as long as the current search depth.

    Attributes:
        band: Edit distances from that prefix to the query's prefixes of length depth - 1, depth and depth + 1.
        shared: Number of leading code points that prefix has in common with the query.
    """

    query: np.ndarray
    first: np.ndarray
    end: np.ndarray
    band: np.ndarray
    shared: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Self:
        return _RangeScans(*(field[..., indices] for field in self))


class SortedLists:
    """Concatenated lists of distinct strings, each sorted by code point, with start offsets given by ``starts``."""

    def __init__(self, strings: pa.Array, starts: np.ndarray) -> None:
        self._bounds = np.append(starts, len(strings))
        self._lengths = pc.utf8_length(strings).to_numpy()
        self._offsets = lengths_to_offsets(self._lengths)
        self._points = np.frombuffer(
            "".join([*strings.to_pylist(), "\0"]).encode("utf-32-le"), np.int32
        )
        # A range splits where adjacent strings share only its prefix, so index split points by common prefix length.
        non_start_indices = np.setdiff1d(
            np.arange(len(strings)), starts, assume_unique=True
        )
        self._forks = np.append(
            np.sort(
                self._shared_with_previous(non_start_indices) * len(strings)
                + non_start_indices
            ),
            2**62,
        )

    def one_edit_from(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each string indexed by ``queries``, find those in its list that are one edit away and at least as long.

        Yields batches of query indices, match indices and common prefix lengths. The scan is vectorised over queries.
        """
        bound_indices = self._bounds.searchsorted(queries, "right")
        band = np.array(
            [
                np.full(len(queries), _DISTANCE_CAP),
                np.zeros(len(queries)),
                _DISTANCE_CAP - (self._lengths[queries] > 0),
            ]
        )
        stack = [
            (
                0,
                _RangeScans(
                    queries,
                    self._bounds[bound_indices - 1],
                    self._bounds[bound_indices],
                    band.astype(np.int8),
                    0 * queries,
                ),
            )
        ]
        while stack:
            depth, scans = stack.pop()
            has_only_query = (scans.first == scans.query) & (
                scans.end == scans.query + 1
            )
            scans = scans.take(
                np.flatnonzero(
                    (scans.band.min(axis=0) < _DISTANCE_CAP) & ~has_only_query
                )
            )
            low, high = self._forks.searchsorted(
                depth * len(self._lengths) + np.array([scans.first + 1, scans.end])
            )
            if len(low) > 1 and (high - low + 1).sum() > MAX_ROWS_AT_ONCE:
                stack += [
                    (depth, scans.take(slice(offset, None, 2))) for offset in (0, 1)
                ]
            elif len(low):
                yield self._ending_here(scans, depth)
                stack.append(
                    (depth + 1, self._advanced(scans, depth, low, high - low + 1))
                )

    def _shared_with_previous(self, indices: np.ndarray) -> np.ndarray:
        prefix_lengths, active = np.zeros(len(indices), np.int64), np.arange(
            len(indices)
        )
        limit = np.minimum(self._lengths[indices], self._lengths[indices - 1])
        while len(active := active[prefix_lengths[active] < limit[active]]):
            current, previous = (
                self._points[
                    self._offsets[indices[active] - lag] + prefix_lengths[active]
                ]
                for lag in (0, 1)
            )
            active = active[current == previous]
            prefix_lengths[active] += 1
        return prefix_lengths

    def _ending_here(
        self, scans: _RangeScans, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matches among strings equal to their range's prefix. Such a string sorts first in its range."""
        query, first, _, band, prefix_lengths = scans.take(
            np.flatnonzero(self._lengths[scans.first] == depth)
        )
        length_diff = depth - self._lengths[query]
        is_match = ((length_diff == 1) & (band[0] == 1)) | (
            (length_diff == 0) & (band[1] == 1)
        )
        return query[is_match], first[is_match], prefix_lengths[is_match]

    def _advanced(
        self,
        scans: _RangeScans,
        depth: int,
        first_split: np.ndarray,
        child_counts: np.ndarray,
    ) -> _RangeScans:
        """Split each range on its next code point, and compute the next row of the band for each child range."""
        parent = np.arange(len(child_counts)).repeat(child_counts)
        child = np.arange(len(parent)) - lengths_to_offsets(child_counts)[parent]
        split_index = first_split[parent] + child
        first = np.where(
            child == 0,
            scans.first[parent],
            self._forks[split_index - 1] % len(self._lengths),
        )
        end = np.where(
            child == child_counts[parent] - 1,
            scans.end[parent],
            self._forks[split_index] % len(self._lengths),
        )
        query = scans.query[parent]
        previous_band = scans.band[:, parent]
        code_point = self._points[self._offsets[first] + depth]
        band = np.full_like(previous_band, _DISTANCE_CAP)
        for cell, position in enumerate(range(depth - 1, depth + 2)):
            is_mismatch = (
                self._points.take(self._offsets[query] + position, mode="clip")
                != code_point
            )
            gap_cost = (
                np.minimum(
                    previous_band[cell + 1] if cell < 2 else _DISTANCE_CAP,
                    band[cell - 1] if cell else _DISTANCE_CAP,
                )
                + 1
            )
            in_bounds = (position < self._lengths[query]) & (
                depth < self._lengths[first]
            )
            band[cell] = np.where(
                in_bounds,
                np.minimum(previous_band[cell] + is_mismatch, gap_cost).clip(
                    max=_DISTANCE_CAP
                ),
                _DISTANCE_CAP,
            )
        return _RangeScans(
            query, first, end, band, scans.shared[parent] + (band[1] == 0)
        )
