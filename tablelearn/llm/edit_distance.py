"""Approximate sequence matching using Myers's bit-parallel algorithm (J. ACM 46(3), 1999)."""

from collections.abc import Hashable, Iterator, Sequence
from itertools import count, groupby
from typing import NamedTuple


class Match(NamedTuple):
    """A matched span of the text (end exclusive) and its Levenshtein distance from the pattern."""

    start: int
    end: int
    distance: int


def approximate_matches(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_distance: int
) -> Iterator[Match]:
    """Yield the matches of ``pattern`` within ``max_distance``, which must be less than the pattern length.

    Among matches ending at consecutive positions, only the closest is kept. Ties go to the first, then the shortest.
    """
    scored_ends = zip(_iter_edit_distances(pattern, text), count(1))
    for is_match, group in groupby(
        scored_ends, lambda scored_end: scored_end[0] <= max_distance
    ):
        if is_match:
            distance, end = min(group)
            reversed_window = text[max(0, end - len(pattern) - distance) : end][::-1]
            _, length = min(
                zip(
                    _iter_edit_distances(pattern[::-1], reversed_window, anchored=True),
                    count(1),
                )
            )
            yield Match(end - length, end, distance)


def _iter_edit_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool = False
) -> Iterator[int]:
    """Yield the minimum edit distance of any span ending at each position. If ``anchored``, spans must start at 0.

    Each distance matrix column is stored as two bit vectors of vertical deltas: ``v_pos`` (+1) and ``v_neg`` (-1).
    """
    symbol_masks: dict[Hashable, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        h_pos = h_pos << 1 | anchored
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
        yield distance
