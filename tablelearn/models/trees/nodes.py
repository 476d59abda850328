"""Flat array representation of trees, and routing of encoded rows to their leaves."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from tablelearn.models.arrays import narrowed
from tablelearn.models.persistence import saveable

_FIELDS = (
    "tree",
    "depth",
    "seed",
    "sums",
    "left",
    "column",
    "low",
    "high",
    "gain",
    "widened",
)
_PREDICTING_FIELDS = ("depth", "left", "column", "low", "high", "members", "value")
_INHERITED_FIELDS = ("tree", "depth", "seed")
_SPLIT_FIELDS = ("column", "low", "high", "gain")
_SHALLOW_DEPTH = 5
# Routing one row through one node costs about as much as this many comparisons in a vectorized column scan.
_TESTS_PER_STEP = 10
# Up to this many cells per routed row, a lookup table of left-branch levels is faster than binary search.
_TABLE_CELLS_PER_ROW = 32
# Rows are routed through deep trees in batches that fit in the CPU cache.
_CACHED_ROWS = 32_768


@saveable("set of nodes")
@dataclass(eq=False, repr=False)
class Nodes:
    """The nodes of any number of trees, roots first. Every array except ``members`` has one entry per node.

    Attributes:
        seed: A hash of the node's path, used as both its identifier and its random seed.
        sums: The target sum and weight of the rows that reach the node, plus a third statistic during training.
        left: The index of the left child, or -1 for a leaf. The right child is at the next index.
        column: The split column. Values from ``low`` to ``high`` go left.
        widened: Whether the split search may extend beyond the sampled features, because none gave a valid split.
        members: The left-branch levels of nodes whose ``high`` is NaN, as ``node << 32 | level`` in ascending order.
        value: The leaf prediction, set once training is complete.
    """

    tree: np.ndarray
    depth: np.ndarray
    seed: np.ndarray
    sums: np.ndarray
    left: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gain: np.ndarray
    widened: np.ndarray
    members: np.ndarray
    value: np.ndarray | None = None


def portable(nodes: Nodes) -> Nodes:
    """Return the arrays as a plain namespace. Sending the class definition to a task costs more than small trees do."""
    return SimpleNamespace(**vars(nodes))


def for_predicting(nodes: Nodes) -> Nodes:
    """Like :func:`portable`, but include only the arrays needed for prediction."""
    return SimpleNamespace(
        **{name: getattr(nodes, name) for name in _PREDICTING_FIELDS}
    )


def scramble(values: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Hash integers with a salt into uniform 64-bit values, using the SplitMix64 mixing function."""
    salt = np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)
    mixed = np.asarray(values).astype(np.uint64) + salt * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def uniform(values: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Hash integers with a salt into uniform floats between 0 and 1."""
    return scramble(values, salt) * 2.0**-64


def create_roots(count: int, seed: int, sums: int, first: int = 0) -> Nodes:
    """Create roots for ``count`` trees starting at tree index ``first``, each with ``sums`` zeroed statistics."""
    tree = np.arange(count, dtype=np.int32)
    fields = _leaf_fields(
        tree,
        np.zeros_like(tree),
        scramble(scramble(seed, 0), first + tree),
        np.zeros((count, sums)),
    )
    return Nodes(members=np.empty(0, np.int64), **fields)


def take_leaves(nodes: Nodes, indices: np.ndarray) -> Nodes:
    """Return the selected leaves as the roots of a new set of nodes."""
    return Nodes(
        members=np.empty(0, np.int64),
        **{name: getattr(nodes, name)[indices] for name in _FIELDS},
    )


def take_trees(nodes: Nodes, trees: range) -> Nodes:
    """Extract a range of fitted trees, renumbered from 0."""
    mask = (nodes.tree >= trees.start) & (nodes.tree < trees.stop)
    index = mask.cumsum() - 1
    members = nodes.members[mask[nodes.members >> 32]]
    fields = {name: getattr(nodes, name)[mask] for name in (*_FIELDS, "value")}
    fields |= {
        "tree": fields["tree"] - trees.start,
        "left": np.where(fields["left"] < 0, -1, np.int32(index[fields["left"]])),
    }
    return Nodes(members=index[members >> 32] << 32 | members % 2**32, **fields)


def split_leaves(
    nodes: Nodes,
    leaf: np.ndarray,
    left_sums: np.ndarray,
    members: np.ndarray,
    **split: np.ndarray,
) -> np.ndarray:
    """Apply ``split`` to each ``leaf`` in place, dividing its sums between two new children. Return their indices."""
    parent = np.repeat(leaf, 2)
    children = len(nodes.left) + np.arange(2 * len(leaf))
    for name, values in (split | {"left": children[::2]}).items():
        getattr(nodes, name)[leaf] = values
    nodes.members = np.sort(
        np.concatenate([nodes.members, np.sort(members)]), kind="stable"
    )

    sums = nodes.sums[parent]
    sums[::2], sums[1::2] = left_sums, sums[1::2] - left_sums
    seed = _child_seeds(nodes.seed[leaf])
    for name, values in _leaf_fields(
        nodes.tree[parent], nodes.depth[parent] + 1, seed, sums
    ).items():
        setattr(nodes, name, np.concatenate([getattr(nodes, name), values]))
    return children


def to_compact_arrays(nodes: Nodes) -> dict[str, np.ndarray]:
    """Encode nodes in the smallest lossless dtypes, omitting ``value`` and anything derivable from parent nodes."""
    is_inner = nodes.left >= 0
    n_roots = len(is_inner) - 2 * is_inner.sum()
    arrays = {name: getattr(nodes, name)[is_inner] for name in _SPLIT_FIELDS} | {
        "sums": np.ascontiguousarray(nodes.sums.T),
        "left_steps": np.diff(nodes.left[is_inner], prepend=0),
        "member_counts": np.bincount(nodes.members >> 32, minlength=len(is_inner))[
            is_inner
        ],
        "member_levels": nodes.members % 2**32,
    }
    return (
        {name: narrowed(values) for name, values in arrays.items()}
        | {name: getattr(nodes, name)[:n_roots] for name in _INHERITED_FIELDS}
        | {"is_inner": is_inner, "widened": nodes.widened}
    )


def from_compact_arrays(arrays: Mapping[str, np.ndarray]) -> Nodes:
    """Rebuild nodes from the output of :func:`to_compact_arrays`. The ``value`` field is not restored."""
    inner = np.flatnonzero(arrays["is_inner"])
    n_nodes = len(arrays["is_inner"])
    n_roots = len(arrays["tree"])
    inherited = (
        np.pad(arrays[name], (0, n_nodes - n_roots)) for name in _INHERITED_FIELDS
    )
    fields = _leaf_fields(*inherited, arrays["sums"].T.astype(float)) | {
        "widened": arrays["widened"]
    }
    nodes = Nodes(
        members=inner.repeat(arrays["member_counts"]) << 32 | arrays["member_levels"],
        **fields,
    )
    nodes.left[inner] = arrays["left_steps"].cumsum()
    for name in _SPLIT_FIELDS:
        getattr(nodes, name)[inner] = arrays[name]
    parents = inner[inner < n_roots]
    while len(parents):
        children = (nodes.left[parents, None] + [0, 1]).ravel()
        nodes.tree[children], nodes.depth[children] = (
            nodes.tree[parents].repeat(2),
            nodes.depth[parents].repeat(2) + 1,
        )
        nodes.seed[children] = _child_seeds(nodes.seed[parents])
        parents = children[nodes.left[children] >= 0]
    return nodes


def heap_indices(nodes: Nodes) -> np.ndarray:
    """Return each node's heap index: 0 for a root, 2n + 1 and 2n + 2 for children of n. Overflows beyond depth 62."""
    indices = np.zeros(len(nodes.left), np.int64)
    for depth in range(nodes.depth.max()):
        parents = np.flatnonzero((nodes.depth == depth) & (nodes.left >= 0))
        indices[nodes.left[parents, None] + [0, 1]] = 2 * indices[parents, None] + [
            1,
            2,
        ]
    return indices


def member_keys(
    node: np.ndarray, codes: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Build the ``members`` keys that route ``codes[first : last + 1]`` left at each node."""
    lengths = last - first + 1
    indices = np.repeat(first - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )
    return np.repeat(node, lengths) << 32 | codes[indices]


def route_to_leaves(
    nodes: Nodes, values: np.ndarray, row: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Return the leaf that each ``row`` reaches from its starting ``node``. ``values`` has shape (columns, rows)."""
    leaf = node.astype(np.int64)
    flat_values = values.ravel()
    pending = np.flatnonzero(nodes.left[leaf] >= 0)
    is_member = (
        _build_membership_test(nodes, _TABLE_CELLS_PER_ROW * len(pending))
        if len(nodes.members)
        else None
    )
    for active in np.split(pending, range(_CACHED_ROWS, len(pending), _CACHED_ROWS)):
        node_idx, row_idx = leaf[active], row[active]
        while len(active):
            value = flat_values[nodes.column[node_idx] * values.shape[1] + row_idx]
            high = nodes.high[node_idx]
            goes_right = (value > high) | (value < nodes.low[node_idx])
            if is_member:
                categorical = np.flatnonzero(np.isnan(high))
                goes_right[categorical] = ~is_member(
                    node_idx[categorical], value[categorical].astype(np.int64)
                )
            leaf[active] = node_idx = nodes.left[node_idx].astype(np.int64) + goes_right
            inner = np.flatnonzero(nodes.left[node_idx] >= 0)
            if len(inner) < len(active):
                active = active[inner]
                node_idx = node_idx[inner]
                row_idx = row_idx[inner]
    return leaf


def route_from_nodes(
    nodes: Nodes,
    values: np.ndarray,
    row: np.ndarray,
    tree: np.ndarray,
    reached: np.ndarray | None,
) -> np.ndarray:
    """Route rows to leaves from the nodes ``reached`` per tree and row, or from the roots by the cheapest method."""
    if reached is not None:
        return route_to_leaves(
            nodes, values, row, reached.ravel().take(tree * values.shape[1] + row)
        )
    if (
        len(nodes.members)
        or len(nodes.left) * values.shape[1]
        > _TESTS_PER_STEP * len(row) * nodes.depth.max()
    ):
        return route_to_leaves(nodes, values, row, tree)
    return (
        route_all_trees(nodes, values, tree.max() + 1)
        .ravel()
        .take(tree * values.shape[1] + row)
    )


def route_all_trees(
    nodes: Nodes, values: np.ndarray, trees: int, reached: np.ndarray | None = None
) -> np.ndarray:
    """Return every row's leaf index in each of the first ``trees`` trees, as a matrix of shape (trees, rows).

    If given, routing resumes from ``reached``, the same matrix computed at an earlier stage of tree growth.
    """
    dtype = np.min_scalar_type(-len(nodes.left)).type
    if reached is not None or len(nodes.members) or nodes.depth.max() > _SHALLOW_DEPTH:
        root, row = np.indices((trees, values.shape[1])).reshape(2, -1)
        return dtype(
            route_to_leaves(
                nodes, values, row, root if reached is None else reached.ravel()
            )
        ).reshape(trees, -1)

    # For shallow trees, evaluating every split on whole columns is much cheaper than per-row traversal.
    def route_subtree(node: int) -> np.ndarray:
        left = nodes.left[node]
        feature = values[nodes.column[node]]
        if left < 0:
            return dtype(node)
        right_leaf = route_subtree(left + 1)
        return right_leaf + (
            (feature >= nodes.low[node]) & (feature <= nodes.high[node])
        ) * (route_subtree(left) - right_leaf)

    return np.array(
        [np.broadcast_to(route_subtree(root), values.shape[1]) for root in range(trees)]
    )


def _build_membership_test(
    nodes: Nodes, max_cells: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate for whether levels go left: a lookup table if it fits in ``max_cells``, else binary search."""

    def binary_search(node: np.ndarray, level: np.ndarray) -> np.ndarray:
        keys = node << 32 | level
        return nodes.members.take(nodes.members.searchsorted(keys), mode="clip") == keys

    if len(nodes.members) + len(nodes.left) > max_cells:
        return binary_search
    # The last cell of each node is a catch-all for higher levels.
    levels = nodes.members & (2**32 - 1)
    width = levels.max() + 2
    offsets = (np.isnan(nodes.high).cumsum() - 1) * width
    if offsets[-1] + width > max_cells:
        return binary_search
    table = np.zeros(offsets[-1] + width, bool)
    table[offsets[nodes.members >> 32] + levels] = True
    return lambda node, level: table[offsets[node] + np.minimum(level, width - 1)]


def _child_seeds(parent_seeds: np.ndarray) -> np.ndarray:
    return (
        scramble(parent_seeds, 0)[:, None] << np.uint64(1) | np.uint64([0, 1])
    ).ravel()


def _leaf_fields(
    tree: np.ndarray, depth: np.ndarray, seed: np.ndarray, sums: np.ndarray
) -> dict[str, np.ndarray]:
    defaults = {
        "left": np.int32(-1),
        "column": np.int32(0),
        "low": 0.0,
        "high": 0.0,
        "gain": 0.0,
        "widened": False,
    }
    fields = {name: np.full(len(tree), value) for name, value in defaults.items()}
    return fields | {"tree": tree, "depth": depth, "seed": seed, "sums": sums}
