import numpy as np
import pytest

from tablelearn.models.trees import nodes as routing
from tablelearn.models.trees.nodes import route_to_leaves, create_roots, split_leaves


def random_trees(rng, trees, depth):
    """Build full trees with random numeric splits on column 0 or categorical splits on column 1 (levels 0-19)."""
    nodes, leaves = create_roots(trees, seed=1, sums=2), np.arange(trees)
    for _ in range(depth):
        column = rng.integers(2, size=len(leaves))
        members = [
            leaf << 32 | level
            for leaf in leaves[column == 1]
            for level in rng.choice(20, 8, replace=False)
        ]
        split = {
            "column": column,
            "low": 0.0,
            "high": np.where(column, np.nan, rng.random(len(leaves))),
        }
        leaves = split_leaves(
            nodes,
            leaves,
            np.zeros((len(leaves), 2)),
            np.array(members, np.int64),
            **split,
        )
    return nodes


@pytest.mark.parametrize("cells_per_row", [0, 1, 1_000])
def test_lookup_table_and_search_routing_match_per_row_traversal(
    monkeypatch, cells_per_row
):
    monkeypatch.setattr(routing, "_TABLE_CELLS_PER_ROW", cells_per_row)
    monkeypatch.setattr(routing, "_CACHED_ROWS", 100)
    rng = np.random.default_rng(0)
    nodes = random_trees(rng, trees=3, depth=5)
    values = np.array([rng.random(250), rng.integers(0, 30, 250)])

    def find_leaf(node, row):
        while nodes.left[node] >= 0:
            value, level = values[:, row]
            goes_left = (
                node << 32 | int(level) in nodes.members
                if nodes.column[node]
                else value <= nodes.high[node]
            )
            node = int(nodes.left[node]) + (not goes_left)
        return node

    tree_ids, row_ids = np.indices((3, 250)).reshape(2, -1)
    assert route_to_leaves(nodes, values, row_ids, tree_ids).tolist() == list(
        map(find_leaf, tree_ids, row_ids)
    )
