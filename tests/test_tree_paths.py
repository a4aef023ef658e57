"""Tests that leaf assignment for packed rows matches row-by-row tree traversal."""

import numpy as np
import pytest

from tillcast.operators import packed_trees
from tillcast.sources.tree_models import Node


def random_tree(rng, bin_counts, max_depth):
    tree = [Node(0, 0, 0.0)]
    for node in tree:
        if node.depth < max_depth and (node.depth < 2 or rng.random() < 0.95):
            node.left, node.feature = len(tree), int(
                rng.choice(np.flatnonzero(np.array(bin_counts) > 1))
            )
            node.last_left_bin = int(rng.integers(bin_counts[node.feature] - 1))
            tree += [Node(node.depth + 1, 0, 0.0), Node(node.depth + 1, 0, 0.0)]
    return tree


def find_leaf(tree, row):
    node_index = 0
    while tree[node_index].left:
        node_index = tree[node_index].left + (
            row[tree[node_index].feature] > tree[node_index].last_left_bin
        )
    return node_index


@pytest.mark.parametrize("depth", [0, 1, 5, 7, 8, 10])
@pytest.mark.parametrize("most_bins", [256, 300])
def test_compiled_tree_finds_leaves_without_lookups_in_top_levels(depth, most_bins):
    bin_counts = [7, most_bins, 2, 1, 12, 31, 4, 128]
    rng = np.random.default_rng(depth)
    layout = packed_trees._BinLayout.of([np.arange(count - 1) for count in bin_counts])
    tree = random_tree(rng, bin_counts, depth)
    bins = [rng.integers(count, size=2000) for count in bin_counts]
    compiled_tree = packed_trees._CompiledTree.of(tree, layout)
    if depth <= 7:
        compiled_tree = compiled_tree._replace(goes_right=None)
    leaf_indices = compiled_tree.at_leaves(np.arange(len(tree)), layout.encode(bins))
    assert leaf_indices.tolist() == [find_leaf(tree, row) for row in zip(*bins)]
