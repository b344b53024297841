"""Tests for operations on blocks of binned features."""

import gc

import numpy as np
import pytest
from holdfast.models.trees import Tree, sample_features


@pytest.mark.parametrize("depth", [0, 1, 3, 6, 7, 10])
def test_leaf_assignment_matches_row_by_row_traversal(depth):
    rng, tree, nodes = np.random.default_rng(depth), Tree.root(), np.zeros(1, int)
    for _ in range(depth):
        histograms = 1 + 1j * rng.normal(size=(len(nodes), 1, 32))
        first_child = len(tree.left)
        tree = tree.grown(nodes, sample_features(rng, len(nodes), 8, 1), histograms, 8)
        children = rng.permutation(np.arange(first_child, len(tree.left)))
        nodes = children[len(children) // 4 :]
    bins = rng.integers(0, 32, (8, 500), dtype=np.uint8)

    def find_leaf(row):
        node = 0
        while tree.left[node]:
            node = tree.left[node] + int(row[tree.feature[node]] > tree.cut[node])
        return node

    assert tree.leaves_of(bins).tolist() == [find_leaf(row) for row in bins.T]
