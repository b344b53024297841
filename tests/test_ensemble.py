"""Tests for boosted tree inference on large batches."""

import numpy as np

from holdfast.models.ensemble import TreeEnsemble


class LookupCountingArray(np.ndarray):
    lookups = 0

    def take(self, indices):
        self.lookups += indices.size
        return np.asarray(self).take(indices)


def make_full_tree_ensemble(depths):
    rng = np.random.default_rng(5)
    tree_sizes = [2 ** (depth + 1) - 1 for depth in depths]
    roots = np.cumsum([0, *tree_sizes[:-1]])
    root_ids = np.repeat(roots, tree_sizes)
    node_ids = np.arange(sum(tree_sizes))
    is_split = node_ids - root_ids < np.repeat(tree_sizes, tree_sizes) // 2
    return TreeEnsemble(
        roots=roots.tolist(),
        feature=np.where(is_split, rng.integers(0, 32, len(node_ids)), -1),
        threshold=rng.integers(-2, 3, len(node_ids))
        .astype(float)
        .view(LookupCountingArray),
        left=np.where(is_split, 2 * node_ids - root_ids + 1, node_ids),
        right=np.where(is_split, 2 * node_ids - root_ids + 2, node_ids),
        leaf_value=rng.normal(size=len(node_ids)),
        cover=np.ones(len(node_ids)),
    )


def make_random_inputs(num_rows):
    values = [-np.inf, -2, -1, -0.0, 0.5, 1, 2, np.inf, np.nan]
    return np.random.default_rng(6).choice(values, (num_rows, 32))


def test_large_batch_margins_match_small_batch_margins():
    model = make_full_tree_ensemble([3, 0, 1, 5, 6, 9])
    rows = make_random_inputs(5000)
    small_batch_margins = np.concatenate(
        [model.margins(batch) for batch in np.split(rows, 50)]
    )
    assert np.array_equal(model.margins(rows), small_batch_margins)


def test_large_batch_avoids_per_row_threshold_lookups_for_shallow_trees():
    model = make_full_tree_ensemble([3, 5])
    model.margins(make_random_inputs(5000))
    assert model.threshold.lookups == 0
