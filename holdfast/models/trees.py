"""A decision tree over binned features, grown level by level from histograms.

Each histogram bin is a complex number, so a single addition updates both the total row weight
(the real part) and the sum of targets (the imaginary part).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# The top levels have so few nodes that a full scan per node is faster than per-row node lookups.
_SWEEP_LEVELS = 6
_NODES_PER_BATCH = 128


class Tree(NamedTuple):
    """An array-backed tree. Bins above a node's `cut` go to `left + 1`; `left` is 0 for a leaf.

    `value` holds the node's histogram total during training, and its output afterwards.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, depth: np.ndarray, value: np.ndarray) -> Tree:
        split_fields = (
            np.zeros(len(depth), dtype) for dtype in (np.int16, np.uint8, np.int32)
        )
        return cls(*split_fields, depth, value)

    @classmethod
    def root(cls) -> Tree:
        return cls.of_leaves(np.zeros(1, np.uint8), np.zeros(1, complex))

    @property
    def means(self) -> np.ndarray:
        return self.value.imag / np.maximum(self.value.real, 1)

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        def evaluate_split(node: int) -> tuple[int, int, np.ndarray] | None:
            if left := self.left[node]:
                return left, left + 1, bins[self.feature[node]] > self.cut[node]
            return None

        num_rows = np.int64(bins.shape[1])
        row_nodes = sweep_levels(0, _SWEEP_LEVELS, evaluate_split, num_rows)
        if self.depth.max() <= _SWEEP_LEVELS:
            return row_nodes
        active_rows = np.flatnonzero(self.left.take(row_nodes) > 0)
        while len(active_rows):
            nodes = row_nodes.take(active_rows)
            goes_right = bins.take(
                self.feature.take(nodes) * num_rows + active_rows
            ) > self.cut.take(nodes)
            row_nodes[active_rows] = nodes = self.left.take(nodes) + goes_right
            active_rows = active_rows.compress(self.left.take(nodes) > 0)
        return row_nodes

    def places(self, nodes: np.ndarray) -> np.ndarray:
        """Return each tree node's index in `nodes`, or -1 if it is absent."""
        positions = np.full(len(self.left), -1)
        positions[nodes] = np.arange(len(nodes))
        return positions

    def grown(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        histograms: np.ndarray,
        min_weight: int = 1,
        min_gain: float = 0.0,
    ) -> Tree:
        """Split each of `nodes` to maximize variance reduction over its candidate `features`.

        For binary targets, this is equivalent to minimizing Gini impurity.
        """
        starts = range(0, len(nodes), _NODES_PER_BATCH)
        best_splits = [
            _find_best_splits(histograms[i : i + _NODES_PER_BATCH], min_weight)
            for i in starts
        ]
        gain, feature_idx, cut, left_total, total = map(
            np.concatenate, zip(*best_splits)
        )
        accepted = np.flatnonzero((gain > 0) & (gain >= min_gain))
        parents = nodes[accepted]
        child_totals = np.column_stack([left_total, total - left_total])[
            accepted
        ].ravel()
        children = Tree.of_leaves(np.repeat(self.depth[parents] + 1, 2), child_totals)
        tree = Tree(*map(np.concatenate, zip(self, children)))
        tree.feature[parents], tree.cut[parents] = (
            features[accepted, feature_idx[accepted]],
            cut[accepted],
        )
        tree.left[parents], tree.value[nodes] = (
            len(self.left) + 2 * np.arange(len(parents)),
            total,
        )
        return tree


def sweep_levels(
    root: int, levels: int, evaluate_split: Callable[[int], tuple | None], num_rows: int
) -> np.ndarray:
    """Return the node each row reaches after descending up to `levels` (at most 8) from `root`.

    `evaluate_split` returns a node's two children and a mask of the rows that go right, or None for
    a leaf. End nodes get uint8 indices in left-to-right order, so they can be selected arithmetically.
    """
    end_nodes = []
    indices = _compute_end_indices(root, levels, evaluate_split, end_nodes)
    return (
        np.array(end_nodes, int).take(indices, mode="wrap")
        if end_nodes[1:]
        else np.full(num_rows, root)
    )


def _compute_end_indices(
    node: int, levels: int, evaluate_split: Callable, end_nodes: list[int]
) -> np.ndarray | int:
    if not (levels and (split := evaluate_split(node))):
        end_nodes.append(node)
        return len(end_nodes) - 1
    left, right = (
        _compute_end_indices(child, levels - 1, evaluate_split, end_nodes)
        for child in split[:2]
    )
    goes_right = split[2].view(np.uint8)
    if not isinstance(left, int):
        return np.maximum(
            left, np.multiply(goes_right, right, out=goes_right), out=left
        )
    if not isinstance(right, int):
        goes_right *= right - left
    return np.add(goes_right, left, out=goes_right)


def sample_features(
    rng: np.random.Generator, num_nodes: int, num_features: int, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` feature indices per node without replacement, in ascending order."""
    return np.sort(
        rng.random((num_nodes, num_features)).argsort(axis=1)[:, :sample_size], axis=1
    )


def _find_best_splits(
    histograms: np.ndarray, min_weight: int
) -> tuple[np.ndarray, ...]:
    """Return each node's best split as (gain, feature index, cut, left total, node total)."""
    cumulative = histograms.cumsum(axis=2).reshape(len(histograms), -1)
    total = cumulative[:, -1:]
    left_weight = cumulative.real
    right_weight = total.real - cumulative.real
    mean_diff = cumulative.imag / np.maximum(left_weight, 1) - (
        total.imag - cumulative.imag
    ) / np.maximum(right_weight, 1)
    gains = (
        mean_diff**2
        * (left_weight * right_weight)
        * (np.minimum(left_weight, right_weight) >= min_weight)
    )
    best_idx = np.arange(len(gains)), gains.argmax(axis=1)
    gain = gains[best_idx] / np.maximum(total.real[:, 0], 1) ** 2
    return (
        gain,
        *np.divmod(best_idx[1], histograms.shape[2]),
        cumulative[best_idx],
        total[:, 0].copy(),
    )
