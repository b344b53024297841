"""A boosted-tree model as arrays, evaluated on a batch of rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa

from holdfast.models.trees import sweep_levels
from holdfast.schema import FEATURES

LEAF = "leaf"

_TRAVERSALS_PER_BATCH = 16_384
_SWEPT_LEVELS, _MIN_SWEPT_ROWS = 5, 4_096


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """The nodes of all trees, numbered through; leaves have the feature -1.

    A value at or below a node's threshold goes left. A row's margin, its log-odds of churn, is
    the sum of the leaves it reaches. `cover` is the training weight that reached a node.
    """

    roots: list[int]
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> TreeEnsemble:
        """Build from one model's rows of the node table."""
        if not nodes.num_rows:
            raise ValueError("A model needs at least one tree")
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        column = {name: nodes[name].to_numpy() for name in nodes.column_names}
        positions = {
            LEAF: -1,
            **{name: position for position, name in enumerate(FEATURES)},
        }
        if unknown := set(column["feature"]) - set(positions):
            raise ValueError(f"The model tests unknown features: {sorted(unknown)}")
        feature = np.array([positions[name] for name in column["feature"]])
        tree_start = column["tree_no"] * (column["node_no"].max() + 1)
        address = tree_start + column["node_no"]

        def index_of(wanted: np.ndarray) -> np.ndarray:
            if not np.isin(wanted, address).all():
                raise ValueError("The model has a tree with a missing node")
            return np.searchsorted(address, wanted)

        return cls(
            roots=index_of(np.unique(tree_start)).tolist(),
            feature=feature,
            threshold=column["threshold"],
            left=index_of(
                np.where(feature < 0, address, tree_start + column["left_no"])
            ),
            right=index_of(
                np.where(feature < 0, address, tree_start + column["right_no"])
            ),
            leaf_value=column["leaf_value"],
            cover=column["cover"],
        )

    def margins_by_round(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Every row's margin after the first tree, after the first two, and so on.

        Rows walk down several trees at once, a level per step, so a tree costs only its depth.
        A large batch passes the first levels by comparing whole columns instead.
        """
        columns = inputs.T.copy() if len(inputs) >= _MIN_SWEPT_ROWS else None
        values = inputs.ravel()
        row_starts = np.arange(len(inputs)) * inputs.shape[1]
        margins = np.zeros(len(inputs))
        trees = 1 + _TRAVERSALS_PER_BATCH // (1 + len(inputs))
        for first in range(0, len(self.roots), trees):
            node = np.array(self.roots[first : first + trees])[:, None]
            if columns is not None:
                test = partial(self._test, columns)
                node = np.array(
                    [
                        sweep_levels(root, _SWEPT_LEVELS, test, len(inputs))
                        for (root,) in node
                    ]
                )
            while (feature := self.feature.take(node)).max(initial=-1) >= 0:
                goes_left = values.take(row_starts + feature) <= self.threshold.take(
                    node
                )
                node = self._right_and_left.take(2 * node + goes_left)
            for reached in self.leaf_value.take(node):
                margins = margins + reached
                yield margins

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        for margins in self.margins_by_round(inputs):
            pass
        return margins

    def _test(
        self, columns: np.ndarray, node: int
    ) -> tuple[int, int, np.ndarray] | None:
        if (feature := self.feature[node]) < 0:
            return None
        return (
            self.right[node],
            self.left[node],
            columns[feature] <= self.threshold[node],
        )

    @cached_property
    def _right_and_left(self) -> np.ndarray:
        """A leaf is its own child on both sides, so a row that has arrived stays."""
        return np.column_stack([self.right, self.left]).ravel()
