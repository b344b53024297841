"""Exact path-dependent Shapley values of a tree ensemble, for a batch of rows inside a task.

This uses the TreeSHAP formulation (Lundberg, Erion and Lee, 2018), which decomposes into one
cooperative game per leaf. For each feature on a leaf's path, let `passes` be 1 if the row satisfies
all of the path's splits on that feature, and `share` the fraction of training weight that does.
The contribution of feature i is then

    leaf value * (passes[i] - share[i]) * integral from 0 to 1 over t of the product, for all
    other features j on the path, of (t * passes[j] + (1 - t) * share[j]).

The integrand is a polynomial, which Gauss-Legendre quadrature integrates exactly. It depends on
a row only through `passes`, so large batches use a lookup table with one entry per bit pattern.
Paths are cached per model, and leaves with the same path length are processed together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np

from holdfast.models.ensemble import TreeEnsemble
from holdfast.schema import FEATURES

_NODES_PER_BATCH = 32_768
_CELLS_PER_BATCH = 4_096
_MIN_ROWS_FOR_TABLES = 256


class LeafPaths(NamedTuple):
    """Leaf paths with the same number of features: one column per leaf, one row per path feature.

    A value passes if it lies in the interval (`above`, `up_to`]; a NaN bound means that side is
    unbounded. `share` is the fraction of training weight that passes.
    """

    feature: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    share: np.ndarray
    value: np.ndarray

    def in_parts(self, chunk_size: int) -> Iterator[LeafPaths]:
        for start in range(0, len(self.value), chunk_size):
            yield LeafPaths(*(field[..., start : start + chunk_size] for field in self))

    def passes(self, columns: np.ndarray) -> np.ndarray:
        """Return a mask of the values within bounds, indexed by path position, leaf and row."""
        values = columns[self.feature]
        return ~((values <= self.above[..., None]) | (values > self.up_to[..., None]))

    def credits(self, passes: np.ndarray, resolution: float) -> np.ndarray:
        """Return each path feature's contribution, rounded to a multiple of `resolution`."""
        share = self.share[..., None]
        delta = passes - share
        integral = np.zeros_like(delta)
        for t, weight in _quadrature(len(share)):
            factors = share + t * delta
            integral += np.divide(weight * math.prod(factors), factors, out=factors)
        return (
            np.rint(delta * integral * (self.value[:, None] / resolution)) * resolution
        )


_paths_by_model: WeakKeyDictionary[TreeEnsemble, list[LeafPaths]] = WeakKeyDictionary()


def base_value(model: TreeEnsemble) -> float:
    """Return the expected margin when no feature values are known."""
    return math.fsum(
        paths.value @ paths.share.prod(axis=0) for paths in _get_leaf_paths(model)
    )


def shapley_values(model: TreeEnsemble, inputs: np.ndarray) -> np.ndarray:
    """Return per-feature contributions that, with the base value, sum to each row's margin.

    Contributions are rounded to the ULP of the largest possible sum. This makes summation exact in
    any order, so a row's values do not depend on the batch size.
    """
    columns = np.ascontiguousarray(np.where(np.isnan(inputs), np.inf, inputs).T)
    shap_values = np.zeros_like(columns)
    num_rows = len(inputs)
    resolution = math.ulp(
        2 * np.maximum.reduceat(np.abs(model.leaf_value), model.roots).sum()
    )
    for paths in _get_leaf_paths(model):
        length = len(paths.feature)
        if length and num_rows >= max(2**length, _MIN_ROWS_FOR_TABLES):
            for chunk in paths.in_parts(max(1, _CELLS_PER_BATCH >> length)):
                _add_from_tables(shap_values, chunk, columns, resolution)
        elif length and num_rows:
            for chunk in paths.in_parts(max(1, _CELLS_PER_BATCH // num_rows)):
                contributions = chunk.credits(chunk.passes(columns), resolution)
                feature_mask = (
                    np.arange(len(shap_values))[:, None] == chunk.feature.ravel()
                )
                shap_values += feature_mask.astype(float) @ contributions.reshape(
                    -1, num_rows
                )
    return shap_values.T


def _add_from_tables(
    shap_values: np.ndarray, paths: LeafPaths, columns: np.ndarray, resolution: float
) -> None:
    length = len(paths.feature)
    all_patterns = (np.arange(2**length) >> np.arange(length)[::-1, None, None]) & 1
    tables = paths.credits(all_patterns, resolution)
    for leaf, conditions in enumerate(zip(*(field.T.tolist() for field in paths[:3]))):
        pattern = np.zeros(columns.shape[1], np.min_scalar_type(2**length - 1))
        for feature, lower, upper in zip(*conditions):
            pattern += pattern
            pattern += _is_within_bounds(columns[feature], lower, upper).view(np.uint8)
        indices = pattern.astype(np.intp)
        for feature, table in zip(conditions[0], tables[:, leaf]):
            shap_values[feature] += table.take(indices, mode="wrap")


def _is_within_bounds(values: np.ndarray, lower: float, upper: float) -> np.ndarray:
    if math.isnan(lower):
        return values <= upper
    return values > lower if math.isnan(upper) else (values > lower) & (values <= upper)


@cache
def _quadrature(length: int) -> list[tuple[float, float]]:
    points, weights = np.polynomial.legendre.leggauss((length + 1) // 2)
    return list(zip((points + 1) / 2, weights / 2))


def _get_leaf_paths(model: TreeEnsemble) -> list[LeafPaths]:
    if model not in _paths_by_model:
        root_batches = np.array_split(
            model.roots, math.ceil(len(model.feature) / _NODES_PER_BATCH)
        )
        _paths_by_model[model] = [
            paths
            for roots in root_batches
            if len(roots)
            for paths in _trace_leaf_paths(model, roots)
        ]
    return _paths_by_model[model]


def _trace_leaf_paths(model: TreeEnsemble, nodes: np.ndarray) -> Iterator[LeafPaths]:
    """Traverse breadth-first from the given roots, tracking each feature's bounds and share."""
    state = np.tile([np.nan, np.nan, 1], (len(nodes), len(FEATURES), 1))
    leaves = []
    leaf_states = []
    while len(nodes):
        is_split = model.feature[nodes] >= 0
        leaves.append(nodes[~is_split])
        leaf_states.append(state[~is_split])
        nodes = nodes[is_split]
        left_state = state[is_split]
        right_state = state[is_split]
        left = model.left[nodes]
        right = model.right[nodes]
        threshold = model.threshold[nodes]
        split_idx = np.arange(len(nodes)), model.feature[nodes]
        lower, upper, share = left_state[split_idx].T
        share = share / (model.cover[left] + model.cover[right])
        left_state[split_idx] = np.c_[
            lower, np.fmin(upper, threshold), share * model.cover[left]
        ]
        right_state[split_idx] = np.c_[
            np.fmax(lower, threshold), upper, share * model.cover[right]
        ]
        nodes = np.concatenate([left, right])
        state = np.concatenate([left_state, right_state])

    leaf_values = model.leaf_value[np.concatenate(leaves)]
    state = np.concatenate(leaf_states)
    on_path = ~(np.isnan(state[..., 0]) & np.isnan(state[..., 1]))
    lengths = on_path.sum(axis=1)
    for length in np.unique(lengths):
        leaf_idx = np.flatnonzero(lengths == length)
        feature = np.nonzero(on_path[leaf_idx])[1].reshape(len(leaf_idx), length)
        bounds_and_share = np.ascontiguousarray(state[leaf_idx[:, None], feature].T)
        yield LeafPaths(
            np.ascontiguousarray(feature.T, np.uint8),
            *bounds_and_share,
            leaf_values[leaf_idx],
        )
