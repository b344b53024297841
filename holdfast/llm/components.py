"""Connected components by iterative graph contraction, materializing each step to shared storage.

Partial aggregation reduces the edges of high-degree nodes before each shuffle. Every join is
between materialized tables, which lets adaptive query execution split skewed partitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from holdfast.operators.frames import union_all
from holdfast.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for each non-root node; `component` is the smallest reachable node.

    `edges_df` has two columns of the same orderable type. Edge direction, duplicate edges,
    self-loops and nulls are ignored. Each iteration attaches every node to its smallest neighbour
    and contracts the resulting trees to their roots. Any two iterations at least halve the number
    of nodes that still have an edge.
    """
    edges_df = materialize(_orient_edges(edges_df))
    forest_dfs = []
    while not edges_df.isEmpty():
        forest_df = _compress_paths(
            edges_df.groupBy("node").agg(F.min("lower").alias("component"))
        )
        forest_dfs.append(forest_df)
        for endpoint_col in ("node", "lower"):
            edges_df = with_component(edges_df, endpoint_col, forest_df, endpoint_col)
        edges_df = materialize(_orient_edges(edges_df).distinct())
    if len(forest_dfs) > 1:
        return _compress_paths(union_all(forest_dfs))
    return forest_dfs[0] if forest_dfs else edges_df.toDF("node", "component")


def with_component(
    df: DataFrame, node_col: str, components_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the component id of `node_col` as `output_col`. Unmatched nodes map to themselves."""
    lookup_df = components_df.toDF("_node", "_component")
    return (
        df.join(lookup_df, col(node_col) == col("_node"), "left")
        .withColumn(output_col, coalesce("_component", node_col))
        .drop(*lookup_df.columns)
    )


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = edges_df.columns
    oriented_df = edges_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("lower")
    )
    return oriented_df.where(col("node") != col("lower"))


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, doubling the distance each iteration."""
    forest_df = materialize(forest_df)
    while True:
        non_roots_df = forest_df.select(col("node").alias("component"))
        if forest_df.join(non_roots_df, "component", "left_semi").count() == 0:
            return forest_df
        forest_df = materialize(
            with_component(forest_df, "component", forest_df, "component")
        )


def union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place within a task, so one edge per row preserves connectivity."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
