"""Tests for gradient boosting on blocks of binned features, using MLlib as the reference."""

import numpy as np
import pytest

from holdfast.functions.signals import clamp_vector
from tests.support import make_matrix_df


def make_noisy_matrix_df(spark, num_rows):
    rng = np.random.default_rng(1)
    vectors = np.column_stack(
        [rng.normal(size=(num_rows, 2)), rng.integers(0, 5, num_rows)]
    )
    labels = (
        vectors[:, 0] * vectors[:, 2] + vectors[:, 1] + rng.normal(size=num_rows) > 0
    )
    return make_matrix_df(spark, vectors, labels.astype(int))


def assert_same_trees(*node_dfs):
    columns = "tree_no", "cover", "feature", "threshold", "leaf_value"
    left_rows, right_rows = (sorted(df.select(*columns).collect()) for df in node_dfs)
    assert [row[:4] for row in left_rows] == [row[:4] for row in right_rows]
    assert [row[4] for row in left_rows] == pytest.approx(
        [row[4] for row in right_rows], abs=1e-8
    )


def test_clamp_vector_rewrites_only_vectors_with_invalid_values(spark):
    vectors = [
        [1.0, -2.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [-1e200, 1.0],
        [None, 1.0],
        [],
        None,
    ]
    expected = [
        [1.0, -2.0],
        [0.0, 1.0],
        [1e100, 1.0],
        [-1e100, 1.0],
        [1e100, 1.0],
        [],
        None,
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "features array<double>"
    )
    assert [row[0] for row in df.select(clamp_vector("features")).collect()] == expected
    assert df.select(clamp_vector("features")).columns[0].startswith("(IF(")
