import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from holdfast.queries import preparation
from holdfast.schema import INT, MODEL_INPUTS_SCHEMA
from tests.support import get_expected_rows


def make_point_clouds(num_points):
    rng = np.random.default_rng(3)
    anisotropic = rng.normal(size=(num_points, 6)) * [900, 100, 30, 30, 5, 1]
    with_duplicates = anisotropic.copy()
    with_duplicates[::3] = anisotropic[0]
    with_duplicates[1:20:3] = anisotropic[1]
    with_outliers = anisotropic.copy()
    with_outliers[::97, 4] = 1e12
    return {
        "stretched": anisotropic,
        "round": rng.normal(size=(num_points, 32)),
        "line": rng.normal(size=(num_points, 1)),
        "grid": rng.integers(-3, 4, size=(num_points, 3))
        * rng.choice([-1.0, 1.0], size=(num_points, 1)),
        "copies": with_duplicates,
        "outliers": with_outliers,
    }


POINT_CLOUDS = make_point_clouds(1500)


def brute_force_neighbours(points, query_index, k, without_self):
    distances = np.sqrt(((points - points[query_index]) ** 2).sum(axis=1))
    indices = [i for i in np.argsort(distances, kind="stable")[: k + 1]]
    indices = [i for i in indices if i != query_index or not without_self][:k]
    return indices, distances[indices]


def assert_exact_neighbours(rows, points):
    assert [row["neighbour_rank"] for row in rows] == [1, 2, 3, 4, 5] * len(points)
    for query_index in range(len(points)):
        neighbour_rows = rows[5 * query_index : 5 * query_index + 5]
        indices, distances = brute_force_neighbours(
            points, query_index, 5, without_self=True
        )
        assert [row["neighbour_id"] for row in neighbour_rows] == [
            f"e{i:04d}" for i in indices
        ]
        np.testing.assert_allclose(
            [row["distance"] for row in neighbour_rows], distances
        )


def test_approximate_neighbours_have_high_recall_on_feature_matrix(spark, data):
    exact_pairs = {
        (row["event_id"], row["neighbour_id"])
        for row in get_expected_rows(data, "minority_neighbours")
    }
    approx_rows = preparation.minority_neighbours_approx(spark, data).collect()
    approx_pairs = {(row.event_id, row.neighbour_id) for row in approx_rows}
    assert len(approx_rows) == len(approx_pairs) == len(exact_pairs)
    assert len(approx_pairs & exact_pairs) >= 0.9 * len(exact_pairs)


def test_synthetic_rows_interpolate_between_exact_neighbours(spark, data):
    matrix = get_expected_rows(data, "feature_matrix")
    vectors = {row["event_id"]: np.array(row["features"]) for row in matrix}
    ranks = defaultdict(dict)
    for pair in get_expected_rows(data, "minority_neighbours"):
        ranks[pair["event_id"]][pair["neighbour_id"]] = pair["neighbour_rank"]
    is_integer = [field.dataType == INT for field in MODEL_INPUTS_SCHEMA]

    rows = preparation.minority_oversample(spark, data).collect()
    assert sorted(row.sample_no for row in rows) == list(
        range(1, len(matrix) - 2 * len(ranks) + 1)
    )
    for row in rows:
        parent = vectors[row.parent_id]
        neighbour = vectors[row.neighbour_id]
        interpolated = parent + row.gap * (neighbour - parent)
        assert (
            row.features
            == np.where(is_integer, np.trunc(interpolated), interpolated).tolist()
        )
        assert 0 <= row.gap < 1 and row.churned == 1
    rank_counts = Counter(ranks[row.parent_id][row.neighbour_id] for row in rows)
    assert list(rank_counts.values()) == pytest.approx([len(rows) / 5] * 5, rel=0.2)
    assert np.mean([row.gap for row in rows]) == pytest.approx(0.5, abs=0.03)
    assert len({row.parent_id for row in rows}) > 0.9 * len(ranks)
