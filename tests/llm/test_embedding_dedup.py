import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from holdfast.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    compute_principal_axes,
)
from holdfast.llm.queries import near_duplicate_embeddings
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_df,
    reference_connected_components,
    table,
    to_sorted_tuples,
)

VECTORS_SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}


def brute_force_dedup(rows, threshold):
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (cosines >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(1).tolist())
    return [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in degrees
    ]


def test_corpus_matches_brute_force(spark, data):
    rows = [tuple(row.values()) for row in table(data, "embeddings")]
    assert to_sorted_tuples(near_duplicate_embeddings(spark, data)) == to_sorted_tuples(
        brute_force_dedup(rows, 0.93)
    )


@pytest.mark.parametrize("threshold", [0.93, -0.2])
def test_clusters_and_duplicates_with_skewed_labels_match_brute_force(
    spark, as_if_large, threshold
):
    rng = np.random.default_rng(0)
    spectrum = 0.85 ** np.arange(18)
    centroids = rng.normal(size=(12, 18)) * spectrum
    vectors = centroids[rng.integers(0, 12, 900)] + rng.normal(size=(900, 18)) * 0.16
    vectors[700:] = vectors[3]
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist(), [0, 0, 1] * 300))
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, rows), threshold, slice_rows=60
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_dedup(rows, threshold)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [3.0, 4.0], 0), (21, [1e300, 0.0], 0), (22, [0.0, -1e-300], 0)]
    rows += [(23, [3.0, 4.0], None), (24, [3.0, 4.0], None), (25, [3.0, 4.0, 0.0], 0)]
    rows += [(26, [2.0], 1), (26, [2.0], 1), (27, [5.0], 1), (None, [2.0], 1)]
    extra_columns = dict.fromkeys(
        set(CONFLICTING_COLUMN_NAMES) - {"label"}, lit("extra")
    )
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, rows).withColumns(extra_columns), threshold=0.6
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, 24, 25, None]
    ]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        *[(26, 2, 26, True)] * 2,
        (27, 2, 26, False),
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_principal_axes_are_sorted_by_descending_variance(spark):
    vectors = np.random.default_rng(1).normal(size=(500, 3)) * [0.1, 5, 1]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [(0, vector, 0) for vector in vectors.tolist()]
    )
    axes = compute_principal_axes(
        vectors_df.withColumn("length", lit(3)).repartition(3)
    )
    assert np.abs(axes).argmax(0).tolist() == [1, 2, 0]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])).collect() == []
    )
