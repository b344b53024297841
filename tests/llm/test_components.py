import random

import numpy as np
import pyarrow as pa

from holdfast.llm.components import connected_components, union_trees
from tests.llm.support import make_df, reference_connected_components

EDGES_SCHEMA = {"a": pa.int64(), "b": pa.int64()}


def test_handles_shuffled_chain_hub_self_loops_and_nulls(spark, as_if_large):
    chain = random.Random(1).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (100, 500),
    ]
    result_df = connected_components(
        make_df(spark, EDGES_SCHEMA, [*edges, (None, 3), (None, None), (900, 900)])
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result_df.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_empty_input_returns_no_rows(spark):
    assert connected_components(make_df(spark, EDGES_SCHEMA, [])).collect() == []


def test_incremental_union_uses_smallest_index_as_root():
    edges = np.random.default_rng(2).integers(0, 300, (260, 2))
    roots = np.arange(300)
    for batch in np.array_split(edges, 3):
        union_trees(roots, *batch.T)
    assert dict(enumerate(roots.tolist())) == reference_connected_components(
        range(300), edges.tolist()
    )
