from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from holdfast.llm.hamming import HammingIndex, filter_unresolved_members
from holdfast.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from holdfast.llm.queries import near_duplicate_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    generate_text,
    reference_connected_components,
    table,
    to_sorted_tuples,
    split_words,
)


def shingle_set(text):
    words = split_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(texts):
    shingle_sets = dict(enumerate(map(shingle_set, texts)))
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidate_groups = set(map(tuple, inverted_index.values()))
    edges = [
        (a, b)
        for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(3, 5, 2), HammingIndex(6, 2, 0)]
)
def test_join_returns_exactly_the_pairs_within_hamming_radius(spark, index):
    """Mismatches are spread evenly across chunks, which is the worst case for the index."""
    rng = np.random.default_rng(0)
    symbols = np.repeat(rng.integers(0, 256, (4, index.symbols), np.uint8), 12, axis=0)
    for row, num_mismatches in zip(
        symbols, [0, 0, 1, *range(index.radius - 4, index.radius + 5)] * 4
    ):
        chunk_offsets = [
            rng.permutation(index.chunk_symbols) for _ in range(index.chunks)
        ]
        for i in range(num_mismatches):
            offset_index, chunk = divmod(i, index.chunks)
            position = chunk * index.chunk_symbols + chunk_offsets[chunk][offset_index]
            row[position] ^= rng.integers(1, 256, dtype=np.uint8)
    signatures_table = pa.table({"id": range(48), "signature": index.pack(symbols)})
    signatures_df = spark.createDataFrame(signatures_table)
    members_df = index.shared_buckets(signatures_df, slice_rows=3).join(
        signatures_df, "id"
    )
    members_df = members_df.withColumns({"label": col("id"), "block": col("id")})
    result_df = index.join(filter_unresolved_members(members_df), slice_rows=3)
    pairs_within_radius = np.argwhere(
        (symbols[:, None] != symbols).sum(2) <= index.radius
    ).tolist()
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (a, a, b) for a, b in pairs_within_radius if a != b
    )


def test_signature_match_rate_estimates_jaccard_similarity():
    pairs = [
        (text := generate_text(300, seed), mutate_text(text, 5, seed))
        for seed in range(200)
    ]
    left_symbols, right_symbols = (
        MinHash()
        .sign(pa.array(texts))[-1]
        .flatten()
        .to_numpy()
        .view(np.uint8)
        .reshape(200, -1)
        for texts in zip(*pairs)
    )
    shingle_sets = [tuple(map(shingle_set, pair)) for pair in pairs]
    distances = np.array([len(a ^ b) / len(a | b) for a, b in shingle_sets])
    z_scores = ((left_symbols != right_symbols).sum(1) - 140 * distances) / np.sqrt(
        140 * distances * (1 - distances)
    )
    assert abs(z_scores.mean()) < 0.25 and 0.8 < z_scores.std() < 1.2


def test_corpus_matches_brute_force(spark, data):
    texts = [
        doc["text"]
        for doc in sorted(table(data, "documents"), key=lambda doc: doc["doc_id"])
    ]
    assert to_sorted_tuples(near_duplicate_documents(spark, data)) == to_sorted_tuples(
        brute_force_dedup(texts)
    )


def test_large_clusters_chains_and_edge_case_texts_match_brute_force(
    spark, as_if_large
):
    base_text = generate_text(200, 1)
    shared_prefix = generate_text(90, 2)
    words = [f"w{n}" for n in range(104)]
    chain = [generate_text(120, 3)]
    for step in range(12):
        chain.append(mutate_text(chain[-1], 1, step))
    texts = (
        [mutate_text(base_text, seed % 5, seed) for seed in range(90)]
        + chain[::2]
        + chain[1::2]
    )
    texts += [f"{shared_prefix} {generate_text(25, seed)}" for seed in range(30)]
    texts += [" ".join(words[:size]) for size in (104, 89)] + [" ".join(words[16:])]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tB\x0bc",
        "a b",
        "É",
        "é",
        "a\u00a0b c",
        generate_text(30_000, 4),
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), MinHash(slice_rows=16, block_rows=16)
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(brute_force_dedup(texts))


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    text_a = generate_text(200, 5)
    text_b = generate_text(200, 6)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, mutate_text(text_a, 1, 0)),
        (None, text_a),
        (3, None),
        (4, None),
    ]
    rows += [(5, "only here"), (5, text_b), (6, text_b)]
    docs_df = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, text_a),
        (None, text_a),
        (3, None),
        (4, None),
        (5, min("only here", text_b)),
    ]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_index_radius_increases_as_threshold_decreases():
    index_by_threshold = {
        percent: MinHash.at(percent).index for percent in range(70, 101)
    }
    assert (index_by_threshold[85], index_by_threshold[80]) == (
        HammingIndex(20, 7),
        HammingIndex(24, 6),
    )
    radii = [index.radius for index in index_by_threshold.values()]
    assert radii == sorted(radii, reverse=True)
    for percent in (-5, 0, 69, 101):
        with pytest.raises(ValueError):
            MinHash.at(percent)


def test_observed_false_negative_rate_matches_prediction():
    minhash, num_pairs = MinHash(width=1), 2000
    texts = [
        " ".join(f"{pair_id}-{word_id}" for word_id in range(start, start + 85))
        for pair_id in range(num_pairs)
        for start in (0, 15)
    ]
    signatures = minhash.sign(pa.array(texts))[-1]
    symbols = signatures.flatten().to_numpy().view(np.uint8).reshape(num_pairs, 2, -1)
    false_negatives = (symbols[:, 0] != symbols[:, 1]).sum(1) > minhash.index.radius
    assert false_negatives.mean() == pytest.approx(
        minhash.index.miss_chance(0.7), abs=0.04
    )
