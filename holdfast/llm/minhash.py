"""Near-duplicate text detection using a Hamming join of 8-bit MinHash signatures.

1. Deduplicate texts with identical shingle sets, so exact copies add no further work.
2. Hash the signatures into index buckets.
3. Compare each member of an oversized bucket with a single pivot, which resolves a large cluster
   of near duplicates in linear time. Texts known to be connected are not compared again.
4. Run the Hamming join on the remainder and verify its candidates on their full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from holdfast.llm.batches import column, map_rows, text_or_empty
from holdfast.llm.components import connected_components, union_trees, with_component
from holdfast.llm.hamming import HammingIndex, filter_unresolved_members
from holdfast.llm.terms import RaggedArray, mix64, odd_multipliers, hash_shingles
from holdfast.operators.frames import union_all
from holdfast.operators.skew import broadcast_if_small
from holdfast.sources.scratch import materialize

_SHINGLES_PER_BLOCK = 400_000
_CELLS_PER_PRODUCT = 2**22
_MAX_FALSE_NEGATIVE_RATE = 1 / 5_000
# Ordered narrowest to widest. Chunks under five symbols would fill buckets with unrelated texts.
_INDEXES = (
    HammingIndex(20, 7),
    HammingIndex(24, 6),
    HammingIndex(28, 5),
    HammingIndex(60, 5),
)


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose `width`-word shingle sets have Jaccard similarity >= `min_percent`.

    With the default index, a pair at exactly 85% falls outside the Hamming radius 3 times in
    100,000, and a pair at 87% once in a million. For other thresholds, use `at` to pick the index.
    `slice_rows` and `block_rows` size the tasks that compare signatures and full shingle sets.
    """

    min_percent: int = 85
    width: int = 5
    index: HammingIndex = HammingIndex()
    slice_rows: int = 1024
    block_rows: int = 512

    @classmethod
    def at(cls, min_percent: int) -> MinHash:
        """Build with the narrowest index that misses at most 1 in 5,000 pairs at the threshold."""
        for index in _INDEXES:
            if (
                0 < min_percent <= 100
                and index.miss_chance(min_percent / 100) <= _MAX_FALSE_NEGATIVE_RATE
            ):
                return cls(min_percent, index=index)
        raise ValueError(
            f"No index finds an overlap of {min_percent}% reliably; choose 70 to 100"
        )

    def sign(self, texts: pa.Array) -> list:
        """Return each text's shingle set size, 128-bit set digest (two halves) and signature."""
        shingle_sets, _ = hash_shingles(texts, self.width).tally()
        hashes32 = shingle_sets.values.astype(np.uint32)
        multipliers = odd_multipliers(self.index.symbols, seed=1).astype(np.uint32)
        min_hashes = np.stack(
            [shingle_sets.reduce(np.minimum, hashes32 * m) for m in multipliers], axis=1
        )
        return [
            shingle_sets.sizes,
            shingle_sets.reduce(np.add, shingle_sets.values).view(np.int64),
            shingle_sets.reduce(np.add, mix64(shingle_sets.values)).view(np.int64),
            self.index.pack(mix64(min_hashes.astype(np.uint64)).astype(np.uint8)),
        ]

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of verified matches between a tile's left and right texts."""
        tile = tile.sort_by("id")
        shingle_sets, _ = hash_shingles(
            tile["text"].combine_chunks(), self.width
        ).tally()
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
        )
        intersection = _intersection_sizes(shingle_sets, left, right)
        union = (
            shingle_sets.sizes[left, None] + shingle_sets.sizes[right] - intersection
        )
        i, j = np.nonzero(
            (100 * intersection >= self.min_percent * union) & (intersection > 0)
        )
        ids = tile["id"].to_numpy()
        roots = np.arange(len(tile))
        union_trees(roots, left[i], right[j])
        has_edge = ids != ids[roots]
        return pa.table({"id": ids[has_edge], "other": ids[roots][has_edge]})


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true when it
    equals the row's own id. A null text or one without words matches nothing. A row with a null id
    matches nothing and is kept. Rows that share an id are treated as one document, which can match
    through any of its texts. Shingles are compared by 64-bit hash. Other columns are ignored, and
    empty input produces empty output.
    """
    docs = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    output_schema = (
        "n_shingles long, digest_1 long, digest_2 long, signature array<long>"
    )
    signatures = materialize(
        map_rows(docs, minhash.sign, [col("text")], output_schema, ["doc_id"])
    )
    eligible = signatures.where((col("n_shingles") > 0) & isnotnull("doc_id"))
    digest_cols = ["digest_1", "digest_2"]
    distinct_sets = materialize(
        eligible.groupBy(*digest_cols, "n_shingles", "signature").agg(
            F.min("doc_id").alias("id")
        )
    )
    exact_edges = eligible.join(distinct_sets, digest_cols).select(
        "id", col("doc_id").alias("other")
    )
    components = connected_components(
        union_all([exact_edges, *_find_duplicate_edges(docs, distinct_sets, minhash)])
    )
    clustered = with_component(signatures, "doc_id", components, "component_id")
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return clustered.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Drop near duplicates, preserving all columns. For a repeated id, keep the smallest text."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, minhash)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
        .drop("count")
    )
    columns = [column(name) for name in docs.columns]
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select(columns)
    repeated_ids = duplicate_ids.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    deduplicated = (
        docs.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by(struct(columns), text_or_empty()).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _find_duplicate_edges(
    docs: DataFrame, distinct_sets: DataFrame, minhash: MinHash
) -> list[DataFrame]:
    """Return (id, other) edge tables that span each component of matching shingle sets."""
    members = materialize(
        minhash.index.shared_buckets(distinct_sets, minhash.slice_rows)
    )
    distinct_sets = materialize(distinct_sets.join(members, "id", "left_semi"))
    texts = materialize(
        docs.withColumnRenamed("doc_id", "id")
        .join(broadcast_if_small(distinct_sets.select("id")), "id", "left_semi")
        .distinct()
    )
    members = members.withColumn("label", col("id"))
    edges = []
    for attempt in count():
        members = materialize(filter_unresolved_members(members, seed=attempt))
        # A pivot may be a poor choice, so allow one more attempt per doubling of the bucket size.
        if members.where(col("hosts") > minhash.slice_rows * 2**attempt).isEmpty():
            break
        oversized = members.where(col("hosts") > minhash.slice_rows)
        tiles = _build_pivot_tiles(
            _assign_blocks(oversized, distinct_sets, minhash.block_rows)
        )
        edges.append(materialize(_verify_candidates(tiles, texts, minhash)))
        components = connected_components(union_all(edges))
        members = with_component(
            members.select("bucket", "id", "is_crowded"), "id", components, "label"
        )

    blocks = _assign_blocks(members, distinct_sets, minhash.block_rows)
    enriched_members = members.join(blocks.select("id", "signature", "block"), "id")
    block = col("block")
    other_block = col("other_block")
    tiles = minhash.index.join(enriched_members, minhash.slice_rows).select(
        "id",
        xxhash64(least(block, other_block), greatest(block, other_block)).alias("tile"),
        (block <= other_block).alias("on_left"),
        (block >= other_block).alias("on_right"),
    )
    return [*edges, _verify_candidates(tiles, texts, minhash)]


def _assign_blocks(
    members: DataFrame, distinct_sets: DataFrame, block_rows: int
) -> DataFrame:
    """Assign each member a `pivot` (the lowest-ranked in its buckets) and a `block` under it.

    This keeps a cluster in few blocks, so its texts are shuffled once per block, not once per pair.
    """
    assignments = materialize(
        members.groupBy("id", (col("label") != col("id")).alias("settled"))
        .agg(F.min("pivot")["id"].alias("pivot"))
        .join(distinct_sets, "id")
    )
    group_keys = ["pivot", "settled"]
    num_blocks = greatest(
        F.count("*") / block_rows, F.sum("n_shingles") / _SHINGLES_PER_BLOCK
    )
    large_groups = (
        assignments.groupBy(group_keys)
        .agg(ceil(num_blocks).alias("blocks"))
        .where("blocks > 1")
    )
    salt = pmod(xxhash64("id"), col("blocks"))
    return assignments.join(materialize(large_groups), group_keys, "left").withColumn(
        "block", xxhash64(*group_keys, salt)
    )


def _build_pivot_tiles(blocks: DataFrame) -> DataFrame:
    """Build one tile per block, with its pivot on the left and its members on the right."""

    def select_side(id_col: str, on_left: bool) -> DataFrame:
        side_df = blocks.select(id_col, "block", lit(on_left), lit(not on_left))
        return side_df.toDF("id", "tile", "on_left", "on_right")

    return select_side("pivot", True).distinct().union(select_side("id", False))


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    texts_by_tile = tiles.join(texts, "id").groupBy("tile")
    return texts_by_tile.applyInArrow(
        lambda tile: minhash.confirm(tile), "id long, other long"
    )


def _intersection_sizes(
    shingle_sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact intersection sizes by multiplying 0/1 incidence matrices of shared shingles."""
    _, shingle_idx, doc_freq = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    col_idx = (np.cumsum(is_shared) - 1)[shingle_idx]
    num_shared = int(is_shared.sum())
    row_idx = shingle_sets.owners[is_shared[shingle_idx]]
    col_idx = col_idx[is_shared[shingle_idx]]
    intersection = np.zeros((len(left), len(right)), np.int64)
    chunk_size = 1 + _CELLS_PER_PRODUCT // len(shingle_sets.sizes)
    for start in range(0, num_shared, chunk_size):
        width = min(chunk_size, num_shared - start)
        in_chunk = (col_idx >= start) & (col_idx < start + width)
        incidence = np.zeros((len(shingle_sets.sizes), width), np.float32)
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection
