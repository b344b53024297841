"""Near-duplicate vector detection by exact, tiled comparison along the principal axes.

After rotating onto these axes, the leading dimensions account for most of a dot product. The
remaining dimensions contribute at most the product of their norms, so a pair is pruned as soon as
that upper bound cannot reach the threshold. The first axis also partitions each label into strips
wide enough that matches occur only in the same or adjacent strips. Identical vectors are
deduplicated before comparison. The work is still quadratic among nearby vectors, and is
distributed over tiles of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    size,
    when,
    xxhash64,
)

from holdfast.llm.batches import lists_to_matrix, map_rows, sum_over_partitions
from holdfast.llm.components import connected_components, union_trees, with_component
from holdfast.llm.tiles import Tile, map_tiles
from holdfast.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9
_FILTER_STAGES = 4
_DENSE_FRACTION = 0.02
_VECTOR_DIGEST_COLUMNS = ["digest_1", "digest_2"]


@dataclass(frozen=True)
class CosineSearch:
    """Exact search for vector pairs whose cosine similarity is at least `threshold`.

    `axes` has one column per principal axis, in descending eigenvalue order. Vectors of a different
    dimension are not rotated.
    """

    threshold: float
    axes: np.ndarray

    def strips(self, vectors: pa.Array) -> list:
        strip_width = math.sqrt(2 - 2 * self.threshold + _ROUNDING_TOLERANCE)
        strip_ids = np.zeros(len(vectors), np.int64)
        dim_matches = vectors.value_lengths().to_numpy() == len(self.axes)
        if dim_matches.any():
            strip_ids[dim_matches] = (
                _l2_normalize(lists_to_matrix(vectors.filter(dim_matches)))
                @ self.axes[:, 0]
                // strip_width
            )
        return [strip_ids]

    def compare(self, tile: Tile) -> pa.Table:
        """Return the match count and union-find root id of each matched vector in a tile."""
        vectors = lists_to_matrix(tile["embedding"])
        copy_counts = tile["copies"].to_numpy()
        rotated = (
            _l2_normalize(vectors) @ self.axes
            if vectors.shape[1] == len(self.axes)
            else _l2_normalize(vectors)
        )
        stages = [
            np.ascontiguousarray(stage)
            for stage in np.array_split(rotated, _FILTER_STAGES, axis=1)
        ]
        squared_norms = np.stack(
            [(stage**2).sum(1) for stage in stages[1:]] + [np.zeros(len(vectors))]
        )
        tail_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])

        match_counts = np.zeros(len(vectors), np.int64)
        roots = np.arange(len(vectors))
        for left, right in tile.blocks(256, 512):
            i, j, cosine = self._survivors(stages, tail_norms, left, right)
            is_borderline = cosine < self.threshold + _ROUNDING_TOLERANCE
            cosine[is_borderline] = _cosine_similarity(
                vectors[i[is_borderline]], vectors[j[is_borderline]]
            )
            i = i[cosine >= self.threshold]
            j = j[cosine >= self.threshold]
            np.add.at(match_counts, i, copy_counts[j])
            np.add.at(match_counts, j, copy_counts[i])
            union_trees(roots, i, j)
        result = tile.rows.select([*_VECTOR_DIGEST_COLUMNS, "id"]).append_column(
            "links", pa.array(match_counts)
        )
        return result.append_column("other", tile["id"].take(roots)).filter(
            match_counts > 0
        )

    def _survivors(
        self, stages: list, tail_norms: np.ndarray, left: np.ndarray, right: np.ndarray
    ):
        """Return the candidate pairs left after upper-bound pruning, with their dot products.

        Uses matrix multiplication while candidates are dense, then per-pair dot products.
        """
        cutoff = self.threshold - _ROUNDING_TOLERANCE
        dots = 0.0
        for stages_done, (stage, norm) in enumerate(zip(stages, tail_norms), 1):
            dots = dots + stage[left] @ stage[right].T
            is_candidate = (dots + np.outer(norm[left], norm[right]) >= cutoff) & (
                left[:, None] < right
            )
            if np.count_nonzero(is_candidate) < _DENSE_FRACTION * is_candidate.size:
                break
        i, j = np.nonzero(is_candidate)
        i, j, dots = left[i], right[j], dots[i, j]
        for stage, norm in zip(stages[stages_done:], tail_norms[stages_done:]):
            dots += np.einsum("pd,pd->p", stage[i], stage[j])
            is_candidate = dots + norm[i] * norm[j] >= cutoff
            i = i[is_candidate]
            j = j[is_candidate]
            dots = dots[is_candidate]
        return i, j, dots


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, slice_rows: int = 4096
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Two rows match if they have the same label and dimension and their double-precision cosine
    similarity is at least `threshold`. A row has no matches if its id, label or vector is null, or
    if the vector is all zeros or contains a null or non-finite value. Rows with a null id are kept.
    Duplicate rows match each other, and rows with the same id share a component. Other columns are
    ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    digests = {
        name: when(_is_comparable(), xxhash64(lit(name), "label", "embedding"))
        for name in _VECTOR_DIGEST_COLUMNS
    }
    hashed_df = vectors.select(
        col("vec_id").cast("long"), "label", "embedding"
    ).withColumns(digests)
    distinct_df = materialize(
        hashed_df.dropna(subset="digest_1")
        .groupBy(
            *_VECTOR_DIGEST_COLUMNS,
            "label",
            "embedding",
            size("embedding").alias("length"),
        )
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    search = CosineSearch(threshold, compute_principal_axes(distinct_df))
    matches_df = materialize(_compare_vectors(distinct_df, search, slice_rows))

    exact_matches_df = distinct_df.select(
        *_VECTOR_DIGEST_COLUMNS, "id", (col("copies") - 1).alias("links")
    )
    totals = exact_matches_df.unionByName(matches_df.drop("other")).groupBy(
        *_VECTOR_DIGEST_COLUMNS, "id"
    )
    totals = materialize(totals.agg(F.sum("links").alias("n_links")))
    counts_df = materialize(
        hashed_df.join(totals, _VECTOR_DIGEST_COLUMNS, "left").select(
            "vec_id", "id", "n_links"
        )
    )
    edges_df = matches_df.select("id", "other").union(counts_df.select("vec_id", "id"))
    return with_component(
        counts_df, "vec_id", connected_components(edges_df), "component_id"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the eigenvectors of the second-moment matrix of the L2-normalized vectors.

    Only vectors with the most common `length` are included.
    """
    most_common = (
        vectors.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    dim = most_common["length"] if most_common else 1
    embeddings_df = vectors.where(col("length") == dim).select("embedding")
    moments = sum_over_partitions(embeddings_df, _accumulate_moments, (dim, dim))
    return np.ascontiguousarray(np.linalg.eigh(moments).eigenvectors[:, ::-1])


def _compare_vectors(
    distinct_df: DataFrame, search: CosineSearch, slice_rows: int
) -> DataFrame:
    """Compare vectors within each strip, replicating each into the next strip as `is_guest`."""
    group_cols = ["label", "length", "strip"]
    strips_df = materialize(
        map_rows(
            distinct_df,
            search.strips,
            [col("embedding")],
            "strip long",
            distinct_df.columns,
        )
    )
    replicated_df = strips_df.withColumn(
        "is_guest", explode(lit([False, True]))
    ).withColumn("strip", col("strip") + col("is_guest").cast("int"))
    group_sizes_df = replicated_df.groupBy(group_cols).agg(
        count_if(~col("is_guest")).alias("hosts"), count_if("is_guest").alias("guests")
    )
    schema = "digest_1 long, digest_2 long, id long, links long, other long"
    joined_df = replicated_df.join(materialize(group_sizes_df), group_cols)
    return map_tiles(joined_df, group_cols, search.compare, schema, slice_rows)


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    has_id_and_label = isnotnull("vec_id") & isnotnull("label")
    return has_id_and_label & is_finite & exists("embedding", lambda x: x != 0)


def _accumulate_moments(total: np.ndarray, vectors: pa.Array) -> None:
    unit_vectors = _l2_normalize(lists_to_matrix(vectors))
    total += unit_vectors.T @ unit_vectors


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid over/underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (left * right).sum(1) / np.sqrt((left**2).sum(1) * (right**2).sum(1))
