"""Hamming distance self-join on signatures of 8-bit symbols, using multi-index hashing.

By the pigeonhole principle, two signatures that differ in at most `radius` symbols have a chunk
with at most `chunk_errors` mismatches. Each chunk is indexed once per way of masking that many
symbols, so such a pair is guaranteed to share a bucket (Norouzi, Punjani and Fleet, 2012). Similar
signatures share dozens of buckets, so only the first shared bucket emits the pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from holdfast.llm.batches import matrix_to_lists
from holdfast.llm.lookups import long_array_literal
from holdfast.llm.tiles import Tile, map_tiles
from holdfast.operators.frames import union_all
from holdfast.operators.skew import fits_broadcast
from holdfast.sources.scratch import materialize

_KEYS_PER_TASK = 1_000_000
_HOT_BUCKET_MIN_HITS = 8
# A bucket key is the combined (chunk, mask) index followed by this many hash bits.
_HASH_BITS = 52


@dataclass(frozen=True)
class HammingIndex:
    """Index over signatures stored as `chunks` longs, each packing `chunk_symbols` bytes."""

    chunks: int = 20
    chunk_symbols: int = 7
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not (self.chunks > 0 and 0 <= self.chunk_errors < self.chunk_symbols <= 7):
            raise ValueError(
                "A chunk holds up to 7 symbols, of which at least one must match"
            )
        if self.chunks * len(self._blanks) >> (63 - _HASH_BITS):
            raise ValueError("There are too many ways of blanking the chunks")

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that signatures of sets with this similarity exceed the radius."""
        n = self.symbols
        mismatch_prob = (1 - similarity) * 255 / 256
        return sum(
            math.comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
            for k in range(self.radius + 1, n + 1)
        )

    def pack(self, symbols: np.ndarray) -> pa.Array:
        """Pack each row of a byte matrix into a signature."""
        packed = np.zeros((len(symbols), self.chunks, 8), np.uint8)
        packed[..., : self.chunk_symbols] = symbols.reshape(
            -1, self.chunks, self.chunk_symbols
        )
        return matrix_to_lists(packed.view("<i8")[..., 0])

    def shared_buckets(self, signatures_df: DataFrame, slice_rows: int) -> DataFrame:
        """Return (bucket, id, is_crowded) for buckets with at least two members.

        `signatures_df` holds materialized (id, signature) rows. Hot buckets, which may exceed
        `slice_rows`, are detected by sampling and never shuffled into a single partition. The rest
        take one shuffle, and buckets with identical members are deduplicated, keeping the first.
        """
        is_sampled = pmod(xxhash64("id"), lit(slice_rows)) < 2 * _HOT_BUCKET_MIN_HITS
        sample_counts_df = (
            self._filed(signatures_df.where(is_sampled)).groupBy("bucket").count()
        )
        hot_keys_df = materialize(
            sample_counts_df.where(col("count") >= _HOT_BUCKET_MIN_HITS).select(
                "bucket"
            )
        )
        bucketed_df = self._filed(signatures_df)
        if fits_broadcast(hot_keys_df):
            hot_keys_df = broadcast(hot_keys_df)
            cold_df = bucketed_df.join(hot_keys_df, "bucket", "left_anti")
        else:
            # Materialize because AQE won't split a skewed join if a window needs its partitioning.
            cold_df = materialize(bucketed_df.join(hot_keys_df, "bucket", "left_anti"))
        bucket_window = Window.partitionBy("bucket")
        members_window = Window.partitionBy("size", "members")
        deduped_cold_df = (
            cold_df.withColumn("size", count("*").over(bucket_window))
            .where(col("size") > 1)
            .withColumn("members", bit_xor(xxhash64("id")).over(bucket_window))
            .withColumn("first", F.min("bucket").over(members_window))
            .where("bucket = first")
            .select("bucket", "id", lit(False).alias("is_crowded"))
        )
        hot_df = bucketed_df.join(hot_keys_df, "bucket", "left_semi").withColumn(
            "is_crowded", lit(True)
        )
        return deduped_cold_df.union(hot_df)

    def join(self, members_df: DataFrame, slice_rows: int) -> DataFrame:
        """Return distinct (id, block, other_block) where `id` matches a row in `other_block`.

        Rows match if they are within the radius and have different labels. `members_df` is the
        output of `filter_unresolved_members` with `signature` and `block` added. If label and block
        both equal the id, every matching pair is listed in both directions; larger blocks reduce
        the output size.
        """
        candidates_df = members_df.select(
            "bucket", "id", "signature", "label", "block", "is_guest", "hosts", "guests"
        )
        schema = "id long, block long, other_block long"
        return map_tiles(
            candidates_df, ["bucket"], self._compare, schema, slice_rows
        ).distinct()

    def _filed(self, signatures_df: DataFrame) -> DataFrame:
        parallelism = signatures_df.sparkSession.sparkContext.defaultParallelism
        num_keys = signatures_df.count() * self.chunks * len(self._blanks)
        masks = long_array_literal(
            ~sum(0xFF << 8 * pos for pos in positions) for positions in self._blanks
        )
        key_prefix = (col("chunk_no") * len(self._blanks) + col("mask_no")).cast("long")
        chunk_hash = xxhash64(col("chunk").bitwiseAND(col("mask")))
        bucket = shiftleft(key_prefix, _HASH_BITS) + shiftrightunsigned(
            chunk_hash, 64 - _HASH_BITS
        )
        return (
            signatures_df.repartition(
                max(parallelism, math.ceil(num_keys / _KEYS_PER_TASK)), "id"
            )
            .select("id", posexplode("signature").alias("chunk_no", "chunk"))
            .select("*", posexplode(masks).alias("mask_no", "mask"))
            .select(bucket.alias("bucket"), "id")
        )

    def _compare(self, tile: Tile) -> pa.Table:
        ids, labels, blocks = (
            tile[name].to_numpy() for name in ("id", "label", "block")
        )
        symbols = (
            tile["signature"]
            .flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(len(ids), -1)
            .T
        )
        unique_blocks, block_idx = np.unique(blocks, return_inverse=True)
        has_match = np.zeros((len(ids), len(unique_blocks)), bool)
        chunk_no, mask_no = divmod(
            tile["bucket"][0].as_py() >> _HASH_BITS, len(self._blanks)
        )
        for left, right in tile.blocks(32, 1024):
            mismatches = (
                symbols.take(left, 1)[:, :, None] != symbols.take(right, 1)[:, None, :]
            )
            mismatches = mismatches.view(np.uint8).reshape(
                self.chunks, 8, len(left), len(right)
            )
            chunk_distances = mismatches.sum(1, np.uint8)
            is_match = chunk_distances.sum(0, np.uint16) <= self.radius
            is_match &= labels[left, None] != labels[right]
            i, j = np.nonzero(
                is_match & (chunk_distances[:chunk_no] > self.chunk_errors).all(0)
            )
            (mismatch_bits,) = np.packbits(
                mismatches[chunk_no][:, i, j], axis=0, bitorder="little"
            )
            is_first = self._first_mask[mismatch_bits] == mask_no
            i, j = i[is_first], j[is_first]
            has_match[left[i], block_idx[right[j]]] = has_match[
                right[j], block_idx[left[i]]
            ] = True
        row_idx, other_idx = np.nonzero(has_match)
        return pa.table(
            {
                "id": ids[row_idx],
                "block": blocks[row_idx],
                "other_block": unique_blocks[other_idx],
            }
        )

    @cached_property
    def _blanks(self) -> list[set[int]]:
        return list(
            map(set, combinations(range(self.chunk_symbols), self.chunk_errors))
        )

    @cached_property
    def _first_mask(self) -> np.ndarray:
        """Lookup table from a chunk's mismatch bitmap to the first mask covering it, or -1."""
        position_sets = [
            {pos for pos in range(8) if byte >> pos & 1} for byte in range(256)
        ]
        covers = np.array(
            [
                [positions <= mask for mask in self._blanks]
                for positions in position_sets
            ]
        )
        return np.where(covers.any(1), covers.argmax(1), -1)


def filter_unresolved_members(members_df: DataFrame, seed: int = 0) -> DataFrame:
    """Filter labelled `shared_buckets` rows to the buckets with more than one distinct `label`.

    In a hot bucket, rows with the most common label are flagged `is_guest` and need not be compared
    with each other. Each row gets its bucket's `hosts` (non-guest) and `guests` counts, and a
    randomly chosen member as `pivot`.
    """
    random_key = struct(xxhash64("id", lit(seed)).alias("draw"), "id")
    bucket_window = Window.partitionBy("bucket")
    hot_df = members_df.where("is_crowded")
    bucket_stats = {
        "pivot": F.min(random_key).over(bucket_window),
        "hosts": count("*").over(bucket_window),
        "guests": lit(0),
        "is_open": F.min("label").over(bucket_window)
        < F.max("label").over(bucket_window),
    }
    cold_df = (
        members_df.where(~col("is_crowded")).withColumns(bucket_stats).where("is_open")
    )
    hot_stats_df = materialize(
        hot_df.groupBy("bucket", "label")
        .agg(count("*").alias("rows"), F.min(random_key).alias("pivot"))
        .groupBy("bucket")
        .agg(
            F.min("pivot").alias("pivot"),
            (F.sum("rows") - F.max("rows")).alias("hosts"),
            F.max("rows").alias("guests"),
            F.max(struct("rows", "label"))["label"].alias("main_label"),
        )
        .where(col("hosts") > 0)
    )
    unresolved_df = union_all(
        [cold_df.drop("is_open"), hot_df.join(hot_stats_df, "bucket")]
    )
    return unresolved_df.withColumn("is_guest", expr("label <=> main_label")).drop(
        "main_label"
    )
