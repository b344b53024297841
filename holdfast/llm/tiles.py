"""Pairwise comparison of rows within arbitrarily large groups, using tiles of bounded size.

Each row is either a host or a guest (`is_guest`). Every host is compared with every other row in
its group exactly once; guests are not compared with each other. Pairs exist only in a task's
in-memory arrays and are never materialized as DataFrame rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from holdfast.operators.skew import get_shuffle_parallelism
from holdfast.session import broadcast_with_package


@dataclass(frozen=True)
class Tile:
    """A batch of rows to compare pairwise.

    Row `i` is compared with row `j` if `i < left_end`, `j >= right_start` and `i < j`.
    """

    rows: pa.Table
    left_end: int
    right_start: int

    def __getitem__(self, name: str) -> pa.Array:
        return self.rows[name].combine_chunks()

    def blocks(
        self, height: int, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (left, right) row indices of blocks covering all pairs; some include `i >= j`."""
        for left_start in range(0, self.left_end, height):
            left = np.arange(left_start, min(left_start + height, self.left_end))
            for start in range(
                max(self.right_start, left_start + 1), len(self.rows), width
            ):
                yield left, np.arange(start, min(start + width, len(self.rows)))


def map_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    kernel: Callable[[Tile], pa.Table],
    schema: str,
    rows_per_slice: int,
) -> DataFrame:
    """Split each group into slices of about `rows_per_slice` rows and run `kernel` on slice pairs.

    `df` must have an `id`, an `is_guest` flag, and the per-group counts `hosts` and `guests`.
    """
    is_guest = col("is_guest")
    hosts = col("hosts")
    guests = col("guests")
    host_slices = ceil(hosts / rows_per_slice)
    guest_slices = when(
        hosts + guests > rows_per_slice, ceil(guests / rows_per_slice)
    ).otherwise(0)
    id_hash = xxhash64("id")
    guest_slice_id = when(
        is_guest & (guest_slices > 0), host_slices + pmod(id_hash, guest_slices)
    )
    num_replicas = when(is_guest, host_slices).otherwise(host_slices + guest_slices)
    replicated_df = (
        df.where(hosts > 0)
        .withColumn("_slice", guest_slice_id.otherwise(pmod(id_hash, host_slices)))
        .withColumn("_other", explode(sequence(lit(0), num_replicas - 1)))
        .withColumns(
            {"_low": least("_slice", "_other"), "_high": greatest("_slice", "_other")}
        )
        .drop("hosts", "guests", "_other")
    )
    broadcast_kernel = broadcast_with_package(df.sparkSession, kernel)

    def process_tile(table):
        table = table.sort_by(
            [(name, "ascending") for name in ("_slice", "is_guest", "id")]
        )
        low = table["_low"][0].as_py()
        high = table["_high"][0].as_py()
        is_left = (table["_slice"].to_numpy() == low) & ~table["is_guest"].to_numpy()
        left_end = int(is_left.sum())
        return broadcast_kernel.value(
            Tile(table, left_end, 0 if low == high else left_end)
        )

    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    tile_cols = [*group_cols, "_low", "_high"]
    partitioned_df = replicated_df.repartition(
        get_shuffle_parallelism(df.sparkSession), *tile_cols
    )
    return partitioned_df.groupBy(tile_cols).applyInArrow(process_tile, schema)
