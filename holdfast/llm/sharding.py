"""Size-balanced sharding, using range boundaries from a size-weighted sample of the records.

Records are ordered by a hash of their text. Sampled boundaries split the key space into many ranges
per shard, and oversized ranges are resampled and subdivided. Each range is then sorted by one task,
which uses the per-range totals to locate shard boundaries exactly. Planning reads only keys and
sizes, and the full records are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.batches import column, text_or_empty
from holdfast.llm.lookups import bucket_index, long_array_literal
from holdfast.llm.terms import sizes_to_offsets
from holdfast.operators.skew import get_shuffle_parallelism
from holdfast.sources.scratch import materialize

RECORD_OVERHEAD = 16

_RANGES_PER_SHARD = 8
_SAMPLES_PER_RANGE = 16
_ROWS_PER_RANGE = 1_000_000
_OVERSIZE_FACTOR = 2
_TIEBREAK_BITS = 20


def assign_shards(
    docs: DataFrame, num_shards: int, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns plus `size`, `shard` and `slot` for each (doc_id, text) row.

    `slot` is the row's consecutive index within its shard. `size` is the text's length in UTF-8
    bytes plus `RECORD_OVERHEAD`; null text is treated as empty.

    Identical texts go to the same shard, unless their total size exceeds both the largest record
    and an eighth of a shard, or there are over a million of them. A shard's size differs from the
    mean by at most the larger of those two sizes, so small inputs can leave some shards empty.

    Duplicate rows and rows with a null id each get their own slot. `keep` columns whose names clash
    with the output columns are replaced. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed")
    text = text_or_empty()
    keep_cols = [
        column(name) for name in keep if name.lower() not in ("size", "shard", "slot")
    ]
    records = materialize(
        docs.select(
            "doc_id",
            (octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
            struct(keep_cols).alias("row"),
            shiftleft(xxhash64(text), _TIEBREAK_BITS).alias("key"),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    stats = records.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    num_rows, total_size, max_size = (stat or 1 for stat in stats)
    records = _salt_oversized_keys(
        records, max(max_size, total_size / num_shards / _RANGES_PER_SHARD)
    )
    num_ranges = max(
        _RANGES_PER_SHARD * num_shards,
        get_shuffle_parallelism(docs.sparkSession),
        num_rows // _ROWS_PER_RANGE,
    )
    boundaries, sizes, counts = compute_range_boundaries(
        records, total_size / num_ranges
    )

    range_window = Window.partitionBy("range").orderBy("key")
    running_window = range_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    key_window = Window.partitionBy("range", "key")
    group_end = get(long_array_literal(sizes_to_offsets(sizes)), "range") + F.sum(
        "size"
    ).over(running_window)
    midpoint = group_end - F.sum("size").over(key_window) / 2
    row_number = F.row_number().over(range_window.orderBy("key", "doc_id", "row_id"))
    sharded_df = materialize(
        records.withColumn("range", bucket_index(boundaries, col("key"))).select(
            "row",
            "size",
            least(floor(midpoint / total_size * num_shards), lit(num_shards - 1))
            .cast("int")
            .alias("shard"),
            (
                get(long_array_literal(sizes_to_offsets(counts)), "range") + row_number
            ).alias("slot"),
        )
    )
    min_slots = dict(sharded_df.groupBy("shard").agg(F.min("slot")).collect())
    first_slot = get(
        long_array_literal(min_slots.get(shard, 0) for shard in range(num_shards)),
        "shard",
    )
    return sharded_df.select(
        "row.*", "size", "shard", (col("slot") - first_slot).alias("slot")
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write all columns to a new Parquet dataset partitioned by shard, each file sorted by slot."""
    sharded_df = assign_shards(docs, num_shards, docs.columns)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_range_boundaries(
    records: DataFrame, range_bytes: float, samples_per_range: int = _SAMPLES_PER_RANGE
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return boundary keys for (doc_id, key, size) rows, plus each range's byte and row counts.

    The whole key space starts as one oversized range. Each pass samples the oversized ranges that
    contain multiple keys and splits them at the sample's quantiles, until none remain.
    """
    boundaries, in_oversized_range = [], lit(True)
    for attempt in count():
        rate = samples_per_range / range_bytes
        sample = _weighted_sample(records.where(in_oversized_range), rate, attempt)
        keys = sample["key"].to_numpy()
        hits = sample["hits"].to_numpy()
        at_quantile = np.diff(np.cumsum(hits) // samples_per_range, prepend=0) > 0
        hot_key_ends = keys[hits >= samples_per_range] + 1
        boundaries = sorted(
            {*boundaries, *keys[at_quantile].tolist(), *hot_key_ends.tolist()}
        )

        range_no = bucket_index(boundaries, col("key"))
        sizes, counts, splittable = _range_totals(
            records, range_no, len(boundaries) + 1
        )
        oversized = (sizes > _OVERSIZE_FACTOR * range_bytes) & (splittable > 0)
        if not oversized.any():
            return boundaries, sizes, counts
        in_oversized_range = get(long_array_literal(oversized), range_no) == 1


def _weighted_sample(records: DataFrame, hits_per_byte: float, seed: int) -> pa.Table:
    """Sample keys in proportion to record size and return (key, hits), sorted by key.

    The sample size scales with the number of ranges, not the number of records.
    """
    uniform = pmod(xxhash64(lit(seed), "key", "doc_id"), lit(2**48)) / 2**48
    hits = records.select(
        "key", floor(col("size") * hits_per_byte + uniform).alias("hits")
    )
    hits_by_key = hits.where("hits > 0").groupBy("key").agg(F.sum("hits").alias("hits"))
    return hits_by_key.toArrow().sort_by("key")


def _range_totals(records: DataFrame, range_no: Column, num_ranges: int) -> np.ndarray:
    """Return each range's byte count, row count, and a 0/1 flag for having multiple keys."""
    splittable = (F.min("key") < F.max("key")).cast("long")
    grouped = records.withColumn("range", range_no).groupBy("range")
    range_ids, *stats = (
        grouped.agg(F.sum("size"), F.count("*"), splittable).toArrow().columns
    )
    totals = np.zeros((len(stats), num_ranges), np.int64)
    totals[:, range_ids.to_numpy()] = [stat.to_numpy() for stat in stats]
    return totals


def _salt_oversized_keys(records: DataFrame, max_bytes: float) -> DataFrame:
    """Salt the low bits of oversized keys by `doc_id`, then by `row_id` if still oversized.

    There are at most `_RANGES_PER_SHARD` such keys per shard and one per `_ROWS_PER_RANGE` rows.
    """
    for salt_col in ("doc_id", "row_id"):
        aggregations = F.sum("size").alias("bytes"), F.count("*").alias("rows")
        key_stats = records.groupBy("key").agg(*aggregations)
        is_oversized = (col("bytes") > math.ceil(max_bytes)) | (
            col("rows") > _ROWS_PER_RANGE
        )
        hot_keys = [row["key"] for row in key_stats.where(is_oversized).collect()]
        if not hot_keys:
            break
        key = col("key")
        salted_key = key.bitwiseXOR(pmod(xxhash64(salt_col), lit(2**_TIEBREAK_BITS)))
        records = records.withColumn(
            "key", when(key.isin(hot_keys), salted_key).otherwise(key)
        )
    return records
