"""Hot key detection, range partitioning of hot keys, and skew-aware joins.

Size estimates only select between equivalent plans; they never affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    from_json,
    get,
    getbit,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

# Session config keys and their defaults: the row count below which a key is not worth splitting,
# and the maximum size of the broadcast side of a join.
MIN_HOT_ROWS = ("spark.holdfast.minHotKeyRows", 10_000)
MAX_BROADCAST_BYTES = ("spark.holdfast.maxBroadcastBytes", 32 * 1024 * 1024)

_SAMPLES_PER_HOT_KEY = 200
_RANGE_BUCKETS_PER_TASK = 4
_BYTES_PER_FIELD = 16
_BYTES_PER_BITMAP_WORD = 64


def _get_int_conf(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(name, str(default)))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that share the work after a shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _sample_for_skew(df: DataFrame) -> tuple[DataFrame, float] | None:
    """Return a sample of a few hundred rows per task, and the hot key threshold scaled to it.

    A key is hot if it has more than one task's share of the rows. Returns None if the input is too
    small to have a hot key.
    """
    spark, row_count = df.sparkSession, df.count()
    hot_threshold = max(
        _get_int_conf(spark, *MIN_HOT_ROWS), row_count / get_shuffle_parallelism(spark)
    )
    if row_count <= hot_threshold:
        return None
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_threshold)
    return df.sample(fraction, seed=0), hot_threshold * fraction


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the hot values of `key`, at most `get_shuffle_parallelism` of them."""
    sample_result = _sample_for_skew(df.select(key))
    if sample_result is None:
        return []
    sample_df, hot_threshold = sample_result
    hot_keys_df = (
        sample_df.dropna().groupBy(key).count().where(col("count") > hot_threshold)
    )
    return [
        row[key]
        for row in hot_keys_df.orderBy(desc("count")).take(
            get_shuffle_parallelism(df.sparkSession)
        )
    ]


@dataclass(frozen=True)
class HotKeyRangePartitioner:
    """Range-partitions each hot key's rows by `position` into buckets of about equal size.

    The bucket boundaries (`cuts`) are sampled rows, a few per task, so they follow the data
    distribution and can separate rows that differ only in the last sort column.
    """

    key: str
    hot: list
    position: Column
    cuts: Column
    cut_count: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order_by: Sequence[Column | str]
    ) -> HotKeyRangePartitioner | None:
        """Build a partitioner from a sample of `df`, or return None if no key is hot.

        The `order_by` columns must be numeric, boolean or string.
        """
        sort_key = struct(key, *order_by)
        sample_result = _sample_for_skew(df.select(key, sort_key.alias("position")))
        if sample_result is None:
            return None
        sample_df, hot_threshold = sample_result
        ordered_window = Window.partitionBy(key).orderBy("position")
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_boundary = (
            row_number().over(ordered_window)
            % math.ceil(hot_threshold / _RANGE_BUCKETS_PER_TASK)
            == 0
        )
        boundaries_df = (
            sample_df.dropna(subset=key)
            .withColumn(
                "is_cut", is_boundary & (count("*").over(full_window) > hot_threshold)
            )
            .where("is_cut")
            .agg(collect_set(key).alias("hot"), collect_list("position").alias("cuts"))
        )
        hot_keys, boundaries_json, boundary_count = boundaries_df.select(
            "hot", to_json("cuts"), size("cuts")
        ).first()
        boundaries = sort_array(
            from_json(lit(boundaries_json), boundaries_df.schema["cuts"].dataType)
        )
        return (
            cls(key, hot_keys, sort_key, boundaries, boundary_count)
            if hot_keys
            else None
        )

    def is_hot(self) -> Column:
        return col(self.key).isin(self.hot)

    def number(self) -> Column:
        """Return each row's bucket number, or 0 for keys that are not hot.

        This is the number of boundaries at or before the row, found by binary search.
        """

        def search_step(offset: Column, step: Column) -> Column:
            should_advance = get(self.cuts, offset + step - 1) <= self.position
            return offset + step * coalesce(should_advance.cast("int"), lit(0))

        steps = [2**power for power in reversed(range(self.cut_count.bit_length()))]
        return when(
            self.is_hot(), aggregate(lit(steps), lit(0), search_step)
        ).otherwise(0)

    def start_of(self, bucket: Column) -> Column:
        """Return the lower boundary of `bucket` for the row's key, or null if it has none."""
        boundary = get(self.cuts, bucket - 1)
        return when(boundary[self.key] == col(self.key), boundary)


def _split_by_hot_keys(
    df: DataFrame, key: str, hot_keys: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with non-hot (or null) keys and rows with hot keys."""
    is_hot = col(key).isin(list(hot_keys))
    return df.where(~is_hot | col(key).isNull()), df.where(is_hot)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` fits the broadcast limit, counting strings and arrays at full length."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype == "array<double>":
            row_bytes += _BYTES_PER_FIELD * greatest(size(name), lit(0))
        elif dtype not in ("int", "bigint", "double"):
            row_bytes += coalesce(octet_length(col(name).cast("string")), lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= _get_int_conf(df.sparkSession, *MAX_BROADCAST_BYTES)


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits the broadcast limit.

    Otherwise its joins shuffle, and adaptive query execution splits the other side's hot keys.
    """
    return broadcast(stored_df) if fits_broadcast(stored_df) else stored_df


def possibly_in(df: DataFrame, stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `df`, without shuffling it, to rows whose key may be in `stored_df`.

    Like a Bloom filter, this allows false positives but no false negatives. Use it to prefilter one
    side of a join whose other side is too large to broadcast. The keys must have the same types on
    both sides. They are hashed into a bitmap that fits the broadcast limit at any cardinality.
    """
    num_words = (
        _get_int_conf(df.sparkSession, *MAX_BROADCAST_BYTES) // _BYTES_PER_BITMAP_WORD
    )
    if num_words < 1:
        return df
    bit_index = pmod(xxhash64(*keys), lit(64 * num_words))
    word_index = shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    bitmap_df = stored_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_set = (col("_word") == word_index) & (getbit("_bits", bit_offset) == 1)
    return df.join(broadcast(bitmap_df), is_set, "left_semi")


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join a skewed `df` to a materialized `lookup_df` that has one row per key.

    A small lookup table is broadcast in full. For a large one, only its hot key rows are broadcast,
    so only rows with non-hot keys are shuffled.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key)
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, key)
    non_hot_df, hot_df = _split_by_hot_keys(df, key, hot_keys)
    non_hot_lookup_df, hot_lookup_df = _split_by_hot_keys(lookup_df, key, hot_keys)
    return non_hot_df.join(non_hot_lookup_df, key).unionByName(
        hot_df.join(broadcast(hot_lookup_df), key)
    )


def anti_join_stored(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `stored_df`, which may be much larger.

    `df` must have one row per key. For a small batch, its keys are broadcast to filter the stored
    keys, so neither table is shuffled.
    """
    keys = list(keys)
    batch_keys_df = df.select(keys)
    stored_keys_df = stored_df.select(keys)
    if fits_broadcast(batch_keys_df):
        stored_keys_df = broadcast(
            stored_keys_df.join(broadcast(batch_keys_df), keys, "left_semi").distinct()
        )
    return df.join(stored_keys_df, keys, "left_anti").select(df.columns)


def anti_join_log(df: DataFrame, log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `anti_join_stored` to a log whose last key column tends to increase.

    Filtering on the batch's minimum value of that column lets the scan skip older pages.
    """
    min_key = df.agg(F.min(keys[-1])).first()[0]
    return anti_join_stored(df, log_df.where(col(keys[-1]) >= lit(min_key)), keys)
