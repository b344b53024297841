"""Row numbers and running aggregates over groups of any size.

A window function processes each group in a single task. These operators range-partition large
groups instead: each partition is processed independently, seeded with a summary of the preceding ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from holdfast.operators.frames import from_records, union_all
from holdfast.operators.skew import HotKeyRangePartitioner
from holdfast.schema import INT, LONG, record
from holdfast.sources.scratch import materialize


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by `order_cols`, which must have no ties.

    The sorted partitions are materialized because recomputing them could change the range
    boundaries. Only one row per partition is collected and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols))
    partition_stats = (
        indexed_df.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets.append({"_slice": partition_id, "_shift": next_row_number - min_row_id})
        next_row_number += row_count
    offsets_df = from_records(df.sparkSession, offsets, record(_slice=INT, _shift=LONG))
    return indexed_df.join(broadcast(offsets_df), "_slice").select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def with_band(
    df: DataFrame, value: Column, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of distinct finite `boundaries` at or below `value`."""
    edges = sorted(
        {float(boundary) for boundary in boundaries if math.isfinite(boundary)}
    )
    if not edges:
        return df.withColumn(output_col, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *edges, math.inf],
        inputCol="_banded",
        outputCol=output_col,
        handleInvalid="keep",
    )
    # Adding 0.0 normalizes -0.0 to 0.0; Bucketizer's binary search treats them as different values.
    bucketed_df = bucketizer.transform(df.withColumn("_banded", value + lit(0.0)))
    return bucketed_df.withColumn(output_col, col(output_col).cast("int")).drop(
        "_banded"
    )


def with_preceding_aggregates(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    sums: Sequence[str] = (),
    latest: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Replace columns with aggregates over the preceding rows of the same key.

    Columns in `sums` become running totals, and those in `latest` the last non-null value. Applied
    to a union of two tables, this implements an as-of join without generating row pairs.
    `order_cols` must have no ties, because a hot key cannot be split between tied rows.
    """
    direction, last_by = (desc, min_by) if descending else (asc, max_by)

    def build_window_aggregates(
        partition_cols: list[str], *sort_exprs: Column
    ) -> dict[str, Column]:
        window = Window.partitionBy(partition_cols).orderBy(*sort_exprs)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{
                name: coalesce(F.sum(name).over(preceding_window), lit(0))
                for name in sums
            },
            **{
                name: last(name, ignorenulls=True).over(preceding_window)
                for name in latest
            },
        }

    df = materialize(df)
    partitioner = HotKeyRangePartitioner.of(df, key_col, order_cols)
    if partitioner is None:
        return df.withColumns(
            build_window_aggregates([key_col], *map(direction, order_cols))
        )

    partitioned_df = df.withColumn("_lane", partitioner.number())
    partition_aggs_df = (
        partitioned_df.where(partitioner.is_hot())
        .groupBy("_lane", key_col)
        .agg(
            *[F.sum(name).alias(name) for name in sums],
            *[
                last_by(name, when(isnotnull(name), struct(*order_cols))).alias(name)
                for name in latest
            ],
        )
    )
    carry_in_df = partition_aggs_df.withColumns(
        {**build_window_aggregates([key_col], direction("_lane")), "_opens": lit(True)}
    )
    return (
        union_all([partitioned_df, carry_in_df])
        .withColumns(
            build_window_aggregates(
                [key_col, "_lane"], desc("_opens"), *map(direction, order_cols)
            )
        )
        .where(isnull("_opens"))
        .select(df.columns)
    )
