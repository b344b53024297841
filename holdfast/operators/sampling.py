"""Deterministic stratified splits and folds, and random samples, with exact sizes.

Each class is ordered by a hash of the row key and split at exact counts. Only the boundary rows
are looked up; every row is then assigned by comparing it with them, which avoids sorting or
shuffling the full dataset. The input is scanned several times and should be materialized.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from holdfast.functions.draws import DEFAULT_SEED, uniform
from holdfast.operators.frames import from_records
from holdfast.operators.skew import join_lookup
from holdfast.schema import INT, LABEL, LONG, record
from holdfast.sources.scratch import materialize

SPLITS = ("test", "validation", "train")
FOLDS = 5
EXPLANATION_ROWS = 500

_MAX_BUCKETS = 65_536
_SHORTLIST_FACTOR = 4


def split_sizes(rows: int) -> list[int]:
    """Return the split sizes: 20% for test and 25% of the rest for validation, both rounded up."""
    test_size = -(-rows // 5)
    validation_size = -(-(rows - test_size) // 4)
    return [test_size, validation_size, rows - test_size - validation_size]


def compute_fold_sizes(rows: int, num_folds: int) -> list[int]:
    """Return near-equal fold sizes, distributing the remainder over the first folds."""
    return [rows // num_folds + (fold < rows % num_folds) for fold in range(num_folds)]


def with_split(
    rows: DataFrame, key: str = "event_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split`: 60% train, 20% validation and 20% test, stratified by label."""
    split_index = _assign_stratified_groups(
        rows, key, uniform(key, "split", seed), split_sizes
    )
    return rows.withColumn("split", lit(list(SPLITS))[split_index])


def with_folds(
    rows: DataFrame,
    key: str = "event_id",
    num_folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a 1-based `fold_no`, stratified by label."""
    fold_index = _assign_stratified_groups(
        rows,
        key,
        uniform(key, "fold", seed),
        lambda size: compute_fold_sizes(size, num_folds),
    )
    return rows.withColumn("fold_no", fold_index + 1)


def assign_by_customer(
    rows: DataFrame, assign_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Apply `with_split` or `with_folds` at customer level, stratified by each customer's max label."""
    customers_df = materialize(
        rows.groupBy("customer_id").agg(F.max(LABEL).alias(LABEL))
    )
    return join_lookup(
        rows, assign_fn(customers_df, "customer_id").drop(LABEL), "customer_id"
    )


def draw_sample(
    rows: DataFrame,
    size: int = EXPLANATION_ROWS,
    key: str = "event_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `size` rows without replacement (all rows if fewer) and add `sample_no`."""
    randomized_df = rows.select(
        uniform(key, "sample", seed).alias("_draw"), key, *rows.drop(key).columns
    )
    # Pre-filter so that each task does not send its own top `size` rows to the final merge task.
    prefiltered_df = randomized_df.where(
        col("_draw") * rows.count() < _SHORTLIST_FACTOR * size
    )
    candidates_df = prefiltered_df if prefiltered_df.count() >= size else randomized_df
    sample_df = candidates_df.orderBy("_draw", key).limit(size)
    sorted_sample_df = sample_df.agg(
        sort_array(collect_list(struct("*"))).alias("rows")
    )
    return (
        sorted_sample_df.select(posexplode("rows").alias("place", "row"))
        .select((col("place") + 1).alias("sample_no"), "row.*")
        .select("sample_no", *rows.columns)
    )


def summarize_splits(rows: DataFrame) -> DataFrame:
    """Return the row count and churn rate of each split."""
    return rows.groupBy("split").agg(
        F.count("*").alias("row_count"),
        F.sum(LABEL).alias("churned_rows"),
        avg(LABEL).alias("churn_rate"),
    )


def _assign_stratified_groups(
    rows: DataFrame,
    key: str,
    random_value: Column,
    group_sizes_fn: Callable[[int], Sequence[int]],
) -> Column:
    """Return each row's 0-based group index, splitting each class in `random_value` order."""
    num_buckets = min(max(math.isqrt(rows.count()), 1), _MAX_BUCKETS)
    bucketed_df = rows.select(
        LABEL,
        key,
        random_value.alias("draw"),
        floor(random_value * num_buckets).alias("bucket"),
    )
    histograms = defaultdict(list)
    for label, bucket, count in sorted(
        bucketed_df.groupBy(LABEL, "bucket").count().collect()
    ):
        histograms[label].append((bucket, count))

    boundaries = []
    for label, histogram in histograms.items():
        group_starts = list(
            accumulate(group_sizes_fn(sum(count for _, count in histogram)))
        )
        bucket_offset = 0
        for bucket, count in histogram:
            ranks = [
                start - bucket_offset + 1
                for start in group_starts
                if 0 <= start - bucket_offset < count
            ]
            boundaries += [
                {LABEL: label, "bucket": bucket, "place": rank} for rank in ranks
            ]
            bucket_offset += count

    bucket_window = Window.partitionBy(LABEL, "bucket").orderBy("draw", key)
    boundaries_df = from_records(
        rows.sparkSession, boundaries, record(churned=INT, bucket=LONG, place=INT)
    )
    boundary_rows_df = (
        bucketed_df.where(
            col("bucket").isin([boundary["bucket"] for boundary in boundaries])
        )
        .withColumn("place", row_number().over(bucket_window))
        .join(broadcast(boundaries_df), boundaries_df.columns)
    )
    group_index = lit(0)
    for boundary_row in boundary_rows_df.collect():
        is_at_or_after = struct(random_value, key) >= struct(
            lit(boundary_row.draw), lit(boundary_row[key]).alias(key)
        )
        group_index += ((col(LABEL) == boundary_row[LABEL]) & is_at_or_after).cast(
            "int"
        )
    return group_index
