"""Fit and apply probability calibration using exact isotonic regression of churn on model margins.

A calibration is a step function stored as a table. Each step spans from its `margin` to the next
step's, and its value is the churn rate of its rows. The rates are strictly increasing, so they are
distinct fractions whose denominators sum to the row count n, which limits the table to about
n^(2/3) steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, isnotnull, lit, when

from holdfast.operators.frames import union_all
from holdfast.operators.ordered import with_preceding_aggregates
from holdfast.operators.skew import fits_broadcast, get_shuffle_parallelism
from holdfast.schema import DOUBLE, LABEL, LONG, record
from holdfast.session import broadcast_with_package
from holdfast.sources.scratch import materialize

STEPS_SCHEMA = record(margin=DOUBLE, churned_rows=LONG, rows=LONG)
CALIBRATED_COLUMN = "calibrated_probability"

_RANGES_PER_MERGE = 32


def fit_isotonic_steps(scored: DataFrame) -> DataFrame:
    """Fit isotonic steps to rows with a `margin` and a binary label. Empty input yields no steps.

    Adjacent violators can be pooled in any order, so each range partition is pooled independently
    and only the remaining steps are merged with those of neighbouring partitions.
    """

    def pool_adjacent_violators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pooled = []
        for batch in batches:
            for margin, churned, total in zip(*batch.to_pydict().values()):
                while pooled and pooled[-1][1] * total >= churned * pooled[-1][2]:
                    margin, prev_churned, prev_total = pooled.pop()
                    churned = churned + prev_churned
                    total = total + prev_total
                pooled.append((margin, churned, total))
        if pooled:
            yield pa.record_batch(list(zip(*pooled)), schema=batch.schema)

    counts = (
        scored.groupBy("margin").agg(F.sum(LABEL), count("*")).toDF(*STEPS_SCHEMA.names)
    )
    steps = materialize(counts)
    num_partitions = get_shuffle_parallelism(scored.sparkSession)
    while True:
        sorted_steps = steps.repartitionByRange(
            num_partitions, "margin"
        ).sortWithinPartitions("margin")
        steps = materialize(
            sorted_steps.mapInArrow(pool_adjacent_violators, STEPS_SCHEMA)
        )
        if num_partitions == 1:
            return steps
        num_partitions = math.ceil(num_partitions / _RANGES_PER_MERGE)


def with_calibrated_probability(df: DataFrame, steps: DataFrame, key: str) -> DataFrame:
    """Add the calibrated probability for each `margin`, clipping low margins to the first step.

    `key` must uniquely identify a row. The result is null if the margin is null or `steps` is empty.
    """
    rates = steps.select(
        "margin", (col("churned_rows") / col("rows")).alias(CALIBRATED_COLUMN)
    )
    min_rate = lit(rates.agg(F.min(CALIBRATED_COLUMN)).first()[0]).cast("double")
    calibrated = (
        _calibrate_by_binary_search(df, rates)
        if fits_broadcast(rates)
        else _calibrate_by_asof_join(df, rates, key)
    )
    probability = when(isnotnull("margin"), coalesce(CALIBRATED_COLUMN, min_rate))
    return calibrated.withColumn(CALIBRATED_COLUMN, probability)


def _calibrate_by_binary_search(df: DataFrame, rates: DataFrame) -> DataFrame:
    broadcast_rates = broadcast_with_package(
        df.sparkSession, rates.toArrow().sort_by("margin")
    )

    @arrow_udf("double")
    def lookup_rate(margins: pa.Array) -> pa.Array:
        step_starts, step_rates = (
            column.combine_chunks() for column in broadcast_rates.value.columns
        )
        insertion_idx = np.searchsorted(
            step_starts, margins.to_numpy(zero_copy_only=False), side="right"
        )
        return step_rates.take(pa.array(insertion_idx - 1, mask=insertion_idx == 0))

    return df.withColumn(CALIBRATED_COLUMN, lookup_rate("margin"))


def _calibrate_by_asof_join(df: DataFrame, rates: DataFrame, key: str) -> DataFrame:
    """Look up rates with a bucketed as-of join. Steps have null keys, so they sort first on ties."""
    combined = union_all([df, rates]).withColumn("_line", lit(0))
    filled = with_preceding_aggregates(
        combined, "_line", ["margin", key], latest=[CALIBRATED_COLUMN]
    )
    return filled.where(isnotnull(key)).drop("_line")
