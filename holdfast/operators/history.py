"""Customer history features: 30-day rolling means and the change from the previous charge.

A snapshot's window frame covers its customer's snapshots from 30 days earlier through its own
second, in whole seconds. Snapshots with a null timestamp sort first and form a separate frame.
Means are computed from differences of cumulative integer sums, so they are exact and their cost
does not depend on the frame size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    pmod,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from holdfast.functions.times import MICROS_PER_SECOND
from holdfast.operators.frames import union_all
from holdfast.operators.ordered import with_preceding_aggregates
from holdfast.operators.skew import HotKeyRangePartitioner, fits_broadcast
from holdfast.sources.scratch import materialize

WINDOW_SECONDS = 30 * 24 * 3600

# Maps each rolling mean feature to its source column.
ROLLING_MEANS = {
    "rolling_avg_logins_30d": "num_logins_last_30d",
    "rolling_avg_support_calls": "num_support_calls_3m",
}
HISTORY_FEATURES = (*ROLLING_MEANS, "prev_monthly_charges", "charges_change_pct")
HISTORY_INPUTS = (*ROLLING_MEANS.values(), "monthly_charges")

_UNDATED_SECOND = -(2**60)
# A snapshot expires from the window frame this many seconds after entering it.
_CYCLE_SECONDS = WINDOW_SECONDS + 1
_AGGREGATE_COLUMNS = [
    f"_{kind}_{field}" for field in ROLLING_MEANS.values() for kind in ("sum", "count")
]


def event_second() -> Column:
    """Return the event time in epoch seconds, or a sentinel far in the past if it is null."""
    return coalesce(unix_seconds("event_timestamp"), lit(_UNDATED_SECOND))


def add_history(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Add the four history features to every snapshot, with one shuffle and one sort.

    `events` holds the same rows before parsing and is used to detect hot keys cheaply.
    """
    inputs_df = snapshots.withColumns(
        {"_second": event_second(), **_aggregate_inputs()}
    )
    phase = pmod(event_second(), _CYCLE_SECONDS).alias("phase")
    fraction = pmod(unix_micros("event_timestamp"), MICROS_PER_SECOND).alias("fraction")
    partitioner = HotKeyRangePartitioner.of(
        events, "customer_id", [phase, fraction, "event_id"]
    )
    aggregated_df = (
        _add_skewed_window_aggregates(inputs_df, partitioner)
        if partitioner
        else _add_window_aggregates(inputs_df, ["customer_id"])
    )
    features = _history_features(col("_previous"))
    return aggregated_df.withColumns(features).select(*snapshots.columns, *features)


def _add_window_aggregates(
    df: DataFrame, partition_cols: list[str], forward_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the previous charge and rolling totals per partition; forward-fill `forward_fill_cols`."""
    ordered_window = Window.partitionBy(partition_cols).orderBy(
        "_second", "event_timestamp", "event_id"
    )
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    lookback_cols = {
        name: last(name, ignorenulls=True).over(cumulative_window)
        for name in forward_fill_cols
    }
    lookback_cols["_previous"] = lag("monthly_charges").over(ordered_window)
    rolling_totals = {
        name: _window_total(name, partition_cols) for name in _AGGREGATE_COLUMNS
    }
    return df.withColumns(lookback_cols).withColumns(rolling_totals)


def _add_skewed_window_aggregates(
    df: DataFrame, partitioner: HotKeyRangePartitioner
) -> DataFrame:
    """Apply `_add_window_aggregates` with hot customers distributed across multiple tasks.

    A hot customer's timeline is divided into cycles of one frame length and range-partitioned by
    phase (the offset within a cycle). Both ends of a row's frame then fall in its own partition.
    Between them lie complete segments of the other partitions, whose totals come from a carry-in row.

                      range 1    range 2    range 3
        cycle n - 1   .......... .....##### ##########
        cycle n       ########## #####..... ..........     # the frame of a row in range 2
    """
    partitioned_df = df.withColumn("_lane", partitioner.number())
    with_carry_in_df = union_all(
        [
            partitioned_df,
            _build_carry_in_rows(
                partitioned_df.where(partitioner.is_hot()), partitioner
            ),
        ]
    )
    aggregated_df = _add_window_aggregates(
        with_carry_in_df,
        ["customer_id", "_lane"],
        [f"_other{name}" for name in _AGGREGATE_COLUMNS],
    )
    return aggregated_df.where(isnull("_opens")).withColumns(
        {
            name: col(name) + coalesce(f"_other{name}", lit(0))
            for name in _AGGREGATE_COLUMNS
        }
    )


def _build_carry_in_rows(
    df: DataFrame, partitioner: HotKeyRangePartitioner
) -> DataFrame:
    """Build a leading row per segment with the previous charge and the other partitions' totals.

    A segment is the part of one cycle in one range partition. A second that spans a partition
    boundary is its own segment, so all rows in a segment see the same part of every other partition.
    """
    phase = pmod("_second", _CYCLE_SECONDS)
    range_id = col("_lane")
    lower_phase = partitioner.start_of(range_id)["phase"]
    upper_phase = partitioner.start_of(range_id + 1)["phase"]
    segment_start = when(phase.isin(lower_phase, upper_phase), phase).otherwise(
        coalesce(lower_phase + 1, lit(0))
    )
    segments_df = (
        df.withColumn("_second", col("_second") - phase + segment_start)
        .groupBy("_second", "_lane", "customer_id")
        .agg(
            *[F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS],
            max_by("monthly_charges", struct("event_timestamp", "event_id")).alias(
                "_last"
            ),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("_second", "_lane")
    other_partition_totals = {
        f"_other{name}": _window_total(name, ["customer_id"])
        - _window_total(name, ["customer_id", "_lane"])
        for name in _AGGREGATE_COLUMNS
    }
    carry_in_df = segments_df.withColumns(
        {
            **other_partition_totals,
            "monthly_charges": lag("_last").over(customer_window),
        }
    )
    return carry_in_df.drop("_last", *_AGGREGATE_COLUMNS).withColumn(
        "_opens", lit(True)
    )


def _window_total(col_name: str, partition_cols: list[str]) -> Column:
    window = Window.partitionBy(partition_cols).orderBy("_second")
    cumulative_sum = F.sum(col_name).over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_sum = F.sum(col_name).over(
        window.rangeBetween(Window.unboundedPreceding, -_CYCLE_SECONDS)
    )
    return cumulative_sum - coalesce(expired_sum, lit(0))


def add_history_as_of(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add point-in-time history features, treating each request as a snapshot at `received_at`.

    Only snapshots timestamped at or before that instant contribute; other requests never do.
    """
    requests = materialize(requests)
    deltas_df = _build_window_deltas(snapshots, requests)
    request_rows_df = requests.select(
        "customer_id",
        unix_micros("received_at").alias("_micros"),
        "request_id",
        struct(*requests.columns).alias("_request"),
    )
    # Snapshots have a null request_id, so they sort before requests with the same timestamp.
    timeline_df = union_all([deltas_df, request_rows_df])
    order_cols = ["_micros", "request_id", "event_id"]
    return (
        with_preceding_aggregates(
            timeline_df,
            "customer_id",
            order_cols,
            sums=_AGGREGATE_COLUMNS,
            latest=["_previous"],
        )
        .where(isnotnull("request_id"))
        .select("_request.*", "_previous", *_AGGREGATE_COLUMNS)
        .withColumns(
            {
                name: col(name) + row_value
                for name, row_value in _aggregate_inputs().items()
            }
        )
        .withColumns(_history_features(col("_previous.monthly_charges")))
        .fillna(0.0, list(HISTORY_FEATURES))
        .select(*requests.columns, *HISTORY_FEATURES)
    )


def _build_window_deltas(snapshots: DataFrame, requests: DataFrame) -> DataFrame:
    """Return deltas for the snapshots relevant to `requests`: positive on entry, negative on expiry.

    A snapshot that expires before the first request only supplies a candidate previous charge.
    """
    received_micros = unix_micros("received_at")
    min_received, max_received = map(
        lit, requests.agg(F.min(received_micros), F.max(received_micros)).first()
    )
    enters_at = unix_micros("event_timestamp")
    expires_at = (event_second() + _CYCLE_SECONDS) * MICROS_PER_SECOND
    customer_ids_df = requests.select("customer_id")
    if fits_broadcast(customer_ids_df):
        snapshots = snapshots.join(
            broadcast(customer_ids_df), "customer_id", "left_semi"
        )
    signs = when(expires_at <= min_received, lit([0])).otherwise(lit([1, -1]))
    is_expiry = col("_sign") < 0
    return (
        snapshots.where(enters_at <= max_received)
        .withColumn("_sign", explode(signs))
        .select(
            "customer_id",
            "event_id",
            when(is_expiry, expires_at).otherwise(enters_at).alias("_micros"),
            # Wrap the charge in a struct so that a null still counts as the previous value.
            when(~is_expiry, struct("monthly_charges")).alias("_previous"),
            *[
                (row_value * col("_sign")).alias(name)
                for name, row_value in _aggregate_inputs().items()
            ],
        )
    )


def _aggregate_inputs() -> dict[str, Column]:
    inputs = {}
    for field in ROLLING_MEANS.values():
        inputs[f"_sum_{field}"] = coalesce(field, lit(0).cast("long"))
        inputs[f"_count_{field}"] = isnotnull(field).cast("long")
    return inputs


def _history_features(previous_charge: Column) -> dict[str, Column]:
    return {
        **{
            name: try_divide(f"_sum_{field}", f"_count_{field}")
            for name, field in ROLLING_MEANS.items()
        },
        "prev_monthly_charges": previous_charge,
        "charges_change_pct": try_divide(
            col("monthly_charges") - previous_charge, previous_charge + 1
        ),
    }
