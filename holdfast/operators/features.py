"""Build the model-ready feature table from raw events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, desc, isnull, lag, lit

from holdfast.functions.signals import (
    category_codes,
    derived_feature_columns,
    feature_vector,
    first_match,
)
from holdfast.functions.times import floor_div, timestamp_literal
from holdfast.operators.frames import last_per_key
from holdfast.operators.history import (
    WINDOW_SECONDS,
    HISTORY_FEATURES,
    add_history,
    event_second,
)
from holdfast.operators.skew import fits_broadcast, possibly_in
from holdfast.operators.snapshots import extract_snapshots
from holdfast.schema import ATTRIBUTES, FEATURE_TABLE_SCHEMA, LABEL
from holdfast.sources.scratch import materialize

# Snapshots with values outside these inclusive ranges are excluded as invalid.
VALID_CHARGES_RANGE = (5, 500)
VALID_TENURE_RANGE = (0, 120)
VALID_SUPPORT_CALLS_RANGE = (0, 50)

_EVENT_COLUMNS = ("event_id", "customer_id", "event_timestamp", "payload")
_SECONDS_PER_DAY = 24 * 3600


def exclusion_reason(needs_label: bool = True) -> Column:
    """Return the reason a snapshot is excluded from the feature table, or null if it is valid."""
    support_calls = col("num_support_calls_3m")
    return first_match(
        {
            "no_label": isnull(LABEL) & lit(needs_label),
            "no_tenure": isnull("tenure_months"),
            "no_charges": isnull("monthly_charges"),
            "charges_range": ~col("monthly_charges").between(*VALID_CHARGES_RANGE),
            "tenure_range": ~col("tenure_months").between(*VALID_TENURE_RANGE),
            "calls_range": support_calls.isNull()
            | ~support_calls.between(*VALID_SUPPORT_CALLS_RANGE),
        }
    )


def build_features_without_history(events: DataFrame) -> DataFrame:
    """Build feature rows without the four history columns, which avoids a shuffle."""
    return _clean_and_derive(_encode_snapshots(events, keep=ATTRIBUTES))


def build_features(
    events: DataFrame, extra: Sequence[str] = (), needs_label: bool = True
) -> DataFrame:
    """Build the feature table, with one row per valid event.

    `extra` names additional event columns, payload fields or derived features to include. History
    is computed before filtering, so excluded snapshots still contribute to rolling averages.
    Set `needs_label` to False for rows that will only be scored.
    """
    passthrough_cols = [name for name in extra if name in events.columns]
    features = _build_all_features(
        events.select(*_EVENT_COLUMNS, *passthrough_cols), needs_label, keep=extra
    )
    return features.select(*FEATURE_TABLE_SCHEMA.names, *extra)


def materialize_snapshots(events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Parse and materialize events with `extra` columns for reuse by `build_features_from_snapshots`."""
    return materialize(_encode_snapshots(events.select(*_EVENT_COLUMNS, *extra)))


def build_features_from_snapshots(
    snapshots: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Build features for a subset of `materialize_snapshots` output, using only its own history."""
    return _with_features(snapshots, snapshots).select(
        *FEATURE_TABLE_SCHEMA.names, *extra
    )


def build_features_since(events: DataFrame, since: datetime) -> DataFrame:
    """Build features from `since` on, parsing only one event per customer before the lookback window."""
    event_time = col("event_timestamp")
    events = events.select(*_EVENT_COLUMNS)
    in_window = event_time >= timestamp_literal(
        since - timedelta(seconds=WINDOW_SECONDS + 1)
    )
    earlier = events.where(~in_window | event_time.isNull())
    previous = materialize(
        last_per_key(earlier, ["customer_id"], ["event_timestamp", "event_id"])
    )
    return build_features(events.where(in_window).union(previous)).where(
        event_time >= timestamp_literal(since)
    )


def build_affected_features(
    new_events: DataFrame, events: DataFrame, needs_label: bool = True
) -> DataFrame:
    """Rebuild features for the customer-days that `new_events`, a subset of `events`, can affect.

    A new event affects the following 30 days and the next snapshot, regardless of the gap. Those
    rows in turn need the same lookback. Events with null timestamps are grouped as a separate day.
    `events` is scanned twice: for customer IDs and timestamps, then for the required days' payloads.
    """
    day = floor_div(event_second(), _SECONDS_PER_DAY)
    changed_days = materialize(
        new_events.select("customer_id", day.alias("_day")).distinct()
    )
    event_days = events.select("customer_id", day.alias("_day"))
    if fits_broadcast(changed_days):
        event_days = event_days.join(
            broadcast(changed_days.drop("_day")), "customer_id", "left_semi"
        )
    else:
        event_days = possibly_in(event_days, changed_days, ["customer_id"])
    customer_days = (
        event_days.withColumn("_touched", lit(False))
        .union(changed_days.withColumn("_touched", lit(True)))
        .groupBy("customer_id", "_day")
        .agg(F.max("_touched").alias("_touched"))
    )
    required_days = materialize(
        customer_days.withColumn("_affected", _is_affected_by("_touched", asc("_day")))
        .withColumn("_needed", _is_affected_by("_affected", desc("_day")))
        .where("_needed")
        .select("customer_id", "_day", "_affected")
    )
    events_with_day = events.select(*_EVENT_COLUMNS, day.alias("_day"))
    if fits_broadcast(required_days):
        required_days = broadcast(required_days)
    else:
        events_with_day = possibly_in(
            events_with_day, required_days, ["customer_id", "_day"]
        )
    snapshots = materialize_snapshots(
        events_with_day.join(required_days, ["customer_id", "_day"]), ["_affected"]
    )
    features = _with_features(snapshots, snapshots, needs_label)
    return features.where("_affected").select(FEATURE_TABLE_SCHEMA.names)


def _is_affected_by(flag_col: str, order_col: Column) -> Column:
    """Check whether `flag_col` is set within the trailing window or on the preceding row."""
    customer_window = Window.partitionBy("customer_id").orderBy(order_col)
    trailing_window = customer_window.rangeBetween(
        -WINDOW_SECONDS // _SECONDS_PER_DAY, 0
    )
    return F.max(flag_col).over(trailing_window) | lag(flag_col, default=False).over(
        customer_window
    )


def _encode_snapshots(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    unused_cols = [name for name in ATTRIBUTES if name not in keep]
    return extract_snapshots(events).withColumns(category_codes()).drop(*unused_cols)


def _clean_and_derive(snapshots: DataFrame, needs_label: bool = True) -> DataFrame:
    return snapshots.where(exclusion_reason(needs_label).isNull()).withColumns(
        derived_feature_columns()
    )


def _build_all_features(
    events: DataFrame, needs_label: bool, keep: Sequence[str] = ()
) -> DataFrame:
    return _with_features(_encode_snapshots(events, keep), events, needs_label)


def _with_features(
    snapshots: DataFrame, events: DataFrame, needs_label: bool = True
) -> DataFrame:
    with_history = add_history(snapshots, events)
    return _clean_and_derive(
        with_history.fillna(0.0, list(HISTORY_FEATURES)), needs_label
    )


def is_labelled() -> Column:
    return col(LABEL).isin(0, 1)


def to_training_matrix(features: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return labelled rows as `event_id`, a `features` array, the label and any `extra` columns."""
    return features.where(is_labelled()).select(
        "event_id", feature_vector().alias("features"), LABEL, *extra
    )


def latest_per_customer(features: DataFrame) -> DataFrame:
    """Return each customer's latest feature row, with their total row count as `snapshot_count`."""
    return last_per_key(
        features,
        ["customer_id"],
        ["event_timestamp", "event_id"],
        snapshot_count=count("*"),
    )
