"""Monitoring tables updated incrementally from the prediction and request streams."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.signals import derived_feature_columns
from holdfast.functions.times import from_micros, utc_date
from holdfast.operators.drift import (
    MONITORED_FEATURES,
    drift_from_baseline,
    period_histograms,
)
from holdfast.operators.frames import materialize_in_memory
from holdfast.operators.monitoring import (
    HOUR_KEY,
    current_risk,
    hourly_totals,
    merge_hourly_totals,
)
from holdfast.operators.requests import filter_valid_requests
from holdfast.operators.skew import anti_join_stored
from holdfast.schema import BOOLEAN, DATE, DOUBLE, LONG, STRING, TIMESTAMP, record
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import AppendTable, VersionedTable
from holdfast.streaming.runner import for_each_batch, start

_HOURLY_TOTALS_SCHEMA = record(
    hour_start=TIMESTAMP,
    model_version=STRING,
    call_count=LONG,
    success_count=LONG,
    error_count=LONG,
    invalid_count=LONG,
    high_risk_count=LONG,
    probability_count=LONG,
    probability_sum=DOUBLE,
    latency_count=LONG,
    latency_sum_ms=DOUBLE,
    max_latency_ms=DOUBLE,
)
_COUNTED_CALLS_SCHEMA = record(prediction_id=LONG, logged_at=TIMESTAMP, counted_in=LONG)
_CUSTOMER_RISK_SCHEMA = record(
    customer_id=STRING,
    prediction_id=LONG,
    logged_at=TIMESTAMP,
    model_version=STRING,
    churn_probability=DOUBLE,
    risk_tier=STRING,
)
_REQUEST_DRIFT_SCHEMA = record(
    request_date=DATE, feature=STRING, request_count=LONG, psi=DOUBLE, drifted=BOOLEAN
)


def hourly_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, _HOURLY_TOTALS_SCHEMA, key=HOUR_KEY)


def customer_risk_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, _CUSTOMER_RISK_SCHEMA, key=["customer_id"])


def request_drift_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, _REQUEST_DRIFT_SCHEMA, key=["request_date", "feature"]
    )


def start_hourly_totals(
    log: DataFrame,
    totals: VersionedTable,
    progress_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate calls by hour, counting each exactly once despite late or duplicate log records."""
    writer = for_each_batch(
        log, lambda batch_df: update_hourly_totals(batch_df, totals)
    )
    return start(writer, progress_dir, interval)


def update_hourly_totals(log_df: DataFrame, totals: VersionedTable) -> None:
    """Merge calls that have not been counted yet into the hourly totals.

    Counted ids are tracked in a table rather than in streaming state, and are read only from the
    batch's earliest timestamp onward. Each id is tagged with the totals version that includes it
    and is treated as counted only once that version is committed, so a batch that fails between
    the two writes is counted in full on retry.
    """
    min_logged_at_micros = log_df.agg(unix_micros(F.min("logged_at"))).first()[0]
    if min_logged_at_micros is None:
        return
    version = totals.version()
    counted_table = AppendTable(
        totals.spark, f"{totals.path}/counted", _COUNTED_CALLS_SCHEMA, "logged_at"
    )
    counted_df = counted_table.read(since=from_micros(min_logged_at_micros)).where(
        col("counted_in") <= version
    )
    new_calls_df = materialize(
        anti_join_stored(log_df.distinct(), counted_df, ["prediction_id"])
    )
    counted_table.append(
        new_calls_df.withColumn("counted_in", lit(version + 1).cast("long"))
    )
    batch_totals_df = hourly_totals(new_calls_df)
    existing_totals_df = totals.read().join(
        batch_totals_df, list(HOUR_KEY), "left_semi"
    )
    totals.upsert(merge_hourly_totals(existing_totals_df.unionByName(batch_totals_df)))


def start_customer_risk(
    log: DataFrame,
    table: VersionedTable,
    progress_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each customer's latest prediction and risk tier. State is one row per customer."""
    return start(
        for_each_batch(current_risk(log), table.upsert), progress_dir, interval
    )


def compute_baseline_histograms(features_df: DataFrame, as_of: datetime) -> DataFrame:
    """Materialize the monitored features' baseline histograms to avoid recomputing per batch."""
    baseline = (
        period_histograms(features_df, as_of)
        .where("period = 'baseline'")
        .drop("period")
    )
    return materialize_in_memory(baseline, len(MONITORED_FEATURES), "the baseline")


def start_request_drift(
    requests: DataFrame,
    baseline: DataFrame,
    table: VersionedTable,
    progress_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the daily PSI of valid requests against a `compute_baseline_histograms` baseline.

    Streaming state holds counts per baseline bin, so a new baseline requires a new `progress_dir`.
    """
    features_df = filter_valid_requests(requests).withColumns(
        {**derived_feature_columns(), "request_date": utc_date("received_at")}
    )
    drift_df = drift_from_baseline(features_df, "request_date", baseline)
    daily_drift_df = drift_df.withColumnRenamed("row_count", "request_count")
    return start(for_each_batch(daily_drift_df, table.upsert), progress_dir, interval)
