"""Queries for feature, request and score drift, and for scoring service health."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from holdfast.operators import drift, monitoring
from holdfast.operators.features import (
    build_features_since,
    build_features_without_history,
)
from holdfast.operators.frames import from_records
from holdfast.operators.snapshots import extract_snapshots
from holdfast.plans.drift import DriftResult, check_drift
from holdfast.plans.nightly import Report
from holdfast.plans.promotion import gate
from holdfast.queries import AS_OF
from holdfast.queries.features import create_feature_store
from holdfast.schema import DOUBLE, FEATURES, LABEL, STRING, record
from holdfast.sources.folder import read_raw_events, read_table
from holdfast.sources.registry import Registry
from holdfast.sources.scratch import new_scratch_path
from holdfast.streaming import monitoring as streams
from holdfast.streaming.runner import await_termination, in_parts, replay_as_stream

FIRST_NIGHTLY_RUN_DATE = date(2024, 1, 1)


def _load_monitored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features_without_history(read_raw_events(spark, data_dir))


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _replay_prediction_log(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return replay_as_stream(
        in_parts(_read_prediction_log(spark, data_dir), unix_micros("logged_at"))
    )


def drift_period_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the input rows of a drift check with their period and monitored features."""
    period_df = drift.in_periods(_load_monitored_features(spark, data_dir), as_of)
    return period_df.select(
        "period", "event_id", "event_timestamp", *drift.MONITORED_FEATURES
    )


def drift_histograms(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Bucket the monitored features into ten equal-width bins for the recent and baseline periods."""
    return drift.histogram_bins(
        drift.period_histograms(_load_monitored_features(spark, data_dir), as_of)
    )


def drift_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the last 7 days of stored features with the preceding 30 days, and alert on drift."""
    return check_drift(
        create_feature_store(read_raw_events(spark, data_dir)), as_of
    ).table


def drift_baseline_edges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute PSI for all model inputs on baseline bin edges, which also detects location shifts."""
    features = build_features_since(
        read_raw_events(spark, data_dir), drift.baseline_start(as_of)
    )
    drift_df = drift.feature_drift(features, as_of, FEATURES, baseline_edges=True)
    return drift_df.select("feature", "psi", "drifted")


def drift_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_NIGHTLY_RUN_DATE,
    last: date = AS_OF.date(),
) -> DataFrame:
    """Backfill the nightly drift checks, using only the data ingested as of each run."""
    return drift.nightly_drift(_load_monitored_features(spark, data_dir), first, last)


def request_drift_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Monitor the request stream for daily drift from the baseline, restarting halfway."""
    work_dir = new_scratch_path(spark, "request-drift")
    drift_table = streams.request_drift_table(spark, f"{work_dir}/table")
    baseline = streams.compute_baseline_histograms(
        _load_monitored_features(spark, data_dir), as_of
    )
    requests = read_table(spark, data_dir, "scoring_requests")
    for stream in replay_as_stream(in_parts(requests, unix_micros("received_at"))):
        await_termination(
            streams.start_request_drift(
                stream, baseline, drift_table, f"{work_dir}/progress"
            )
        )
    return drift_table.read()


def score_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure drift in each serving model's predicted probabilities, without requiring labels."""
    successful_calls = monitoring.filter_successful_calls(
        _read_prediction_log(spark, data_dir), "churn_probability"
    )
    deduplicated_calls = monitoring.deduplicate_calls(
        successful_calls, "logged_at", "model_version", "churn_probability"
    )
    return drift.probability_drift(deduplicated_calls, as_of)


def retraining_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the nightly report for the latest model version, without training or promoting."""
    registry = Registry(spark, data_dir)
    drift_df = drift.feature_drift(_load_monitored_features(spark, data_dir), as_of)
    report = Report(
        as_of, gate(registry, registry.newest_version()), DriftResult.of(drift_df)
    )
    report.write(spark, new_scratch_path(spark, "reports"))
    psi = {f"psi_{feature}": value for feature, value in report.drift.psi.items()}
    row = {
        "report_time": report.time,
        "decision": report.gate.decision,
        **report.gate._asdict(),
    }
    schema = record(
        report_time=STRING,
        new_auc=DOUBLE,
        prod_auc=DOUBLE,
        decision=STRING,
        **dict.fromkeys(psi, DOUBLE),
    )
    return from_records(spark, [row | psi], schema)


def serving_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scoring service's counters and its probability and latency histograms."""
    return monitoring.service_metrics(_read_prediction_log(spark, data_dir))


def serving_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prediction stream into hourly metrics per model, restarting halfway."""
    work_dir = new_scratch_path(spark, "hourly")
    totals_table = streams.hourly_totals_table(spark, f"{work_dir}/table")
    for stream in _replay_prediction_log(spark, data_dir):
        await_termination(
            streams.start_hourly_totals(stream, totals_table, f"{work_dir}/progress")
        )
    return monitoring.hourly_metrics(totals_table.read())


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per day and model."""
    return monitoring.daily_latency(_read_prediction_log(spark, data_dir))


def high_risk_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of high-risk customers, per day and over the trailing 30 days."""
    return monitoring.high_risk_reach(_read_prediction_log(spark, data_dir))


def customer_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's current risk tier from the prediction stream, restarting halfway."""
    work_dir = new_scratch_path(spark, "customer-risk")
    risk_table = streams.customer_risk_table(spark, f"{work_dir}/table")
    for stream in _replay_prediction_log(spark, data_dir):
        await_termination(
            streams.start_customer_risk(stream, risk_table, f"{work_dir}/progress")
        )
    return risk_table.read()


def risk_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn observed after live predictions, by risk tier."""
    snapshots = extract_snapshots(read_raw_events(spark, data_dir), [LABEL])
    return monitoring.tier_outcomes(_read_prediction_log(spark, data_dir), snapshots)
