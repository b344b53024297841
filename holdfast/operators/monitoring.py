"""Traffic, latency, risk and outcome metrics from the scoring service's prediction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from holdfast.functions.risk import HIGH_RISK_THRESHOLD, risk_tier
from holdfast.functions.times import utc_date, utc_hour_start
from holdfast.operators.features import is_labelled
from holdfast.operators.frames import from_names, last_per_key, union_all
from holdfast.operators.ordered import with_preceding_aggregates
from holdfast.schema import LABEL

STATUSES = ("success", "error", "invalid")

# The upper bounds of the cumulative histogram buckets; latency is in seconds.
PROBABILITY_BUCKETS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
LATENCY_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0)

REACH_WINDOW_DAYS = 30
HOUR_KEY = ("hour_start", "model_version")

_PERCENTILE_ACCURACY = 10_000
# 2**15 HyperLogLog registers, for a standard error of about 0.6%.
_SKETCH_BITS = 15


def deduplicate_calls(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per call. Redelivered log records are exact duplicates, so `distinct` suffices."""
    return log_df.select("prediction_id", *columns).distinct()


def filter_successful_calls(log_df: DataFrame, *required_cols: str) -> DataFrame:
    """Return log records of successful calls with no nulls in `required_cols`."""
    return log_df.where(col("status") == "success").dropna(subset=list(required_cols))


def service_metrics(log_df: DataFrame) -> DataFrame:
    """Deduplicate the prediction log and compute its `call_metrics`."""
    return call_metrics(
        deduplicate_calls(log_df, "status", "churn_probability", "latency_ms")
    )


def call_metrics(calls: DataFrame) -> DataFrame:
    """Compute call counters, plus cumulative probability and latency histograms of successful calls."""
    probability = col("churn_probability")
    latency_seconds = col("latency_ms") / 1000
    success_metrics = [
        *_histogram_entries("probability", probability, PROBABILITY_BUCKETS),
        *_histogram_entries("latency", latency_seconds, LATENCY_BUCKETS),
        _metric_entry(
            "high_risk", "total", count_if(probability > HIGH_RISK_THRESHOLD)
        ),
    ]
    # This placeholder is not counted as a call. It ensures that empty histograms are still reported.
    placeholder_df = from_names(calls.sparkSession, "status", ["success"])
    request_counter = _metric_entry("requests", col("status"), count("prediction_id"))
    entries = array(request_counter, *success_metrics).alias("entries")
    return (
        union_all([calls, placeholder_df])
        .groupBy("status")
        .agg(entries)
        .select("status", inline("entries"))
        .where("if(metric = 'requests', metric_value > 0, status = 'success')")
        .drop("status")
    )


def _histogram_entries(
    name: str, value: Column, bounds: tuple[float, ...]
) -> list[Column]:
    return [
        *[
            _metric_entry(f"{name}_bucket", str(bound), count_if(value <= bound))
            for bound in bounds
        ],
        _metric_entry(f"{name}_bucket", "+Inf", count(value)),
        _metric_entry(f"{name}_sum", "total", coalesce(F.sum(value), lit(0))),
        _metric_entry(f"{name}_count", "total", count(value)),
    ]


def _metric_entry(metric: str, label: Column | str, value: Column) -> Column:
    return struct(
        lit(metric).alias("metric"),
        lit(label).alias("label"),
        value.cast("double").alias("metric_value"),
    )


def daily_latency(log_df: DataFrame) -> DataFrame:
    """Compute p50, p95 and p99 latency per day and model, with a rank error of at most 0.01%."""
    calls = deduplicate_calls(
        filter_successful_calls(log_df, "latency_ms"),
        "logged_at",
        "model_version",
        "latency_ms",
    )
    daily_df = calls.groupBy(
        utc_date("logged_at").alias("log_date"), "model_version"
    ).agg(
        count("*").alias("call_count"),
        percentile_approx("latency_ms", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias(
            "at"
        ),
    )
    percentile_cols = ("p50_ms", "p95_ms", "p99_ms")
    return daily_df.withColumns(
        {name: col("at")[i] for i, name in enumerate(percentile_cols)}
    ).drop("at")


def high_risk_reach(log_df: DataFrame) -> DataFrame:
    """Estimate distinct high-risk customers per day and over the trailing 30 days.

    One HyperLogLog sketch is built per day, and the trailing count merges the daily sketches.
    """
    is_high_risk = col("churn_probability") > HIGH_RISK_THRESHOLD
    high_risk_df = filter_successful_calls(log_df, "customer_id").where(is_high_risk)
    daily_df = (
        deduplicate_calls(high_risk_df, "logged_at", "customer_id")
        .groupBy(utc_date("logged_at").alias("day"))
        .agg(
            count("*").alias("calls"),
            hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    window_end_date = explode(sequence("day", date_add("day", REACH_WINDOW_DAYS - 1)))
    is_same_day = col("day") == col("log_date")
    return (
        daily_df.withColumn("log_date", window_end_date)
        .groupBy("log_date")
        .agg(
            F.max(when(is_same_day, col("calls"))).alias("high_risk_calls"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "customers_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers_30d"),
        )
        .where(isnotnull("high_risk_calls"))
    )


def hourly_totals(calls: DataFrame) -> DataFrame:
    """Aggregate deduplicated calls into counts, sums and maximum latency per hour and model."""
    is_success = col("status") == "success"
    probability = when(is_success, col("churn_probability"))
    latency = when(is_success, col("latency_ms"))
    return calls.groupBy(
        utc_hour_start("logged_at").alias("hour_start"), "model_version"
    ).agg(
        count("*").alias("call_count"),
        *[
            count_if(col("status") == status).alias(f"{status}_count")
            for status in STATUSES
        ],
        count_if(probability > HIGH_RISK_THRESHOLD).alias("high_risk_count"),
        count(probability).alias("probability_count"),
        F.sum(probability).alias("probability_sum"),
        count(latency).alias("latency_count"),
        F.sum(latency).alias("latency_sum_ms"),
        F.max(latency).alias("max_latency_ms"),
    )


def merge_hourly_totals(totals: DataFrame) -> DataFrame:
    """Merge the `hourly_totals` of disjoint sets of calls."""
    additive_cols = [
        name for name in totals.columns if name not in (*HOUR_KEY, "max_latency_ms")
    ]
    return totals.groupBy(*HOUR_KEY).agg(
        *[F.sum(name).alias(name) for name in additive_cols],
        F.max("max_latency_ms").alias("max_latency_ms"),
    )


def hourly_metrics(totals: DataFrame) -> DataFrame:
    """Convert the sums in `hourly_totals` to means."""
    return totals.select(
        *HOUR_KEY,
        "call_count",
        *[f"{status}_count" for status in STATUSES],
        "high_risk_count",
        try_divide("probability_sum", "probability_count").alias("mean_probability"),
        try_divide("latency_sum_ms", "latency_count").alias("mean_latency_ms"),
        "max_latency_ms",
    )


def current_risk(log_df: DataFrame) -> DataFrame:
    """Return each customer's latest successful call and its risk tier. Supports streaming input."""
    scored_df = filter_successful_calls(
        log_df, "customer_id", "churn_probability"
    ).select(
        "customer_id",
        "prediction_id",
        "logged_at",
        "model_version",
        "churn_probability",
    )
    latest_df = last_per_key(scored_df, ["customer_id"], ["logged_at", "prediction_id"])
    return latest_df.withColumn("risk_tier", risk_tier(col("churn_probability")))


def tier_outcomes(log_df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare predicted and observed churn per model and risk tier.

    A call's outcome is the label of its customer's first labelled snapshot after the call.
    """
    scored_df = filter_successful_calls(log_df, "customer_id", "churn_probability")
    calls = deduplicate_calls(
        scored_df, "customer_id", "logged_at", "model_version", "churn_probability"
    )
    first_call_micros = scored_df.agg(unix_micros(F.min("logged_at"))).first()[0] or 0
    is_after_first_call = col("event_timestamp") > timestamp_micros(
        lit(first_call_micros)
    )
    labels_df = snapshots.where(is_after_first_call & is_labelled()).select(
        "customer_id", unix_micros("event_timestamp").alias("micros"), "event_id", LABEL
    )
    predictions_df = calls.withColumn("micros", unix_micros("logged_at")).drop(
        "logged_at"
    )
    timeline_df = union_all([predictions_df, labels_df])
    # In descending order, a call sorts before snapshots with the same timestamp, excluding them.
    order_cols = ["micros", "prediction_id", "event_id"]
    outcomes_df = with_preceding_aggregates(
        timeline_df, "customer_id", order_cols, latest=[LABEL], descending=True
    )
    probability = col("churn_probability")
    return (
        outcomes_df.where(isnotnull("prediction_id"))
        .groupBy("model_version", risk_tier(probability).alias("risk_tier"))
        .agg(
            count("*").alias("call_count"),
            count(LABEL).alias("labelled_count"),
            avg(when(isnotnull(LABEL), probability)).alias("mean_probability"),
            avg(LABEL).alias("churn_rate"),
        )
    )
