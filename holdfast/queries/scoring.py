"""Queries for validating requests, scoring requests and customers, and explaining predictions."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    posexplode,
    posexplode_outer,
    size,
    unix_micros,
)

from holdfast.functions.risk import round_for_display
from holdfast.functions.times import timestamp_literal
from holdfast.operators import answers
from holdfast.operators.history import HISTORY_INPUTS
from holdfast.operators.monitoring import call_metrics
from holdfast.operators.requests import (
    parse_requests,
    filter_valid_requests,
    explode_violations,
    with_model_inputs,
)
from holdfast.operators.scoring import get_feature_name
from holdfast.operators.snapshots import extract_snapshots
from holdfast.plans.calibration import (
    calibrate_model,
    compute_calibrated_risk,
    load_calibration,
)
from holdfast.plans.promotion import promote_if_better
from holdfast.plans.scoring import (
    log_responses,
    replay_requests,
    score_feature_table,
    score_requests,
)
from holdfast.plans.training import write_importance
from holdfast.queries import WEEK_BEFORE
from holdfast.queries.features import feature_matrix, feature_table
from holdfast.queries.ingestion import copy_raw_table
from holdfast.schema import CALL_LOG_SCHEMA, FEATURES
from holdfast.sources.folder import (
    read_raw_events,
    read_requests,
    read_table,
    get_table_path,
)
from holdfast.sources.registry import Registry
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.stores import open_quarantine_table
from holdfast.sources.tables import AppendTable
from holdfast.sources.topics import FolderTopic
from holdfast.streaming.ingest import arrival_position
from holdfast.streaming.risk import RiskTableUpdater, open_event_risk_table
from holdfast.streaming.runner import await_termination, in_parts, replay_as_stream
from holdfast.streaming.scoring import read_responses, start_scoring


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation error, by request and field."""
    return explode_violations(read_requests(spark, data_dir))


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid requests as typed numeric columns, with defaults for missing values."""
    return filter_valid_requests(
        read_requests(spark, data_dir).select("request_id", "body")
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model inputs for each valid request, imputing history features from current values."""
    return with_model_inputs(request_defaults(spark, data_dir))


def serving_model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the saved model that serves each model name and stage."""
    return Registry(spark, data_dir).serving_table()


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the production model, returning a prediction or an error count for each."""
    requests = read_requests(spark, data_dir)
    model = Registry(spark, data_dir).load()
    return score_requests(requests, model, new_scratch_path(spark, "scoring")).select(
        "request_id",
        "batch_id",
        "status",
        size("errors").alias("error_count"),
        *_get_response_columns(),
    )


def batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and valid requests in each batch call."""
    parsed_df = parse_requests(read_requests(spark, data_dir))
    return answers.batch_totals(
        parsed_df.withColumn("status", answers.validation_status())
    ).drop("error_count")


def scoring_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests, injecting a failure for those with zero total charges.

    Returns the call log, in which those requests are errors and all others are unaffected.
    """

    def fail_on_zero_charges(inputs: np.ndarray) -> None:
        if not inputs[:, FEATURES.index("total_charges")].all():
            raise ZeroDivisionError("Failure drill: total_charges is 0")

    work_dir = new_scratch_path(spark, "scoring")
    model = Registry(spark, data_dir).load()
    model = model._replace(scorer=model.scorer.guarded_by(fail_on_zero_charges))
    call_log = AppendTable(
        spark, get_table_path(work_dir, "prediction_log"), CALL_LOG_SCHEMA
    )
    log_responses(
        score_requests(read_requests(spark, data_dir), model, work_dir), model, call_log
    )
    outcome_columns = (
        "status",
        "customer_id",
        "model_version",
        "churn_probability",
        "error_text",
    )
    return call_log.read().select(
        col("prediction_id").alias("request_id"), "batch_id", *outcome_columns
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's probability and risk tier, raw and calibrated to observed churn."""
    calibration_dir = new_scratch_path(spark, "calibrations")
    model = Registry(spark, data_dir).load()
    calibrate_model(feature_table(spark, data_dir), model, calibration_dir)
    requests = answers.vectorize_requests(request_defaults(spark, data_dir))
    scored_df = requests.withColumn("margin", model.scorer.margin("features"))
    return compute_calibrated_risk(
        scored_df, load_calibration(spark, model, calibration_dir)
    )


def request_scoring_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status counts, the probability histogram and the high-risk count for pending requests."""
    model = Registry(spark, data_dir).load()
    parsed_df = parse_requests(read_requests(spark, data_dir))
    metrics = call_metrics(
        answers.score_and_log_requests(parsed_df, model.scorer, model.version)
    )
    return metrics.where(~col("metric").startswith("latency"))


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests as a stream, restarting halfway, and return the published responses."""
    work_dir = new_scratch_path(spark, "scoring")
    registry = Registry(spark, data_dir)
    for stream in replay_as_stream(
        in_parts(read_requests(spark, data_dir), unix_micros("received_at"))
    ):
        _score_available_requests(stream, registry, work_dir)
    return read_responses(_open_predictions_topic(spark, work_dir)).select(
        "request_id", *_get_response_columns()
    )


def stream_scoring_model_switch(
    spark: SparkSession, data_dir: str, switch_at: datetime = WEEK_BEFORE
) -> DataFrame:
    """Stop the scoring stream, run model promotion, restart, and return the model used per request."""
    work_dir = new_scratch_path(spark, "scoring")
    table_names = ("stage_log", "run_entries", "model_nodes")
    registry = Registry(spark, data_dir).copy_to(f"{work_dir}/registry", *table_names)
    requests = read_requests(spark, data_dir)
    is_before_switch = col("received_at") < timestamp_literal(switch_at)
    streams = replay_as_stream(
        [requests.where(is_before_switch), requests.where(~is_before_switch)]
    )
    _score_available_requests(next(streams), registry, work_dir)
    promote_if_better(registry)
    _score_available_requests(next(streams), registry, work_dir)
    responses = read_responses(_open_predictions_topic(spark, work_dir))
    return responses.select(
        "request_id", "customer_id", "model_path", "churn_probability"
    )


def event_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the customer risk table from three batches of topic messages and return it."""
    work_dir = new_scratch_path(spark, "risk")
    model = Registry(spark, data_dir).load()
    risk_table = open_event_risk_table(spark, f"{work_dir}/risk")
    quarantine = open_quarantine_table(spark, f"{work_dir}/bad")
    updater = RiskTableUpdater(
        copy_raw_table(spark, data_dir),
        model,
        risk_table,
        _open_predictions_topic(spark, work_dir),
    )
    batches = in_parts(
        read_table(spark, data_dir, "topic_messages"), arrival_position(), parts=3
    )
    for messages in replay_as_stream(batches):
        await_termination(updater.start(messages, quarantine, f"{work_dir}/progress"))
    return risk_table.read()


def _open_predictions_topic(spark: SparkSession, work_dir: str) -> FolderTopic:
    return FolderTopic(spark, f"{work_dir}/predictions")


def _score_available_requests(
    stream: DataFrame, registry: Registry, work_dir: str
) -> None:
    topic = _open_predictions_topic(registry.spark, work_dir)
    await_termination(
        start_scoring(
            stream,
            registry.load(),
            topic,
            f"{work_dir}/invalid",
            f"{work_dir}/progress",
        )
    )


def _get_response_columns() -> list[Column | str]:
    top_factors = array_join("top_risk_factors.feature", ",").alias("top_factors")
    prediction_columns = ["churn_probability", "predicted_churn", "risk_tier"]
    return ["customer_id", *prediction_columns, top_factors, "model_version"]


def feature_store_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature table row using its actual history features, and persist the scores."""
    model = Registry(spark, data_dir).load()
    return score_feature_table(
        feature_table(spark, data_dir), model, new_scratch_path(spark, "scores")
    )


def point_in_time_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request using the customer's history as of the request time."""
    snapshots = extract_snapshots(read_raw_events(spark, data_dir), HISTORY_INPUTS)
    requests = filter_valid_requests(read_requests(spark, data_dir).drop("batch_id"))
    return answers.score_with_history(
        requests, snapshots, Registry(spark, data_dir).load().scorer
    )


def scoring_replay_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the model version in production when it arrived, for auditing."""
    return replay_requests(read_requests(spark, data_dir), Registry(spark, data_dir))


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values, in log-odds, for each feature of each valid request."""
    scorer = Registry(spark, data_dir).load().scorer
    contributions = posexplode(scorer.contributions("features")).alias(
        "position", "shap_value"
    )
    return (
        answers.vectorize_requests(request_defaults(spark, data_dir))
        .select("request_id", contributions)
        .select(
            "request_id",
            get_feature_name(col("position")).alias("feature"),
            "shap_value",
        )
        .withColumn("base_value", lit(scorer.base_value))
    )


def top_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features with the largest impact on each valid request's prediction."""
    scorer = Registry(spark, data_dir).load().scorer
    factors_df = scorer.with_top_factors(
        answers.vectorize_requests(request_defaults(spark, data_dir))
    )
    exploded_factors = posexplode_outer("factors").alias("place", "factor")
    return factors_df.select("request_id", exploded_factors).select(
        "request_id",
        (col("place") + 1).alias("factor_rank"),
        "factor.feature",
        round_for_display(col("factor.impact")).alias("impact"),
        "factor.direction",
        col("factor.value").alias("feature_value"),
    )


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by mean absolute SHAP value over all labelled rows, and write the CSV."""
    importance = (
        Registry(spark, data_dir)
        .load()
        .scorer.importance(feature_matrix(spark, data_dir))
    )
    return write_importance(importance, new_scratch_path(spark, "importance"))


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the customers whose latest snapshot scores above 0.7."""
    scorer = Registry(spark, data_dir).load().scorer
    return answers.rank_high_risk(feature_table(spark, data_dir), scorer)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how predictions change when serving-time imputed values replace actual history features."""
    scorer = Registry(spark, data_dir).load().scorer
    return answers.measure_serving_skew(feature_table(spark, data_dir), scorer)
