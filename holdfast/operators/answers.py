"""Responses to scoring requests, and batch scoring of the feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    transform,
    when,
)

from holdfast.functions.risk import (
    HIGH_RISK_THRESHOLD,
    prediction_columns,
    margin_to_probability,
    round_for_display,
    risk_tier,
)
from holdfast.functions.signals import (
    derived_feature_columns,
    feature_vector,
    default_history_features,
)
from holdfast.operators.features import latest_per_customer
from holdfast.operators.frames import with_computed_once
from holdfast.operators.history import HISTORY_FEATURES, add_history_as_of
from holdfast.operators.ordered import with_global_row_number
from holdfast.operators.requests import is_valid, with_model_inputs
from holdfast.operators.scoring import Scorer
from holdfast.schema import FEATURES
from holdfast.sources.scratch import materialize


def vectorize_requests(parsed: DataFrame) -> DataFrame:
    """Replace the feature columns of parsed requests with a single `features` array."""
    return (
        with_model_inputs(parsed)
        .withColumn("features", feature_vector())
        .drop(*FEATURES)
    )


def validation_status() -> Column:
    return when(is_valid(), "success").otherwise("invalid")


def clear_valid_bodies(parsed: DataFrame) -> DataFrame:
    """Set `body` to null for valid requests. Invalid ones keep it to return with their errors."""
    return parsed.withColumn("body", when(~is_valid(), col("body")))


def build_responses(parsed: DataFrame, scorer: Scorer, model_version: str) -> DataFrame:
    """Build one response per request: a prediction with its top five factors, or validation errors.

    A request that fails during scoring gets status `error`, its customer ID and an `error_text`.
    The transformation is stateless and needs no shuffle, so it works for both batch and streaming.
    """

    def round_factor(factor: Column) -> Column:
        rounded = factor.withField("impact", round_for_display(factor["impact"]))
        return rounded.withField("value", round_for_display(factor["value"]))

    response_columns = {
        "customer_id": col("customer_id"),
        **prediction_columns(margin_to_probability(col("margin"))),
        "top_risk_factors": transform("factors", round_factor),
        "model_version": lit(model_version),
    }
    requests = _vectorize_valid_requests(clear_valid_bodies(parsed))
    return scorer.with_top_factors(requests, isolate=True).select(
        "request_id",
        "batch_id",
        "received_at",
        _response_status().alias("status"),
        "errors",
        col("body").alias("invalid_body"),
        "margin",
        *[
            when(is_valid(), value).alias(name)
            for name, value in response_columns.items()
        ],
        "error_text",
    )


def score_and_log_requests(
    parsed: DataFrame, scorer: Scorer, model_version: str
) -> DataFrame:
    """Score parsed requests without computing explanations and return their prediction log."""
    scored = scorer.with_margin(_vectorize_valid_requests(parsed.drop("body")))
    return build_prediction_log(
        scored.withColumn("status", _response_status()), model_version
    )


def build_prediction_log(
    responses: DataFrame, model_version: Column | str
) -> DataFrame:
    """Build one prediction log record per response, for monitoring service health and score drift.

    Records use the request's timestamp. Latency is null because rows are scored in bulk.
    """
    return responses.select(
        col("request_id").alias("prediction_id"),
        col("received_at").alias("logged_at"),
        when(is_valid(), col("customer_id")).alias("customer_id"),
        "status",
        lit(model_version).alias("model_version"),
        margin_to_probability(col("margin")).alias("churn_probability"),
        lit(None).cast("double").alias("latency_ms"),
        "batch_id",
        "error_text",
    )


def _vectorize_valid_requests(parsed: DataFrame) -> DataFrame:
    return vectorize_requests(parsed).withColumn(
        "features", when(is_valid(), col("features"))
    )


def _response_status() -> Column:
    return when(isnotnull("error_text"), "error").otherwise(validation_status())


def batch_totals(responses: DataFrame) -> DataFrame:
    """Count the requests in each batch call, in total and by status."""
    return (
        responses.where(isnotnull("batch_id"))
        .groupBy("batch_id")
        .agg(
            count("*").alias("total"),
            count_if(col("status") == "success").alias("success_count"),
            count_if(col("status") == "invalid").alias("invalid_count"),
            count_if(col("status") == "error").alias("error_count"),
        )
    )


def score_with_history(
    parsed: DataFrame, snapshots: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score valid requests using each customer's point-in-time history, as in training."""
    with_history = add_history_as_of(parsed, snapshots)
    margin = scorer.margin(feature_vector())
    return with_history.withColumns(derived_feature_columns()).select(
        "request_id",
        *HISTORY_FEATURES,
        margin_to_probability(margin).alias("probability"),
    )


def score_features(
    features: DataFrame, scorer: Scorer, model_version: str
) -> DataFrame:
    """Return a prediction for every row of the feature table."""
    margin = scorer.margin(feature_vector()).alias("margin")
    scored = features.select("event_id", "customer_id", "event_timestamp", margin)
    outputs = {
        **prediction_columns(margin_to_probability(col("margin"))),
        "model_version": lit(model_version),
    }
    return scored.withColumns(outputs).drop("margin")


def rank_high_risk(features: DataFrame, scorer: Scorer) -> DataFrame:
    """Rank all customers whose latest snapshot is high risk, and add each one's top risk factor."""
    latest = latest_per_customer(features).select(
        "customer_id", "event_id", "monthly_charges", feature_vector().alias("features")
    )
    churn_probability = margin_to_probability(col("margin"))
    scored = with_computed_once(latest, "margin", scorer.margin("features"))
    high_risk = materialize(scored.where(churn_probability > HIGH_RISK_THRESHOLD))
    ranked = with_global_row_number(
        high_risk, [desc("margin"), "customer_id"], "risk_rank"
    )
    return scorer.with_top_factors(ranked.drop("margin"), count=1).select(
        "customer_id",
        "event_id",
        "monthly_charges",
        churn_probability.alias("probability"),
        risk_tier(churn_probability).alias("risk_tier"),
        col("factors")[0]["feature"].alias("top_factor"),
        "risk_rank",
    )


def measure_serving_skew(features: DataFrame, scorer: Scorer) -> DataFrame:
    """Measure probability and risk tier shifts when defaults replace the stored history features."""
    probabilities = (
        features.withColumn("stored", feature_vector())
        .withColumns(default_history_features())
        .select(
            margin_to_probability(scorer.margin("stored")).alias("stored"),
            margin_to_probability(scorer.margin(feature_vector())).alias("serving"),
        )
    )
    shift = col("serving") - col("stored")
    tiers = [
        risk_tier(col(name)).alias(f"{name}_tier") for name in ("stored", "serving")
    ]
    return probabilities.groupBy(*tiers).agg(
        count("*").alias("row_count"),
        avg(shift).alias("mean_shift"),
        F.max(F.abs(shift)).alias("max_abs_shift"),
    )
