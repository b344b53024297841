"""Calibrating a model's probabilities, which class balancing distorts, to observed churn rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from holdfast.functions.risk import margin_to_probability, risk_tier
from holdfast.operators.calibration import (
    CALIBRATED_COLUMN,
    STEPS_SCHEMA,
    fit_isotonic_steps,
    with_calibrated_probability,
)
from holdfast.operators.features import to_training_matrix
from holdfast.schema import LABEL, STRING, record
from holdfast.sources.registry import ServingModel
from holdfast.sources.scratch import scratch_scope
from holdfast.sources.tables import VersionedTable

_STORED_STEPS_SCHEMA = StructType([*record(model_path=STRING), *STEPS_SCHEMA])


def calibrate_model(
    features_df: DataFrame, model: ServingModel, calibration_dir: str
) -> None:
    """Fit an isotonic calibration on all labelled rows and store it under `calibration_dir`."""
    spark = features_df.sparkSession
    scored_df = to_training_matrix(features_df).select(
        model.scorer.margin("features").alias("margin"), LABEL
    )
    with scratch_scope(spark):
        steps_df = fit_isotonic_steps(scored_df).withColumn(
            "model_path", lit(model.path)
        )
        _table(spark, model, calibration_dir).replace(steps_df)


def load_calibration(
    spark: SparkSession, model: ServingModel, calibration_dir: str
) -> DataFrame:
    """Load the latest calibration steps for this model's fingerprint, never another model's."""
    table = _table(spark, model, calibration_dir)
    if not table.version():
        raise FileNotFoundError(
            f"{calibration_dir} has no calibration of the model at {model.path}"
        )
    return table.read()


def compute_calibrated_risk(scored_df: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Compute the raw and calibrated probability and risk tier from each request's `margin`."""
    raw_probability = margin_to_probability(col("margin"))
    return with_calibrated_probability(
        scored_df.select("request_id", "margin"), steps_df, "request_id"
    ).select(
        "request_id",
        raw_probability.alias("probability"),
        risk_tier(raw_probability).alias("risk_tier"),
        CALIBRATED_COLUMN,
        risk_tier(col(CALIBRATED_COLUMN)).alias("calibrated_tier"),
    )


def _table(
    spark: SparkSession, model: ServingModel, calibration_dir: str
) -> VersionedTable:
    return VersionedTable(
        spark, f"{calibration_dir}/{model.fingerprint}", _STORED_STEPS_SCHEMA
    )
