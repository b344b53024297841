"""Queries for run and model evaluation and the promotion gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.models.learners import stopping_point
from holdfast.operators import evaluation
from holdfast.operators.evaluation import EVAL_SET_KEY
from holdfast.operators.features import build_features, to_training_matrix
from holdfast.operators.frames import from_records
from holdfast.operators.profiles import SEGMENT_DIMENSIONS, compute_segment_performance
from holdfast.operators.versions import get_latest_run_entries, get_current_versions
from holdfast.plans.promotion import (
    compare_kept_models,
    gate_every_run,
    promote_if_better,
)
from holdfast.queries.features import feature_matrix
from holdfast.schema import BOOLEAN, DOUBLE, INT, LABEL, record
from holdfast.sources.folder import read_raw_events, read_table
from holdfast.sources.registry import Registry
from holdfast.sources.scratch import materialize, new_scratch_path


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run and holdout set."""
    return evaluation.roc_auc(_read_holdout_scores(spark, data_dir), EVAL_SET_KEY)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC to within 0.002, in one pass that does not shuffle the scores."""
    return evaluation.approximate_roc_auc(
        _read_holdout_scores(spark, data_dir), EVAL_SET_KEY
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision for each run and holdout set."""
    return evaluation.average_precision(
        _read_holdout_scores(spark, data_dir), EVAL_SET_KEY
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and per-class precision, recall and F1 at the 0.5 threshold."""
    return evaluation.classification_report(
        _read_holdout_scores(spark, data_dir), EVAL_SET_KEY
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at each threshold from 0.01 to 0.99, and flag the best."""
    return evaluation.threshold_sweep(
        _read_holdout_scores(spark, data_dir), EVAL_SET_KEY
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of AUC and F1 across each run's folds."""
    return evaluation.summarise_folds(_read_holdout_scores(spark, data_dir))


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the metrics of every run that has holdout scores, and return the latest run entries."""
    registry = Registry(spark, data_dir).copy_to(
        new_scratch_path(spark, "registry"), "run_entries"
    )
    metrics_df = evaluation.run_metrics(_read_holdout_scores(spark, data_dir))
    registry.log_entries(metrics_df.withColumn("kind", lit("metric")))
    return get_latest_run_entries(registry.run_entries.read())


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's loss per boosting round, up to the early stopping point."""
    losses = (
        Registry(spark, data_dir)
        .load()
        .scorer.loss_by_round(feature_matrix(spark, data_dir))
    )
    early_stop = stopping_point(losses)
    curve = [
        {
            "round_no": round_no,
            "log_loss": loss,
            "is_best": round_no == early_stop.best_round,
        }
        for round_no, loss in enumerate(losses[: early_stop.rounds_run], 1)
    ]
    return from_records(
        spark, curve, record(round_no=INT, log_loss=DOUBLE, is_best=BOOLEAN)
    )


def segment_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production model's ranking and prediction quality per customer segment."""
    margin = Registry(spark, data_dir).load().scorer.margin("features")
    features_df = build_features(
        read_raw_events(spark, data_dir), extra=SEGMENT_DIMENSIONS
    )
    matrix_df = to_training_matrix(features_df, extra=SEGMENT_DIMENSIONS)
    scored_df = matrix_df.select(LABEL, margin.alias("margin"), *SEGMENT_DIMENSIONS)
    return compute_segment_performance(materialize(scored_df))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored model with the production model, rescoring the same labelled rows."""
    return compare_kept_models(
        Registry(spark, data_dir), feature_matrix(spark, data_dir)
    )


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's logged test AUC beats production's by the required margin."""
    return gate_every_run(Registry(spark, data_dir))


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest version if it qualifies; return each version's stage before and after."""
    source_registry = Registry(spark, data_dir)
    registry = source_registry.copy_to(
        new_scratch_path(spark, "registry"), "stage_log", "run_entries"
    )
    promote_if_better(registry)
    join_keys = ["model_name", "version_no"]
    before_df = get_current_versions(
        source_registry.stage_log.read()
    ).withColumnRenamed("stage", "stage_before")
    after_df = get_current_versions(registry.stage_log.read()).withColumnRenamed(
        "stage", "stage_after"
    )
    return before_df.select(*join_keys, "run_id", "stage_before").join(
        after_df.select(*join_keys, "stage_after"), join_keys
    )
