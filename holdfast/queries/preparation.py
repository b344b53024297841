"""Queries for splitting, balancing, scaling and sampling the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from holdfast.operators import sampling
from holdfast.operators.features import build_features_without_history, is_labelled
from holdfast.operators.neighbours import APPROXIMATE, nearest_neighbours
from holdfast.operators.oversampling import balanced, minority_rows
from holdfast.operators.scaling import Scaler
from holdfast.plans.training import report_splits
from holdfast.queries.features import feature_matrix
from holdfast.schema import LABEL
from holdfast.sources.folder import read_raw_events
from holdfast.sources.scratch import materialize, new_scratch_path


def materialize_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(feature_matrix(spark, data_dir))


def _materialize_labels(
    spark: SparkSession, data_dir: str, *id_columns: str
) -> DataFrame:
    """Materialize only the ID and label columns, which are all that splitting requires."""
    features = build_features_without_history(read_raw_events(spark, data_dir))
    return materialize(features.where(is_labelled()).select(*id_columns, LABEL))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rows 60/20/20 into train, validation and test sets, exactly stratified by class."""
    split_df = sampling.with_split(_materialize_labels(spark, data_dir, "event_id"))
    report_splits(split_df)
    return split_df


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and churn rate of each split."""
    return sampling.summarize_splits(
        sampling.with_split(_materialize_labels(spark, data_dir, "event_id"))
    )


def customer_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 60/20/20 by customer to prevent leakage between training and held-out data."""
    labels_df = _materialize_labels(spark, data_dir, "event_id", "customer_id")
    return sampling.assign_by_customer(labels_df, sampling.with_split).select(
        *labels_df.columns, "split"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the rows to five stratified folds."""
    return sampling.with_folds(_materialize_labels(spark, data_dir, "event_id"))


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority row's five exact nearest neighbours within its class."""
    return nearest_neighbours(
        minority_rows(materialize_feature_matrix(spark, data_dir))
    )


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per minority row by probing fewer nearby cells."""
    return nearest_neighbours(
        minority_rows(materialize_feature_matrix(spark, data_dir)), reach=APPROXIMATE
    )


def minority_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synthetic rows added by oversampling, each with the two rows it interpolates."""
    synthetic_df = balanced(materialize_feature_matrix(spark, data_dir)).where(
        isnotnull("sample_no")
    )
    return synthetic_df.select(
        "sample_no", "parent_id", "neighbour_id", "gap", "features", LABEL
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all features to zero mean and unit variance, saving the fitted scaler for reuse."""
    matrix = materialize_feature_matrix(spark, data_dir)
    scaler_path = new_scratch_path(spark, "scaler")
    Scaler.fit(matrix).save(spark, scaler_path)
    return matrix.select(
        "event_id", Scaler.load(spark, scaler_path).scaled().alias("scaled"), LABEL
    )


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the deterministic sample of 500 validation rows used to explain a trained model."""
    split_df = sampling.with_split(materialize_feature_matrix(spark, data_dir))
    return sampling.draw_sample(split_df.where("split = 'validation'").drop("split"))
