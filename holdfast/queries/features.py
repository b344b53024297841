"""Queries for the feature table, its intermediate stages and its summary statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, struct

from holdfast.functions.signals import (
    DERIVED_FEATURE_EXPRESSIONS,
    category_codes,
    derived_feature_columns,
    first_match,
)
from holdfast.functions.times import timestamp_literal
from holdfast.operators.features import (
    build_features,
    exclusion_reason,
    build_features_without_history,
    latest_per_customer,
    to_training_matrix,
)
from holdfast.operators.frames import from_records
from holdfast.operators.history import HISTORY_FEATURES, HISTORY_INPUTS, add_history
from holdfast.operators.profiles import compute_feature_quantiles, compute_segment_churn
from holdfast.operators.snapshots import extract_snapshots, profile_payloads
from holdfast.plans.feature_store import build_feature_store, refresh_feature_store
from holdfast.queries import WEEK_BEFORE
from holdfast.queries.ingestion import copy_raw_table
from holdfast.schema import CATEGORIES, DOUBLE, INT, LONG, record
from holdfast.sources.folder import read_raw_events, read_table
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.stores import open_feature_store, open_quarantine_table
from holdfast.sources.tables import VersionedTable
from holdfast.streaming.ingest import (
    arrival_position,
    make_feature_updater,
    start_ingest,
)
from holdfast.streaming.runner import await_termination, in_parts, replay_as_stream

_CHANGE_TOLERANCE = 1e-9


def create_feature_store(events: DataFrame) -> VersionedTable:
    """Build a new feature store from `events` in a scratch directory."""
    store = open_feature_store(
        events.sparkSession, new_scratch_path(events.sparkSession, "features")
    )
    build_feature_store(events, store)
    return store


def snapshot_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw event into a typed snapshot, with null for unparseable values."""
    return extract_snapshots(read_raw_events(spark, data_dir).drop("id", "event_type"))


def payload_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, unparseable, unknown-category and valid values per payload field."""
    return profile_payloads(read_raw_events(spark, data_dir))


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the derived features for each snapshot, before cleaning."""
    snapshots = snapshot_extract(spark, data_dir)
    return snapshots.withColumns(derived_feature_columns()).select(
        "event_id", *DERIVED_FEATURE_EXPRESSIONS
    )


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's plan, contract type and payment method with their ordinal encodings."""
    snapshots = snapshot_extract(spark, data_dir)
    return snapshots.select("event_id", *CATEGORIES).withColumns(category_codes())


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day rolling averages and the change in charges per snapshot, before cleaning."""
    events = read_raw_events(spark, data_dir).drop("id", "event_type", "ingested_at")
    snapshots = extract_snapshots(events, HISTORY_INPUTS)
    with_history = add_history(snapshots, events)
    return with_history.select("event_id", "customer_id", *HISTORY_FEATURES)


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that cleaning excludes from the feature table, with the reason."""
    snapshots = snapshot_extract(spark, data_dir)
    reasons = snapshots.select(
        "event_id", "customer_id", exclusion_reason().alias("reason")
    )
    return reasons.where(isnotnull("reason"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model-ready features for every clean event without persisting them."""
    return build_features(read_raw_events(spark, data_dir))


def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored feature table and return it."""
    return create_feature_store(read_raw_events(spark, data_dir)).read()


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature store and return raw and stored row counts, column count and churn rate."""
    store = open_feature_store(spark, new_scratch_path(spark, "features"))
    summary = build_feature_store(read_raw_events(spark, data_dir), store)
    schema = record(
        raw_rows=LONG, stored_rows=LONG, column_count=INT, churn_rate=DOUBLE
    )
    return from_records(spark, [summary._asdict()], schema)


def feature_store_refresh(
    spark: SparkSession, data_dir: str, last_rebuild: datetime = WEEK_BEFORE
) -> DataFrame:
    """Refresh a store built as of `last_rebuild` and mark each row inserted, updated or unchanged."""
    events = read_raw_events(spark, data_dir)
    store = create_feature_store(
        events.where(col("ingested_at") < timestamp_literal(last_rebuild))
    )
    before_df = store.read().select(
        "event_id", struct(*HISTORY_FEATURES).alias("before")
    )
    refresh_feature_store(events, store)
    max_abs_diff = greatest(
        *[F.abs(col(name) - col("before")[name]) for name in HISTORY_FEATURES]
    )
    change_kind = first_match(
        {"inserted": isnull("before"), "updated": max_abs_diff > _CHANGE_TOLERANCE}
    ).otherwise("unchanged")
    joined_df = store.read().join(before_df, "event_id", "left")
    return joined_df.withColumn("change_kind", change_kind).drop("before")


def feature_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the feature table from three batches of topic messages and return it."""
    work_dir = new_scratch_path(spark, "ingest")
    raw_table = copy_raw_table(spark, data_dir)
    store = create_feature_store(read_raw_events(spark, data_dir))
    quarantine = open_quarantine_table(spark, f"{work_dir}/rejects")
    update_features = make_feature_updater(raw_table, store)
    batches = in_parts(
        read_table(spark, data_dir, "topic_messages"), arrival_position(), parts=3
    )
    for messages in replay_as_stream(batches):
        await_termination(
            start_ingest(
                messages,
                raw_table,
                quarantine,
                f"{work_dir}/progress",
                after_write=update_features,
            )
        )
    return store.read()


def latest_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature row for each customer."""
    return latest_per_customer(feature_table(spark, data_dir))


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training row count, customer count and churn rate, overall and by customer attribute."""
    return compute_segment_churn(
        build_features_without_history(read_raw_events(spark, data_dir))
    )


def outlier_limits_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range and approximate 1st, 50th and 99th percentiles."""
    return compute_feature_quantiles(feature_table(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the labelled rows into the feature vectors used to train every model."""
    return to_training_matrix(feature_table(spark, data_dir))
