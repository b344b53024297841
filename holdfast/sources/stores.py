"""Schema, layout and key definitions for the tables that the jobs maintain."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from holdfast.functions.times import ntz_to_utc_timestamp, timestamp_literal
from holdfast.schema import (
    FEATURE_TABLE_SCHEMA,
    RAW_EVENTS_SCHEMA,
    REJECTED_MESSAGES_SCHEMA,
)
from holdfast.sources import files
from holdfast.sources.database import Database, DatabaseTable
from holdfast.sources.tables import AppendTable, VersionedTable

# Table names used in a relational database.
RAW_TABLE = "raw_customer_events"
FEATURES_TABLE = "customer_features"

RawTable = AppendTable | DatabaseTable


def open_raw_table(
    spark: SparkSession, path: str, schema: StructType = RAW_EVENTS_SCHEMA
) -> AppendTable:
    """Open the raw table, which holds one row per ingested event."""
    return AppendTable(spark, path, schema, time_column="ingested_at")


def open_raw_database_table(
    database: Database, schema: StructType = RAW_EVENTS_SCHEMA
) -> DatabaseTable:
    required_cols = ("customer_id", "payload")
    return DatabaseTable(
        database, RAW_TABLE, schema, key="event_id", required=required_cols
    )


def open_quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the table of rejected messages, with their original bytes and rejection reasons."""
    return AppendTable(spark, path, REJECTED_MESSAGES_SCHEMA)


def open_feature_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of model-ready features for all clean events."""
    return VersionedTable(
        spark, path, FEATURE_TABLE_SCHEMA, "event_timestamp", key=["event_id"]
    )


@dataclass(frozen=True)
class ExportedFeatures:
    """An adapter that gives an external feature table the feature store's read interface."""

    rows: DataFrame

    def missing_columns(self) -> list[str]:
        existing_cols = set(map(str.lower, self.rows.columns))
        return [
            name for name in FEATURE_TABLE_SCHEMA.names if name not in existing_cols
        ]

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the features, filling missing columns with null and treating naive times as UTC.

        If `event_id` is missing, a surrogate key is generated because dataset splits need one.
        """
        overrides = dict.fromkeys(self.missing_columns(), lit(None))
        if "event_id" in overrides:
            overrides["event_id"] = monotonically_increasing_id()
        if ("event_timestamp", "timestamp_ntz") in self.rows.dtypes:
            overrides["event_timestamp"] = ntz_to_utc_timestamp("event_timestamp")
        cast_cols = [
            col(field.name).cast(field.dataType).alias(field.name)
            for field in FEATURE_TABLE_SCHEMA
        ]
        df = self.rows.withColumns(overrides).select(cast_cols)
        return (
            df.where(col("event_timestamp") >= timestamp_literal(since))
            if since
            else df
        )


FeatureSource = VersionedTable | ExportedFeatures


def open_features(
    spark: SparkSession, uri: str, jdbc_options: dict[str, str] | None = None
) -> FeatureSource:
    """Open a feature table from a feature store, a plain Parquet path or a `jdbc:` URL."""
    if uri.startswith("jdbc:"):
        database = Database(spark, uri, jdbc_options or {})
        return ExportedFeatures(
            database.read_in_ranges(FEATURES_TABLE, "tenure_months")
        )
    store = open_feature_store(spark, uri)
    if store.version():
        return store
    if not files.exists(spark, uri):
        raise FileNotFoundError(f"There is no feature table at {uri}")
    return ExportedFeatures(spark.read.parquet(uri))
