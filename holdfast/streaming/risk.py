"""Per-customer churn risk, updated incrementally from the event topic.

Snapshots are scored with their actual history features and do not require a label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.risk import margin_to_probability, risk_tier
from holdfast.functions.signals import feature_vector
from holdfast.functions.times import format_iso_timestamp
from holdfast.operators.features import (
    build_features,
    build_affected_features,
    latest_per_customer,
)
from holdfast.operators.history import HISTORY_FEATURES
from holdfast.operators.messages import to_keyed_json
from holdfast.operators.skew import broadcast_if_small
from holdfast.schema import DOUBLE, STRING, TIMESTAMP, record
from holdfast.sources.registry import ServingModel
from holdfast.sources.scratch import materialize, scratch_scope
from holdfast.sources.stores import RawTable
from holdfast.sources.tables import AppendTable, VersionedTable
from holdfast.sources.topics import Topic
from holdfast.streaming.ingest import start_ingest

RISK_SCHEMA = record(
    customer_id=STRING,
    event_id=STRING,
    event_timestamp=TIMESTAMP,
    **dict.fromkeys(HISTORY_FEATURES, DOUBLE),
    probability=DOUBLE,
    risk_tier=STRING,
    model_version=STRING,
)


def open_event_risk_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of each customer's latest clean snapshot, history features and score."""
    return VersionedTable(spark, path, RISK_SCHEMA, key=["customer_id"])


@dataclass(frozen=True)
class RiskTableUpdater:
    """Keeps `table` in sync with `raw` and publishes every changed row to `predictions`.

    Delivery is at-least-once: changes are published before they are written to the table, so a
    failure between the two steps can duplicate a message but never lose one.
    """

    raw: RawTable
    model: ServingModel
    table: VersionedTable
    predictions: Topic

    def start(
        self,
        messages: DataFrame,
        quarantine: AppendTable,
        progress_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Backfill scores for existing customers, then ingest and update after each batch."""
        self.score_stored()
        return start_ingest(
            messages, self.raw, quarantine, progress_dir, interval, self.update
        )

    def score_stored(self) -> None:
        """Score all customers, unless the table was already scored with this model."""
        model_metadata = {
            "model": self.model.fingerprint,
            "version": self.model.version,
        }
        if self.table.notes() == model_metadata:
            return
        with scratch_scope(self.table.spark):
            risks_df = self._latest_risks(
                build_features(self.raw.read(), needs_label=False)
            )
            self._publish(self._news_among(risks_df))
            self.table.replace(risks_df, model_metadata)

    def update(self, events_df: DataFrame) -> None:
        """Rescore customers whose latest snapshot or its lookback window includes a given event."""
        affected_df = build_affected_features(
            events_df, self.raw.read(), needs_label=False
        )
        changed_df = self._news_among(self._latest_risks(affected_df))
        if not changed_df.isEmpty():
            self._publish(changed_df)
            self.table.upsert(changed_df)

    def _latest_risks(self, features_df: DataFrame) -> DataFrame:
        risks_df = (
            latest_per_customer(features_df)
            .withColumn(
                "probability",
                margin_to_probability(self.model.scorer.margin(feature_vector())),
            )
            .withColumn("risk_tier", risk_tier(col("probability")))
            .withColumn("model_version", lit(self.model.version))
        )
        return materialize(risks_df.select(RISK_SCHEMA.names))

    def _news_among(self, risks_df: DataFrame) -> DataFrame:
        """Return new or changed rows, excluding any older than the customer's stored row."""
        row = struct(*RISK_SCHEMA.names)
        sort_key = struct("event_timestamp", "event_id")
        stored_df = self.table.read().select(
            "customer_id", row.alias("row"), sort_key.alias("at")
        )
        unchanged_or_stale_df = stored_df.join(
            broadcast_if_small(risks_df), "customer_id"
        ).where((col("row") == row) | (col("at") > sort_key))
        return materialize(
            risks_df.join(
                unchanged_or_stale_df.select("customer_id"), "customer_id", "left_anti"
            )
        )

    def _publish(self, risks_df: DataFrame) -> None:
        formatted_df = risks_df.withColumn(
            "event_timestamp", format_iso_timestamp("event_timestamp")
        )
        self.predictions.publish(to_keyed_json(formatted_df, "customer_id"))
