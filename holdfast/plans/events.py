"""Batch jobs that publish to the event topic and merge its archived messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from holdfast.functions.times import timestamp_literal, now
from holdfast.operators.messages import (
    ARRIVAL_ORDER,
    accepted_events,
    decode_messages,
    encode_events,
    deduplicate_events,
    rejected_messages,
)
from holdfast.operators.skew import anti_join_stored, anti_join_log
from holdfast.sources.key_index import KeyIndex
from holdfast.sources.scratch import materialize
from holdfast.sources.stores import RawTable
from holdfast.sources.tables import AppendTable
from holdfast.sources.topics import Topic

logger = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """Some messages could not be published."""


def publish_events(events_df: DataFrame, topic: Topic) -> int:
    """Publish each raw event as a JSON message keyed by customer, and return the message count."""
    try:
        topic.publish(encode_events(events_df))
    except Exception as error:
        logger.error("Delivery failed: %s", error)
        raise DeliveryError("Not all events were published") from error
    published_count = events_df.count()
    logger.info("Published %d messages", published_count)
    return published_count


def merge_messages(
    messages_df: DataFrame, raw_table: RawTable, quarantine: AppendTable | None = None
) -> DataFrame:
    """Insert the first occurrence of each event not in `raw_table`, and return the inserted rows.

    Existing rows are never updated, so the merge is idempotent and safe to retry after a partial
    failure.
    """
    return merge_decoded(
        materialize(decode_messages(messages_df)), raw_table, quarantine
    )


def merge_decoded(
    decoded_df: DataFrame, raw_table: RawTable, quarantine: AppendTable | None
) -> DataFrame:
    """Like `merge_messages`, for messages that are already decoded and materialized."""
    new_events_df = quarantine_and_deduplicate(decoded_df, raw_table, quarantine)
    new_event_count = new_events_df.count()
    if new_event_count:
        raw_table.append(
            new_events_df.withColumn("ingested_at", timestamp_literal(now()))
        )
    logger.info("Stored %d new events", new_event_count)
    return new_events_df


def quarantine_and_deduplicate(
    decoded_df: DataFrame, raw_table: RawTable, quarantine: AppendTable | None
) -> DataFrame:
    """Quarantine rejected messages, and return the first occurrence of each new event."""
    if quarantine and not decoded_df.where(isnotnull("reason")).isEmpty():
        quarantine.append(
            anti_join_log(
                rejected_messages(decoded_df), quarantine.read(), ARRIVAL_ORDER
            )
        )
    return materialize(
        filter_new_events(raw_table, deduplicate_events(accepted_events(decoded_df)))
    )


def filter_new_events(raw_table: RawTable, events_df: DataFrame) -> DataFrame:
    """Return the events not yet in `raw_table`. `events_df` must have one row per `event_id`."""
    if isinstance(raw_table, AppendTable):
        return KeyIndex(raw_table, "event_id").new_among(events_df)
    return anti_join_stored(events_df, raw_table.read(), ["event_id"])
