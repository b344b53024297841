"""Queries for publishing, ingesting and auditing events."""

from __future__ import annotations

from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import json_tuple, length, lit, unix_micros

from holdfast.operators.ingest_audit import (
    find_conflicting_duplicates,
    lateness_by_day,
    reconcile,
)
from holdfast.operators.messages import (
    ARRIVAL_ORDER,
    EVENT_COLUMNS,
    decode_messages,
    rejected_messages,
)
from holdfast.plans.events import merge_messages, publish_events
from holdfast.schema import NUMBERED_EVENTS_SCHEMA
from holdfast.sources.database import Database
from holdfast.sources.folder import (
    read_messages,
    read_raw_events,
    read_table,
    stream_table,
)
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.stores import (
    open_quarantine_table,
    open_raw_table,
    open_raw_database_table,
)
from holdfast.sources.tables import AppendTable
from holdfast.sources.topics import FolderTopic
from holdfast.streaming.batched_ingest import BATCH_LIMIT, start_batched_ingest
from holdfast.streaming.dedup import start_bounded_dedup
from holdfast.streaming.ingest import arrival_position, start_ingest
from holdfast.streaming.runner import await_termination, in_parts, replay_as_stream

_INJECTED_FAILURE_MESSAGE = "Recovery drill: stopping before progress is recorded"


def copy_raw_table(spark: SparkSession, data_dir: str) -> AppendTable:
    """Create a writable scratch copy of the raw events table in `data_dir`."""
    raw_table = open_raw_table(spark, new_scratch_path(spark, "raw"))
    raw_table.append(read_table(spark, data_dir, "raw_customer_events"))
    return raw_table


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw event as JSON keyed by customer, and read the messages back."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publish_events(read_raw_events(spark, data_dir), topic)
    messages = topic.read().selectExpr("string(msg_key)", "string(msg_value)")
    json_fields = json_tuple("msg_value", "event_id", "timestamp").alias(
        "event_id", "timestamp_text"
    )
    return messages.select("*", json_fields).select(
        "event_id", *messages.columns, "timestamp_text"
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid topic messages and return them with their rejection reasons."""
    quarantine = open_quarantine_table(spark, new_scratch_path(spark, "quarantine"))
    quarantine.append(
        rejected_messages(decode_messages(read_messages(spark, data_dir)))
    )
    return quarantine.read().select(
        *ARRIVAL_ORDER, "reason", length("msg_value").alias("value_bytes")
    )


def event_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the raw table and return the resulting table."""
    work_dir = new_scratch_path(spark, "ingest")
    raw_table = copy_raw_table(spark, data_dir)
    messages = stream_table(spark, data_dir, "topic_messages")
    quarantine = open_quarantine_table(spark, f"{work_dir}/rejects")
    await_termination(
        start_ingest(messages, raw_table, quarantine, f"{work_dir}/progress")
    )
    return raw_table.read().select(*EVENT_COLUMNS)


def event_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a new table, injecting a failure between a write and its checkpoint commit.

    The job ingests the first third of the topic, fails on the second, restarts and runs to
    completion, then runs once more with no new input. The result must match an uninterrupted run.
    """
    work_dir = new_scratch_path(spark, "ingest")
    raw_table = open_raw_table(spark, f"{work_dir}/raw")
    quarantine = open_quarantine_table(spark, f"{work_dir}/rejects")

    def run_ingest(messages: DataFrame, after_write=None) -> None:
        await_termination(
            start_ingest(
                messages,
                raw_table,
                quarantine,
                f"{work_dir}/progress",
                after_write=after_write,
            )
        )

    def inject_failure(_accepted_df: DataFrame) -> None:
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    topic_messages = read_table(spark, data_dir, "topic_messages")
    streams = replay_as_stream(in_parts(topic_messages, arrival_position(), parts=3))
    run_ingest(next(streams))
    try:
        run_ingest(next(streams), after_write=inject_failure)
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    full_stream = next(streams)
    run_ingest(full_stream)
    run_ingest(full_stream)
    return raw_table.read().select(*EVENT_COLUMNS)


def event_ingest_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    batch_limit: int = BATCH_LIMIT,
) -> DataFrame:
    """Ingest the topic into a new raw table in bounded batches, forcing a retry, and return the table.

    The table is stored in `database` if given, otherwise in files. The first write commits its rows
    and then fails, simulating a connection lost before the acknowledgement arrives.
    """
    work_dir = new_scratch_path(spark, "ingest")
    write_counter = count()
    if database:
        raw_table = open_raw_database_table(database, NUMBERED_EVENTS_SCHEMA)
    else:
        raw_table = open_raw_table(spark, f"{work_dir}/raw", NUMBERED_EVENTS_SCHEMA)

    def fail_first_write() -> None:
        if next(write_counter) == 0:
            raise ConnectionError(_INJECTED_FAILURE_MESSAGE)

    messages = stream_table(spark, data_dir, "topic_messages")
    quarantine = open_quarantine_table(spark, f"{work_dir}/rejects")
    checkpoint_dir = f"{work_dir}/progress"
    await_termination(
        start_batched_ingest(
            messages,
            raw_table,
            quarantine,
            checkpoint_dir,
            None,
            batch_limit,
            None,
            fail_first_write,
        )
    )
    batch_limit_col = lit(batch_limit).cast("long").alias("batch_limit")
    return raw_table.read().select("id", *EVENT_COLUMNS, "batch_no", batch_limit_col)


def event_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's archive into the raw table in one batch and return the inserted rows."""
    return merge_messages(
        read_messages(spark, data_dir), copy_raw_table(spark, data_dir)
    )


def event_dedup_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each event is emitted when streaming deduplication keeps one hour of state."""
    work_dir = new_scratch_path(spark, "dedup")
    batches = in_parts(
        read_table(spark, data_dir, "topic_messages"), unix_micros("msg_time")
    )
    for messages in replay_as_stream(batches):
        await_termination(
            start_bounded_dedup(messages, f"{work_dir}/events", f"{work_dir}/progress")
        )
    emitted_df = spark.read.schema("event_id string").parquet(f"{work_dir}/events")
    return emitted_df.groupBy("event_id").agg(F.count("*").alias("emitted_count"))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every message as rejected, already stored, duplicate or inserted."""
    stored_events = read_table(spark, data_dir, "raw_customer_events")
    return reconcile(read_messages(spark, data_dir), stored_events)


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent events whose changed values are lost because deduplication keeps the first per ID."""
    stored_events = read_table(spark, data_dir, "raw_customer_events")
    return find_conflicting_duplicates(read_messages(spark, data_dir), stored_events)


def ingest_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag and the number of events that missed a nightly rebuild."""
    return lateness_by_day(read_table(spark, data_dir, "raw_customer_events"))
