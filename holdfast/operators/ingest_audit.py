"""Ingestion audit reports: reconciliation, conflicting duplicates and late-arriving events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from holdfast.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    NIGHTLY_HOUR,
    utc_date,
)
from holdfast.operators.frames import first_per_key, union_all
from holdfast.operators.messages import ARRIVAL_ORDER, accepted_events, decode_messages
from holdfast.operators.skew import fits_broadcast, join_lookup
from holdfast.operators.snapshots import extract_snapshots
from holdfast.schema import PAYLOAD_FIELDS
from holdfast.sources.scratch import materialize


def reconcile(messages: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Count rejected, already stored, repeated and inserted messages per topic partition.

    Messages are pre-aggregated by event ID and partition before the join, so a heavily
    duplicated ID is reduced to one row per partition.
    """
    event_id = col("event_id")
    message_count = col("messages")
    counts_df = (
        decode_messages(messages)
        .groupBy("msg_partition", when(isnull("reason"), event_id).alias("event_id"))
        .agg(
            count("*").alias("deliveries"),
            count_distinct("msg_offset").alias("messages"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    stored_ids_df = (
        stored_events.select("event_id").distinct().withColumn("is_stored", lit(True))
    )
    first_partition = F.min("msg_partition").over(Window.partitionBy("event_id"))
    classified_df = counts_df.join(stored_ids_df, "event_id", "left").withColumn(
        "firsts", (col("msg_partition") == first_partition).cast("long")
    )
    is_new = event_id.isNotNull() & isnull("is_stored")
    return classified_df.groupBy("msg_partition").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum(message_count).alias("messages"),
        F.max("last_offset").alias("last_offset"),
        _sum_if(event_id.isNull(), message_count).alias("rejected"),
        _sum_if(col("is_stored"), message_count).alias("already_stored"),
        _sum_if(is_new, message_count - col("firsts")).alias("repeated"),
        _sum_if(is_new, col("firsts")).alias("inserted"),
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def find_conflicting_duplicates(
    messages: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Return accepted messages whose payload fields differ from the copy deduplication retains."""

    def parse_payload(events: DataFrame, *passthrough_cols: str) -> DataFrame:
        fields = struct(*PAYLOAD_FIELDS).alias("fields")
        return extract_snapshots(events).select("event_id", fields, *passthrough_cols)

    incoming_df = materialize(
        parse_payload(accepted_events(decode_messages(messages)), *ARRIVAL_ORDER)
    )
    incoming_ids_df = incoming_df.select("event_id")
    incoming_ids_df = (
        broadcast(incoming_ids_df)
        if fits_broadcast(incoming_ids_df)
        else incoming_ids_df.distinct()
    )
    existing_df = parse_payload(
        stored_events.join(incoming_ids_df, "event_id", "left_semi")
    )

    # Stored events have a null partition and offset, so they sort before every message.
    retained_df = first_per_key(
        union_all([incoming_df, existing_df]), ["event_id"], ARRIVAL_ORDER
    ).select(
        "event_id",
        when(isnull("msg_offset"), "store").otherwise("topic").alias("kept_in"),
        "fields.*",
    )
    changed_fields = [
        when(~col(name).eqNullSafe(col(f"fields.{name}")), name)
        for name in sorted(PAYLOAD_FIELDS)
    ]
    return (
        join_lookup(incoming_df, materialize(retained_df), "event_id")
        .where(col("fields") != struct(*PAYLOAD_FIELDS))
        .dropDuplicates(list(ARRIVAL_ORDER))
        .select(
            *ARRIVAL_ORDER,
            "event_id",
            "kept_in",
            concat_ws(",", *changed_fields).alias("changed_fields"),
        )
    )


def lateness_by_day(events: DataFrame) -> DataFrame:
    """Report ingestion delay and the number of events that missed a nightly rebuild, per ingest date."""
    event_micros = unix_micros("event_timestamp")
    ingested_micros = unix_micros("ingested_at")
    delay_seconds = (ingested_micros - event_micros) / MICROS_PER_SECOND
    next_rebuild = event_micros + pmod(
        NIGHTLY_HOUR * MICROS_PER_HOUR - event_micros, MICROS_PER_DAY
    )
    return events.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        count("*").alias("event_count"),
        count_if(event_micros.isNull()).alias("undated_count"),
        count_if(event_micros > ingested_micros).alias("future_count"),
        count_if(next_rebuild < ingested_micros).alias("missed_rebuild_count"),
        avg(delay_seconds).alias("mean_delay_seconds"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
