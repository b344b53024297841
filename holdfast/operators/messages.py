"""Encode events as topic messages, and decode, validate and deduplicate them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    struct,
    to_json,
)

from holdfast.functions.parsing import (
    restore_number_format,
    parse_iso_timestamp,
    parse_json_object,
    let,
)
from holdfast.functions.signals import first_match
from holdfast.functions.times import format_iso_timestamp
from holdfast.operators.frames import first_per_key, with_computed_once
from holdfast.operators.snapshots import extract_snapshots
from holdfast.schema import PAYLOAD_FIELDS, REJECTED_MESSAGES_SCHEMA

# Column length limits of the raw table, in code points.
MAX_CUSTOMER_ID_LENGTH = 20
MAX_EVENT_TYPE_LENGTH = 50

# These columns uniquely identify a message and define the arrival order.
ARRIVAL_ORDER = ("msg_partition", "msg_offset")
EVENT_COLUMNS = ("event_id", "customer_id", "event_type", "event_timestamp", "payload")

_ENVELOPE_FIELDS = dict.fromkeys(
    ("event_id", "customer_id", "event_type", "timestamp"), "string"
)


def to_keyed_json(df: DataFrame, key_col: str) -> DataFrame:
    """Serialize each row to UTF-8 JSON in `msg_value`, nulls included, with `key_col` as `msg_key`."""
    value = to_json(struct(*df.columns), {"ignoreNullFields": "false"})
    return df.select(
        col(key_col).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Encode each raw event's envelope and typed payload fields as a message keyed by customer."""
    snapshots = extract_snapshots(events).select(
        "event_id",
        "customer_id",
        "event_type",
        format_iso_timestamp("event_timestamp").alias("timestamp"),
        *PAYLOAD_FIELDS,
    )
    return to_keyed_json(snapshots, "customer_id")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add each message's envelope fields and a rejection `reason`, which is null if it is valid."""
    value = col("msg_value")
    json_text = value.cast("string")

    def build_envelope(fields: Column) -> Column:
        return struct(
            *[
                restore_number_format(json_text, name, fields[name]).alias(name)
                for name in EVENT_COLUMNS[:3]
            ],
            parse_iso_timestamp(fields["timestamp"]).alias("event_timestamp"),
            fields.isNotNull().alias("_is_object"),
            fields["timestamp"].isNotNull().alias("_has_time"),
        )

    rejection_reason = first_match(
        {
            "no_value": value.isNull(),
            "bad_utf8": ~is_valid_utf8(json_text),
            "bad_json": ~col("_is_object"),
            "no_event_id": isnull("event_id"),
            "bad_customer_id": isnull("customer_id")
            | (length("customer_id") > MAX_CUSTOMER_ID_LENGTH),
            "bad_event_type": length("event_type") > MAX_EVENT_TYPE_LENGTH,
            "bad_timestamp": col("_has_time") & isnull("event_timestamp"),
        }
    )
    return (
        with_computed_once(
            messages,
            "_envelope",
            let(parse_json_object(json_text, _ENVELOPE_FIELDS), build_envelope),
        )
        .select(*messages.columns, "_envelope.*")
        .withColumn("reason", rejection_reason)
        .drop("_is_object", "_has_time")
    )


def rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return deduplicated rejected messages with their original bytes and rejection reason."""
    rejected_df = decoded_df.where(isnotnull("reason")).select(
        REJECTED_MESSAGES_SCHEMA.names
    )
    return rejected_df.dropDuplicates(list(ARRIVAL_ORDER))


def accepted_events(decoded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one event per accepted delivery, with the full message text as its payload."""
    accepted_df = decoded_df.where(isnull("reason"))
    return accepted_df.withColumn("payload", col("msg_value").cast("string")).select(
        *EVENT_COLUMNS, *ARRIVAL_ORDER, *passthrough_cols
    )


def deduplicate_events(accepted_df: DataFrame) -> DataFrame:
    """Keep the first record per event ID in arrival order, even if later duplicates differ."""
    return first_per_key(accepted_df, ["event_id"], ARRIVAL_ORDER)
