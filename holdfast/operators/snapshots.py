"""Parsing raw JSON payloads into typed customer snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    when,
)

from holdfast.functions.parsing import (
    restore_number_format,
    parse_decimal,
    is_finite,
    parse_json_object,
    may_be_reformatted,
    replace_json_fields,
    with_json_object,
)
from holdfast.functions.signals import first_match
from holdfast.operators.frames import from_names, union_all, with_computed_once
from holdfast.schema import (
    ATTRIBUTES,
    CATEGORIES,
    DOUBLE,
    INT,
    PAYLOAD_SCHEMA,
    PAYLOAD_FIELDS,
)


def extract_snapshots(
    events_df: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Replace the `payload` column with one typed column per field.

    Numbers may be quoted or padded, and fractions in int fields are truncated toward zero.
    Unparseable values become null: no row is dropped and no value fails the job.
    """
    passthrough_cols = [name for name in events_df.columns if name != "payload"]
    field_types = {
        name: "string" if name in ATTRIBUTES else "double" for name in fields
    }
    first_pass_df = with_json_object(events_df, "_plain", col("payload"), field_types)
    attribute_text = concat_ws(
        " ", *[f"_plain.{name}" for name in fields if name in ATTRIBUTES]
    )
    checked_df = first_pass_df.withColumn(
        "_plain", when(~may_be_reformatted(attribute_text), col("_plain"))
    )
    parsed_fields = coalesce("_plain", _reparse_payload_fields(tuple(fields)))
    parsed_df = with_computed_once(checked_df, "_members", parsed_fields)
    return parsed_df.select(
        *passthrough_cols, *[_get_typed_field(name).alias(name) for name in fields]
    )


@cache
def _reparse_payload_fields(fields: tuple[str, ...]) -> Column:
    """Reparse the fields as strings, as a fallback for payloads the typed parse cannot handle."""
    payload = col("payload")

    def convert_field(name: str, raw_value: Column) -> Column:
        return (
            restore_number_format(payload, name, raw_value)
            if name in ATTRIBUTES
            else parse_decimal(raw_value)
        )

    return replace_json_fields(
        parse_json_object(payload, dict.fromkeys(fields, "string")),
        lambda raw_values: {
            name: convert_field(name, raw_values[name]) for name in fields
        },
    )


def _get_typed_field(name: str) -> Column:
    value = col(f"_members.{name}")
    data_type = PAYLOAD_SCHEMA[name].dataType
    if data_type == INT:
        return value.try_cast("int")
    return when(is_finite(value), value) if data_type == DOUBLE else value


def profile_payloads(events_df: DataFrame) -> DataFrame:
    """Count the absent, null, unreadable, unknown-category and good values of each payload field.

    Only payloads with an invalid field are reparsed to determine the error type.
    """
    snapshots_df = extract_snapshots(
        events_df.select("payload", col("payload").alias("text"))
    )
    flagged_df = with_computed_once(
        snapshots_df, "faults", array(*map(_classify_field_error, PAYLOAD_FIELDS))
    )
    raw_values = parse_json_object(col("text"), dict.fromkeys(PAYLOAD_FIELDS, "string"))
    invalid_df = flagged_df.where(array_max("faults").isNotNull())
    invalid_df = with_computed_once(invalid_df, "sent", raw_values)
    per_field_df = invalid_df.select(
        when(isnotnull("sent"), json_object_keys("text"))
        .otherwise(array())
        .alias("names"),
        arrays_zip(
            lit(list(PAYLOAD_FIELDS)).alias("field_name"),
            array(*[f"sent.{name}" for name in PAYLOAD_FIELDS]).alias("value"),
            col("faults").alias("fault"),
        ).alias("fields"),
    ).select("names", inline("fields"))
    error_type = first_match(
        {"absent": ~array_contains("names", col("field_name")), "null": isnull("value")}
    ).otherwise(col("fault"))
    errors_df = per_field_df.where(isnotnull("fault")).select(
        "field_name", error_type.alias("kind")
    )

    all_fields_df = from_names(events_df.sparkSession, "field_name", PAYLOAD_FIELDS)
    error_counts = [
        count_if(col("kind") == name).alias(f"{name}_count")
        for name in ("absent", "null", "unreadable", "unknown")
    ]
    good_count = (events_df.count() - count("kind")).alias("good_count")
    return (
        union_all([errors_df, all_fields_df])
        .groupBy("field_name")
        .agg(*error_counts, good_count)
    )


def _classify_field_error(name: str) -> Column:
    error_conditions = {"unreadable": isnull(name)}
    if name in CATEGORIES:
        error_conditions["unknown"] = ~col(name).isin(*CATEGORIES[name].values)
    return first_match(error_conditions)
