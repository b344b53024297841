"""Parse untrusted JSON, numbers and timestamps. Invalid input yields null and never fails a task."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_DECIMAL_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_ISO_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_JAVA_DOUBLE_PATTERN = r"\.\d++E|Infinity"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'
_NUMBER_MARKER = "\ue000"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return transform(array(value), body)[0]


def parse_json_object(
    text: Column, field_types: Mapping[str, str], must_fit: bool = True
) -> Column:
    """Parse top-level JSON fields into a struct, given a mapping of field names to SQL types.

    Returns null unless `text` is exactly one strict JSON object whose fields match those types.
    With `must_fit=False`, only the fields that fail to parse are null. Field names are
    case-sensitive, and duplicate keys resolve to the last value.

    `from_json` ignores trailing content after the first value, so the text is parsed as the middle
    element of an array, between two sentinel objects. The sentinels hold a checksum of the text,
    which the text itself cannot contain, so it cannot close the array early and pass validation.
    """
    checksum = _json_checksum(text)
    return let(
        _parse_with_checksum(text, checksum, field_types),
        lambda parsed: _extract_verified_object(parsed, checksum, must_fit),
    )


def with_json_object(
    df: DataFrame, col_name: str, text: Column, field_types: Mapping[str, str]
) -> DataFrame:
    """Add the result of `parse_json_object` as a column.

    Uses projections, which are cheaper than `let` because Spark evaluates `let` without codegen.
    """
    checksum = col("_seal")
    return (
        df.withColumn("_seal", _json_checksum(text))
        .withColumn(col_name, _parse_with_checksum(text, checksum, field_types))
        .withColumn(
            col_name, _extract_verified_object(col(col_name), checksum, must_fit=True)
        )
        .drop("_seal")
    )


def _json_checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _parse_with_checksum(
    text: Column, checksum: Column, field_types: Mapping[str, str]
) -> Column:
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in field_types.items()
    )
    wrapped_json = concat(
        lit('{"items":[{"_seal":"'),
        checksum,
        lit('"},'),
        text,
        lit(',{"_seal":"'),
        checksum,
        lit('"}]}'),
    )
    schema = f"items array<struct<{fields_ddl}, _seal: string>>, fault string"
    return from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _extract_verified_object(
    parsed: Column, checksum: Column, must_fit: bool
) -> Column:
    items = parsed["items"]
    is_valid = (
        (parsed["fault"].isNull() | (not must_fit))
        & (size(items) == 3)
        & (get(items, 0)["_seal"] == checksum)
        & (get(items, 2)["_seal"] == checksum)
    )
    return when(is_valid, get(items, 1))


def replace_json_fields(
    json_struct: Column, compute_fields: Callable[[Column], Mapping[str, Column]]
) -> Column:
    """Replace the fields of a `parse_json_object` struct with those returned by `compute_fields`."""

    def rebuild_struct(parsed: Column) -> Column:
        fields = {**compute_fields(parsed), "_seal": parsed["_seal"]}
        aliased = [value.alias(name) for name, value in fields.items()]
        return when(parsed.isNotNull(), struct(*aliased))

    return let(json_struct, rebuild_struct)


def may_be_reformatted(value: Column) -> Column:
    """Check whether the JSON parser may have reformatted `value` as a Java double.

    Two cheap substring checks skip the regex for most values.
    """
    return (value.contains(".") | value.contains("Infinity")) & value.rlike(
        _JAVA_DOUBLE_PATTERN
    )


def restore_number_format(text: Column, field_name: str, value: Column) -> Column:
    """Restore the original number formatting of a non-string JSON value parsed as a string.

    `parse_json_object` formats numbers as Java doubles, so very large or small ones get an exponent
    and may lose precision. In that case, `text` is reparsed with every number quoted and marked.
    """
    marked_json = regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    marked_value = parse_json_object(marked_json, {field_name: "string"})[field_name]
    original_value = regexp_replace(
        marked_value, rf'"?{_NUMBER_MARKER}([\d.eE+-]+){_NUMBER_MARKER}"?', "$1"
    )
    return when(may_be_reformatted(value), original_value).otherwise(value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring leading and trailing spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(number) <= sys.float_info.max


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    with_offset = when(
        text.rlike(rf"{_ISO_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z"))
    ).when(text.rlike(rf"{_ISO_TIMESTAMP_PATTERN}{_ISO_OFFSET_PATTERN}\z"), text)
    return with_offset.try_cast("timestamp")
