"""Validate scoring requests and convert them to model inputs, without any shuffles."""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    parse_json,
    schema_of_variant,
    size,
    when,
)

from holdfast.functions.parsing import (
    parse_decimal,
    parse_json_object,
    let,
    replace_json_fields,
    with_json_object,
)
from holdfast.functions.signals import derived_feature_columns, default_history_features
from holdfast.operators.frames import with_computed_once
from holdfast.schema import FEATURES, REQUEST_FIELDS, RequestField

_NUMERIC_FIELDS = [field.name for field in REQUEST_FIELDS]
_CUSTOMER_ID_CHECKS = {
    "missing": "_sent.customer_id IS NULL",
    "type": "schema_of_variant(_sent.customer_id) != 'STRING'",
    "range": "string(_sent.customer_id) = ''",
}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each `body`, adding its validation `errors`, `customer_id` and numeric fields.

    Missing optional fields take their defaults. Parsed values are undefined for a request that
    has errors.
    """
    body = col("body")
    field_types = {"customer_id": "variant", **dict.fromkeys(_NUMERIC_FIELDS, "double")}
    fast_path_df = with_json_object(
        requests, "_plain", when(~body.contains("null"), body), field_types
    )
    parsed_df = with_computed_once(fast_path_df, "_sent", _parse_body_fields())
    numeric_cols = [
        coalesce(f"_sent.{field.name}", lit(field.default)).alias(field.name)
        for field in REQUEST_FIELDS
    ]
    customer_id = col("_sent.customer_id").cast("string").alias("customer_id")
    return parsed_df.select(
        *requests.columns,
        _build_validation_errors().alias("errors"),
        customer_id,
        *numeric_cols,
    )


def is_valid() -> Column:
    return size("errors") == 0


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Parse requests and return those that pass validation."""
    return parse_requests(requests).where(is_valid()).drop("body", "errors")


def explode_violations(requests: DataFrame) -> DataFrame:
    """Return one row per request and invalid field."""
    return parse_requests(requests).select("request_id", inline("errors"))


def with_model_inputs(parsed_df: DataFrame) -> DataFrame:
    """Add derived and default history features to parsed requests and cast all features to double."""
    passthrough_cols = [
        name for name in parsed_df.columns if name not in _NUMERIC_FIELDS
    ]
    features_df = parsed_df.withColumns(
        {**derived_feature_columns(), **default_history_features()}
    )
    return features_df.selectExpr(
        *passthrough_cols, *[f"double({name}) AS {name}" for name in FEATURES]
    )


@cache
def _parse_body_fields() -> Column:
    """Parse the body's fields. A numeric field is null if absent and NaN if it is not a number.

    Most bodies take the fast path, parsing directly to doubles in `_plain`. It cannot distinguish
    null from absent or accept quoted numbers, so bodies that may contain either are parsed as variants.
    """
    body = col("body")
    string_fields = parse_json_object(
        body, dict.fromkeys(["customer_id", *_NUMERIC_FIELDS], "string")
    )
    variant_fields = parse_json_object(
        body,
        dict.fromkeys(["customer_id", *_NUMERIC_FIELDS], "variant"),
        must_fit=False,
    )
    fallback = let(
        variant_fields,
        lambda variants: replace_json_fields(
            string_fields, lambda strings: _build_typed_fields(variants, strings)
        ),
    )
    return coalesce("_plain", fallback)


def _build_typed_fields(
    variant_fields: Column, string_fields: Column
) -> dict[str, Column]:
    """Build typed fields. One with text but no variant (an object with duplicate keys) is JSON null."""
    json_null = parse_json(lit("null"))

    def get_variant(name: str) -> Column:
        return coalesce(
            variant_fields[name], when(string_fields[name].isNotNull(), json_null)
        )

    def parse_number(name: str) -> Column:
        variant = get_variant(name)
        parsed_number = coalesce(parse_decimal(string_fields[name]), lit(math.nan))
        is_boolean = schema_of_variant(variant) == "BOOLEAN"
        return when(is_boolean, variant.cast("double")).when(
            variant.isNotNull(), parsed_number
        )

    return {
        "customer_id": get_variant("customer_id"),
        **{name: parse_number(name) for name in _NUMERIC_FIELDS},
    }


def _build_validation_errors() -> Column:
    """Return each field's first error. A single predicate lets valid requests skip building the array."""
    checks = {"customer_id": _CUSTOMER_ID_CHECKS}
    checks |= {field.name: _build_numeric_checks(field) for field in REQUEST_FIELDS}
    failure_conditions, error_structs = [], []
    for name, field_checks in checks.items():
        cases = " ".join(
            f"WHEN {condition} THEN '{error_type}'"
            for error_type, condition in field_checks.items()
        )
        error_structs.append(
            f"struct('{name}' AS field_name, CASE {cases} END AS problem)"
        )
        failure_conditions.append(f"({' OR '.join(field_checks.values())})")
    return expr(f"""
        CASE WHEN _sent IS NULL THEN array(struct('body' AS field_name, 'malformed' AS problem))
             WHEN {" OR ".join(failure_conditions)}
             THEN filter(array({", ".join(error_structs)}), finding -> finding.problem IS NOT NULL)
             ELSE array() END""")


def _build_numeric_checks(field: RequestField) -> dict[str, str]:
    value = f"_sent.{field.name}"
    is_fractional = f"{value} != rint({value})" if field.kind is int else "false"
    exceeds_max = "false" if field.upper is None else f"{value} > {field.upper}"
    return {
        "missing": f"{value} IS NULL" if field.default is None else "false",
        "type": f"abs({value}) >= double('Infinity') OR {is_fractional}",
        "range": f"{value} < 0 OR {exceeds_max}",
    }
