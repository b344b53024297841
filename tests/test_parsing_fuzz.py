"""Fuzz the parsers with synthetic, mutated JSON and compare with a pure-Python reference."""

import json
import math
import random
import re
from datetime import datetime

import pytest

from holdfast.operators.messages import decode_messages
from holdfast.operators.requests import explode_violations
from holdfast.operators.snapshots import extract_snapshots
from holdfast.schema import ATTRIBUTES, INT, PAYLOAD_SCHEMA, REQUEST_FIELDS
from tests.support import (
    REQUEST,
    SNAPSHOT,
    collect_column,
    make_event,
    make_events_df,
    make_messages_df,
    collect_records,
    make_requests_df,
)

FRAGMENTS = [
    *"{}[]\",:\\ \t\n\r\x00\x0b\x7f\xa0/'-+.eE0179é😀",
    "null",
    "true",
    "\\u00e9",
    "\\u12",
    "NaN",
]
VALUES = [
    "null",
    "true",
    "false",
    '""',
    '" 7 "',
    '"7.5"',
    '"x"',
    "[1]",
    "{}",
    "-0",
    "3.0",
    "1e1",
    "1e400",
]
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
)


def generate_fuzzed_json(fields, seed, count=4000):
    rng = random.Random(seed)
    for _ in range(count):
        pairs = [(name, json.dumps(value)) for name, value in fields.items()]
        pairs += [
            (rng.choice(list(fields)), rng.choice(VALUES))
            for _ in range(rng.randrange(3))
        ]
        rng.shuffle(pairs)
        text = "{" + ", ".join(f'"{name}": {value}' for name, value in pairs) + "}"
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(text), *[rng.randrange(len(text))] * 10])
            text = (
                text[:pos]
                + rng.choice(["", *FRAGMENTS])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def parse_strict_json_object(text):
    def reject_constant(_constant):
        raise ValueError

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_number(value):
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    if (
        type(value) in (int, float)
        or isinstance(value, str)
        and re.fullmatch(decimal_pattern, value)
    ):
        return float(value) if math.isfinite(float(value)) else None
    return None


def is_valid_timestamp(value):
    try:
        return bool(
            re.fullmatch(TIMESTAMP_PATTERN, str(value))
            and datetime.fromisoformat(value)
        )
    except ValueError:
        return False


def expected_reject_reason(text):
    fields = parse_strict_json_object(text)
    if fields is None:
        return "bad_json"
    if fields.get("event_id") is None:
        return "no_event_id"
    if fields.get("customer_id") is None or len(str(fields["customer_id"])) > 20:
        return "bad_customer_id"
    if fields.get("timestamp") is not None and not is_valid_timestamp(
        fields["timestamp"]
    ):
        return "bad_timestamp"
    return None


def expected_request_violations(text):
    fields = parse_strict_json_object(text)
    if fields is None:
        yield "body", "malformed"
        return
    if not isinstance(fields.get("customer_id"), str):
        yield "customer_id", "type" if "customer_id" in fields else "missing"
    elif not fields["customer_id"]:
        yield "customer_id", "range"
    for name, field_type, max_value, default in REQUEST_FIELDS:
        value = fields.get(name, default)
        number = float(value) if isinstance(value, bool) else parse_number(value)
        if number is None or (field_type is int and not number.is_integer()):
            yield name, "type" if name in fields else "missing"
        elif number < 0 or (max_value and number > max_value):
            yield name, "range"


@pytest.mark.parametrize("time", ["2024-02-29T23:59:59.5", "2024-01-10 10:10:10+10:10"])
def test_message_reject_reasons_match_reference(spark, time):
    fields = {
        "event_id": "e",
        "customer_id": "c" * 20,
        "timestamp": time,
        "more": [1.5, {"a": "b"}],
    }
    messages = list(generate_fuzzed_json(fields, seed=1))
    reasons = collect_column(
        decode_messages(make_messages_df(spark, messages)), "reason", "msg_offset"
    )
    assert [
        (msg, reason)
        for msg, reason in zip(messages, reasons)
        if reason != expected_reject_reason(msg)
    ] == []
    assert len(set(reasons)) == 5


def test_payload_number_parsing_matches_reference(spark):
    payloads = list(generate_fuzzed_json(SNAPSHOT, seed=2))
    events = [
        make_event(f"{i:05d}", None, payload=payload)
        for i, payload in enumerate(payloads)
    ]
    for payload, row in zip(
        payloads,
        collect_records(extract_snapshots(make_events_df(spark, events)), "event_id"),
    ):
        for field in PAYLOAD_SCHEMA:
            expected = parse_number(
                (parse_strict_json_object(payload) or {}).get(field.name)
            )
            if expected is not None and field.dataType == INT:
                expected = int(expected) if abs(expected) < 2**31 else None
            assert field.name in ATTRIBUTES or row[field.name] == expected, payload


def test_request_violations_match_reference(spark):
    bodies = list(
        generate_fuzzed_json(REQUEST | {"nps_score": 9, "email_open_rate": 0.5}, seed=3)
    )
    actual = {
        tuple(row)
        for row in explode_violations(make_requests_df(spark, bodies)).collect()
    }
    expected = {
        (i, *violation)
        for i, body in enumerate(bodies)
        for violation in expected_request_violations(body)
    }
    assert [(bodies[row[0]], row) for row in actual ^ expected] == []
