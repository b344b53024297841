"""Tests for message, payload and request parsing. All malformed input is synthetic."""

import json

import pytest

from holdfast.operators.messages import decode_messages, encode_events
from holdfast.operators.requests import (
    filter_valid_requests,
    explode_violations,
    with_model_inputs,
)
from holdfast.operators.snapshots import extract_snapshots, profile_payloads
from holdfast.schema import PAYLOAD_FIELDS
from tests.support import (
    REQUEST,
    collect_column,
    make_event,
    make_events_df,
    make_message_json,
    make_messages_df,
    collect_records,
    make_requests_df,
    parse_utc,
)

VALID_MESSAGE = '{"event_id": "e", "customer_id": "c"}'
INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    f"[{VALID_MESSAGE}]",
    VALID_MESSAGE[:-1],
    VALID_MESSAGE + VALID_MESSAGE,
    f"{VALID_MESSAGE},{VALID_MESSAGE}",
    VALID_MESSAGE + " trailing",
    VALID_MESSAGE + "]}",
    VALID_MESSAGE + '],"items":[{},' + VALID_MESSAGE,
    VALID_MESSAGE + ',{"_seal":"0"}]}',
    VALID_MESSAGE.replace('"', "'"),
    VALID_MESSAGE.replace("}", ",}"),
    VALID_MESSAGE.replace('"e"', "NaN"),
    VALID_MESSAGE.replace('"e"', "01"),
    VALID_MESSAGE.replace('"e"', "[1 2]"),
    VALID_MESSAGE.replace('"e"', '"a\tb"'),
    VALID_MESSAGE.replace("}", ', "other": "\\q"}'),
    VALID_MESSAGE.replace("}", "/* remark */}"),
    "\ufeff" + VALID_MESSAGE,
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def decode_column(spark, values, column_name):
    return collect_column(
        decode_messages(make_messages_df(spark, values)), column_name, "msg_offset"
    )


def extract_column(spark, field_name, json_values):
    events = [
        make_event(f"{i:03d}", None, payload=f'{{"{field_name}": {json_value}}}')
        for i, json_value in enumerate(json_values)
    ]
    return collect_column(
        extract_snapshots(make_events_df(spark, events)), field_name, "event_id"
    )


def collect_violations(spark, bodies):
    violations = [{} for _ in bodies]
    for row in explode_violations(make_requests_df(spark, bodies)).collect():
        violations[row.request_id][row.field_name] = row.problem
    return violations


def test_rejects_anything_but_a_single_strict_json_object(spark):
    assert set(decode_column(spark, INVALID_JSON_OBJECTS, "reason")) == {"bad_json"}
    bodies = [None, *INVALID_JSON_OBJECTS]
    assert collect_violations(spark, bodies) == [{"body": "malformed"}] * len(bodies)


def test_message_gets_first_matching_reject_reason(spark):
    cases = {
        None: "no_value",
        VALID_MESSAGE.replace("c", "é").encode("latin-1"): "bad_utf8",
        b'{"event_id": "\xed\xa0\x80"}': "bad_utf8",
        "{}": "no_event_id",
        '{"Event_Id": "e", "inner": {"event_id": "e"}}': "no_event_id",
        VALID_MESSAGE.replace("}", ', "event_id": null}'): "no_event_id",
        make_message_json("e", customer_id=None, timestamp="never"): "bad_customer_id",
        make_message_json("e", customer_id="c" * 21): "bad_customer_id",
        make_message_json(
            "e", event_type="t" * 51, timestamp="never"
        ): "bad_event_type",
        make_message_json("", customer_id="😀" * 20, event_type="t" * 50): None,
        make_message_json("e", customer_id="", _seal=[1], fault="x", items=3): None,
        f"\n {VALID_MESSAGE}\r\n\t": None,
    }
    assert decode_column(spark, cases, "reason") == list(cases.values())


def test_non_string_ids_decode_as_json_text(spark):
    values = [
        make_message_json(event_id)
        for event_id in (7, True, [1, "a"], {"a": None}, " e ")
    ]
    assert decode_column(spark, values, "event_id") == [
        "7",
        "true",
        '[1,"a"]',
        '{"a":null}',
        " e ",
    ]


def test_timestamps_without_offset_default_to_utc(spark):
    cases = {
        "2024-03-10T02:30:00": "2024-03-10T02:30:00",
        "2024-02-29 23:59:59.5": "2024-02-29T23:59:59.500000",
        "2024-01-01T00:00:00.000001Z": "2024-01-01T00:00:00.000001",
        "2024-01-01T00:00:00+05:30": "2023-12-31T18:30:00",
        "1969-12-31T23:00:00-02:00": "1970-01-01T01:00:00",
        None: None,
    }
    values = [make_message_json("e", timestamp=raw_ts) for raw_ts in cases]
    assert decode_column(spark, values, "event_timestamp") == [
        parse_utc(ts) for ts in cases.values()
    ]
    assert set(decode_column(spark, values, "reason")) == {None}


def test_rejects_invalid_or_malformed_timestamps(spark):
    timestamps = [
        "",
        "2024-01-01",
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "2024-1-1T00:00:00",
        "2024-01-01T00:00:00.1234567",
        "2024-01-01T00:00:00\n",
        "2024-01-01T00:00:00+0100",
        "2024-01-01T00:00:00+25:00",
        "0000-01-01T00:00:00",
        1704067200,
    ]
    values = [make_message_json("e", timestamp=ts) for ts in timestamps]
    assert decode_column(spark, values, "reason") == ["bad_timestamp"] * len(timestamps)


def test_int_fields_truncate_toward_zero_and_are_null_on_overflow(spark):
    cases = {
        "12": 12,
        "12.7": 12,
        "-12.7": -12,
        '" 12.7 "': 12,
        "1e2": 100,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": None,
        "9" * 40: None,
        '1, "tenure_months": 2': 2,
        '1, "tenure_months": "many"': None,
    }
    assert extract_column(spark, "tenure_months", cases) == list(cases.values())


def test_non_finite_or_non_decimal_values_parse_as_null(spark):
    invalid_values = ["null", "true", "[1]", '{"a": 1}', "1e999"]
    invalid_values += map(
        json.dumps, ["", "1,5", "£3", "NaN", "Infinity", "1d", "0x1p3", "\t1", "1\n"]
    )
    assert set(extract_column(spark, "monthly_charges", invalid_values)) == {None}
    valid_values = ['"-.5"', '"+3."', "12345678.9", '"0.1"']
    assert extract_column(spark, "monthly_charges", valid_values) == [
        -0.5,
        3.0,
        12345678.9,
        0.1,
    ]


def test_string_fields_are_not_normalized(spark):
    json_values = ['" Basic "', '"\\u00e9"', "3", '[1, {"a": false}]', "null"]
    assert extract_column(spark, "plan", json_values) == [
        " Basic ",
        "é",
        "3",
        '[1,{"a":false}]',
        None,
    ]


def test_profile_counts_each_value_in_exactly_one_category(spark):
    payloads = ["{broken", '{"Plan": "Basic"}', '{"plan": null, "nps_score": "high"}']
    payloads += [
        '{"plan": "basic", "nps_score": null}',
        '{"plan": "Basic", "nps_score": "99"}',
    ]
    events_df = make_events_df(
        spark, [make_event("e", None, payload=payload) for payload in payloads]
    )
    counts = {
        name: tuple(field_counts)
        for name, *field_counts in profile_payloads(events_df).collect()
    }
    assert counts["plan"] == (2, 1, 0, 1, 1)
    assert counts["nps_score"] == (2, 1, 1, 0, 1)
    assert counts["churned"] == (5, 0, 0, 0, 0)


def test_encoded_messages_have_all_fields_and_full_precision_timestamps(spark):
    timestamps = [
        "2024-03-10T02:30:00",
        "2024-11-03T04:00:00.120000",
        "1969-12-31T23:59:59.000001",
        None,
    ]
    events = [
        make_event(str(i), ts, "C_ä ", region="Öst", note="x")
        for i, ts in enumerate(timestamps)
    ]
    messages = encode_events(make_events_df(spark, events)).collect()
    bodies = sorted(
        (json.loads(row.msg_value) for row in messages),
        key=lambda body: body["event_id"],
    )
    assert {bytes(row.msg_key).decode() for row in messages} == {"C_ä "}
    assert [body["timestamp"] for body in bodies] == timestamps
    assert set(bodies[0]) == {
        "event_id",
        "customer_id",
        "event_type",
        "timestamp",
        *PAYLOAD_FIELDS,
    }
    assert (
        bodies[0]["region"],
        bodies[0]["nps_score"],
        bodies[0]["tenure_months"],
    ) == ("Öst", None, 12)


def test_reports_all_request_violations(spark):
    without_tenure = {
        name: value for name, value in REQUEST.items() if name != "tenure_months"
    }
    cases = [
        (without_tenure | {"Tenure_Months": 3}, {"tenure_months": "missing"}),
        (REQUEST | {"tenure_months": -1}, {"tenure_months": "range"}),
        (REQUEST | {"email_open_rate": 1.5}, {"email_open_rate": "range"}),
        (REQUEST | {"customer_id": ""}, {"customer_id": "range"}),
        (REQUEST | {"customer_id": 7}, {"customer_id": "type"}),
        (REQUEST | {"customer_id": None}, {"customer_id": "type"}),
        (REQUEST | {"nps_score": None}, {"nps_score": "type"}),
        (REQUEST | {"nps_score": "true"}, {"nps_score": "type"}),
        (REQUEST | {"nps_score": [7]}, {"nps_score": "type"}),
        (REQUEST | {"nps_score": 11.5}, {"nps_score": "type"}),
        (
            REQUEST | {"nps_score": 11, "total_charges": ""},
            {"nps_score": "range", "total_charges": "type"},
        ),
        (json.dumps(REQUEST).replace("906", "1e999"), {"total_charges": "type"}),
        (
            json.dumps(REQUEST).replace("906", '{"a": 1, "a": 2}'),
            {"total_charges": "type"},
        ),
        (json.dumps(REQUEST).replace("906", '-1, "total_charges": 1'), {}),
        (REQUEST | {"customer_id": " null ", "nps_score": 10.0, "unknown": None}, {}),
        (
            REQUEST
            | {"customer_id": "7", "nps_score": " 3 ", "billing_issues_flag": True},
            {},
        ),
    ]
    assert collect_violations(spark, [body for body, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_model_inputs_apply_defaults_and_impute_history_features(spark):
    high_risk_request = REQUEST | {
        "num_logins_last_30d": True,
        "last_login_days_ago": 45,
        "num_support_calls_3m": "10",
        "num_complaints_6m": 5,
        "num_late_payments": 4,
        "nps_score": 2,
        "email_open_rate": 0.02,
        "referrals_made": 2**40,
    }
    requests_df = make_requests_df(
        spark, [REQUEST | {"nps_score": 9}, high_risk_request]
    )
    low_risk, high_risk = collect_records(
        with_model_inputs(filter_valid_requests(requests_df)), "request_id"
    )
    assert (
        low_risk["email_open_rate"],
        low_risk["is_promoter"],
        low_risk["is_dormant"],
    ) == (0.4, 1, 0)
    expected = {
        "charges_per_tenure": 5.807692,
        "total_vs_expected_ratio": 0.998897,
        "logins_per_feature": 0.166667,
        "is_dormant": 1,
        "engagement_score": 1.96,
        "support_distress_score": 39,
        "calls_per_tenure": 0.769231,
        "is_detractor": 1,
        "risk_composite": 4.547,
        "referrals_made": 2**40,
        "rolling_avg_support_calls": 10,
        "prev_monthly_charges": 75.5,
        "charges_change_pct": 0,
    }
    assert {name: high_risk[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_non_string_fields_preserve_numeric_literals(spark):
    literals = [
        "12345678.5",
        "0.0001",
        "-1234567890123456.5",
        "1e999",
        "2e999",
        "7",
        "1.5",
        "true",
    ]
    cases = {
        **{literal: literal for literal in literals},
        '"1.0E7"': "1.0E7",
        '[1, "\\"2", 0.00001]': '[1,"\\"2",0.00001]',
    }
    note = json.dumps('1 \\ " ' * 20_000)
    payloads = [
        f'{{"note": {note}, "event_id": {value}, "customer_id": {value}, "plan": {value}}}'
        for value in cases
    ]
    decoded = collect_records(
        decode_messages(make_messages_df(spark, payloads)), "msg_offset"
    )
    actual = [(row["event_id"], row["customer_id"], row["reason"]) for row in decoded]
    assert actual == [(expected, expected, None) for expected in cases.values()]
    events = [
        make_event(str(i), None, payload=payload) for i, payload in enumerate(payloads)
    ]
    events_df = make_events_df(spark, events)
    assert collect_column(extract_snapshots(events_df), "plan", "event_id") == list(
        cases.values()
    )
