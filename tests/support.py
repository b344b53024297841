"""Helpers for building small test inputs and comparing results."""

import json
import math
import tempfile
from datetime import datetime, timezone

import duckdb
import numpy as np
import pyarrow as pa

from holdfast.operators.frames import from_records
from holdfast.operators.scoring import Scorer
from holdfast.queries.sql import load_sql
from holdfast.schema import (
    FEATURES,
    MESSAGES_SCHEMA,
    MODEL_NODES_SCHEMA,
    RAW_EVENTS_SCHEMA,
    REQUESTS_SCHEMA,
    TABLE_SCHEMAS,
)
from holdfast.sources.registry import ServingModel

# All customers, events, requests and models in these tests are synthetic.
SNAPSHOT = {
    "plan": "Premium",
    "contract_type": "annual",
    "payment_method": "paypal",
    "tenure_months": 12,
    "monthly_charges": 50.0,
    "num_logins_last_30d": 10,
    "num_support_calls_3m": 1,
    "churned": 0,
}
REQUEST = {
    "customer_id": "C_1",
    "tenure_months": 12,
    "monthly_charges": 75.5,
    "total_charges": 906,
    "plan_encoded": 1,
    "contract_encoded": 0,
    "payment_encoded": 0,
}
TWO_TREES = [
    (0, 0, "num_support_calls_3m", 2.5, 1, 2, 0.0, 100.0),
    (0, 1, "leaf", 0.0, -1, -1, -2.0, 70.0),
    (0, 2, "nps_score", 3.5, 3, 4, 0.0, 30.0),
    (0, 3, "leaf", 0.0, -1, -1, 1.5, 20.0),
    (0, 4, "leaf", 0.0, -1, -1, 0.0, 10.0),
    (1, 0, "monthly_charges", 60.0, 1, 2, 0.0, 100.0),
    (1, 1, "leaf", 0.0, -1, -1, -0.5, 60.0),
    (1, 2, "leaf", 0.0, -1, -1, 0.5, 40.0),
]


def parse_utc(text):
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_event(
    event_id, time, customer="C_1", ingested="2024-04-01", payload=None, **overrides
):
    return {
        "event_id": event_id,
        "customer_id": customer,
        "event_timestamp": parse_utc(time),
        "ingested_at": parse_utc(ingested),
        "payload": json.dumps(SNAPSHOT | overrides) if payload is None else payload,
    }


def make_events_df(spark, events):
    return from_records(spark, events, RAW_EVENTS_SCHEMA)


def make_message_json(event_id, **overrides):
    return json.dumps(
        {"event_id": event_id, "customer_id": "C_1", **SNAPSHOT, **overrides}
    )


def make_messages_df(spark, values, first_offset=0, time="2024-05-01"):
    messages = [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_time": parse_utc(time),
            "msg_value": value.encode() if isinstance(value, str) else value,
        }
        for offset, value in enumerate(values, first_offset)
    ]
    return from_records(spark, messages, MESSAGES_SCHEMA)


def make_requests_df(spark, bodies, first_id=0, time="2024-04-25", batch_id=None):
    requests = [
        {
            "request_id": request_id,
            "batch_id": batch_id,
            "received_at": parse_utc(time),
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for request_id, body in enumerate(bodies, first_id)
    ]
    return from_records(spark, requests, REQUESTS_SCHEMA)


def make_nodes_df(spark, nodes=TWO_TREES, model_path="local"):
    records = [
        dict(zip(MODEL_NODES_SCHEMA.names, (model_path, *node))) for node in nodes
    ]
    return from_records(spark, records, MODEL_NODES_SCHEMA)


def make_serving_model(spark, nodes=TWO_TREES):
    return ServingModel(
        Scorer.from_nodes(make_nodes_df(spark, nodes)), "local", "local"
    )


def make_matrix_df(spark, vectors, labels):
    """Build a feature matrix with zero-padded vectors and event IDs `e0000`, `e0001`, etc."""
    padded = np.pad(
        np.asarray(vectors, float), [(0, 0), (0, len(FEATURES) - len(vectors[0]))]
    )
    columns = {
        "event_id": [f"e{i:04d}" for i in range(len(vectors))],
        "features": padded.tolist(),
        "churned": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_records(df, *sort_cols):
    """Collect a DataFrame as dictionaries sorted by `sort_cols`, with timestamps in UTC."""
    return sorted(
        _to_utc_records(df.toArrow()), key=lambda row: [row[name] for name in sort_cols]
    )


def collect_column(df, col_name, by):
    return [row[col_name] for row in collect_records(df, by)]


def run_sql(data_dir, sql):
    with (
        tempfile.TemporaryDirectory() as spill_dir,
        duckdb.connect(
            config={"memory_limit": "6GB", "temp_directory": spill_dir}
        ) as conn,
    ):
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def get_expected_rows(data_dir, query_name):
    return _to_utc_records(run_sql(data_dir, load_sql(query_name)))


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables match, ignoring row order (1e-9 float tolerance)."""
    actual, expected = (
        dataset if isinstance(dataset, pa.Table) else dataset.toArrow()
        for dataset in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        field.name for field in actual.schema if "double" not in str(field.type)
    ]

    def to_sorted_records(table):
        return sorted(
            _to_utc_records(table),
            key=lambda row: [repr(row[name]) for name in sort_cols],
        )

    for actual_row, expected_row in zip(
        to_sorted_records(actual), to_sorted_records(expected)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, actual_row


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def _to_utc_records(table):
    utc_fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def _values_match(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
