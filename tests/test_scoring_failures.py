import json

import numpy as np
import pyarrow as pa
import pytest

from holdfast.functions.isolation import apply_kernel
from holdfast.functions.vectors import matrix_to_vectors
from holdfast.operators.answers import score_and_log_requests
from holdfast.operators.monitoring import service_metrics
from holdfast.operators.requests import parse_requests
from holdfast.plans.scoring import log_responses, score_requests, count_by_status
from holdfast.schema import CALL_LOG_SCHEMA, FEATURES
from holdfast.sources.tables import AppendTable
from holdfast.sources.topics import FolderTopic
from holdfast.streaming.runner import await_termination, replay_as_stream
from holdfast.streaming.scoring import read_responses, start_scoring
from tests.support import (
    REQUEST,
    assert_same_rows,
    collect_column,
    collect_records,
    make_requests_df,
    make_serving_model,
)

REQUEST_BODIES = [
    REQUEST,
    REQUEST | {"customer_id": "C_2", "tenure_months": 13},
    "{",
    json.dumps(REQUEST),
]
RESULT_TYPE = pa.struct({"first": pa.float64(), "error_text": pa.string()})


@pytest.fixture
def faulty_model(spark):
    def raise_on_tenure_13(inputs):
        if (inputs[:, 0] == 13).any():
            raise ValueError("unlucky")

    model = make_serving_model(spark)
    return model._replace(scorer=model.scorer.guarded_by(raise_on_tenure_13))


def test_failed_request_gets_error_response_without_affecting_others(
    spark, tmp_path, faulty_model
):
    requests_df = make_requests_df(spark, REQUEST_BODIES, batch_id=7)
    baseline = collect_records(
        score_requests(requests_df, make_serving_model(spark), f"{tmp_path}/a"),
        "request_id",
    )
    responses_df = score_requests(requests_df, faulty_model, f"{tmp_path}/b")
    first, failed, *rest = collect_records(responses_df, "request_id")
    assert [first, *rest] == [baseline[0], *baseline[2:]]
    assert (failed["status"], failed["customer_id"]) == ("error", "C_2")
    assert failed["error_text"] == "ValueError: unlucky"
    assert (
        failed["churn_probability"]
        is failed["risk_tier"]
        is failed["top_risk_factors"]
        is None
    )
    assert spark.read.parquet(f"{tmp_path}/b/batch_totals").collect() == [
        (7, 4, 2, 1, 1)
    ]
    assert count_by_status(responses_df) == {"success": 2, "error": 1, "invalid": 1}

    log_table = AppendTable(spark, f"{tmp_path}/log", CALL_LOG_SCHEMA)
    for _ in range(2):
        log_responses(responses_df, faulty_model, log_table)
    assert_same_rows(
        log_table.read(),
        score_and_log_requests(
            parse_requests(requests_df), faulty_model.scorer, "local"
        ),
    )
    counters_df = (
        service_metrics(log_table.read()).where("metric = 'requests'").drop("metric")
    )
    assert dict(counters_df.collect()) == count_by_status(responses_df)


def test_stream_publishes_error_and_continues(spark, tmp_path, faulty_model):
    topic = FolderTopic(spark, f"{tmp_path}/predictions")
    for stream_df in replay_as_stream([make_requests_df(spark, REQUEST_BODIES)]):
        await_termination(
            start_scoring(
                stream_df, faulty_model, topic, f"{tmp_path}/bad", f"{tmp_path}/done"
            )
        )
    errors = collect_column(read_responses(topic), "error_text", by="request_id")
    assert errors == [None, "ValueError: unlucky", None]


def test_failing_row_is_isolated_by_bisection():
    batch_sizes = []

    def kernel(inputs):
        batch_sizes.append(len(inputs))
        if 700 in inputs[:, 0]:
            raise KeyError
        return [pa.array(inputs[:, 0])]

    vectors = matrix_to_vectors(
        np.arange(1024.0)[:, None].repeat(len(FEATURES), axis=1)
    )
    results = apply_kernel(kernel, vectors, RESULT_TYPE, isolate=True).to_pylist()
    assert [row["first"] for row in results] == [*range(700), None, *range(701, 1024)]
    assert results[700]["error_text"].startswith("KeyError")
    assert len(batch_sizes) == 21


@pytest.mark.parametrize("fault, isolate", [(MemoryError, True), (ValueError, False)])
def test_fatal_or_unisolated_errors_propagate(fault, isolate):
    def kernel(inputs):
        raise fault

    with pytest.raises(fault):
        apply_kernel(
            kernel,
            matrix_to_vectors(np.zeros((2, len(FEATURES)))),
            RESULT_TYPE,
            isolate,
        )
