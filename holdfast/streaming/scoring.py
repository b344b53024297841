"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdfast.operators.answers import build_responses, build_prediction_log
from holdfast.operators.messages import to_keyed_json
from holdfast.operators.requests import is_valid, parse_requests
from holdfast.schema import REQUESTS_SCHEMA
from holdfast.sources.registry import ServingModel
from holdfast.sources.topics import Topic
from holdfast.streaming.runner import await_termination, start, make_parquet_writer

RESPONSE_SCHEMA = """
    request_id bigint, batch_id bigint, customer_id string, churn_probability double,
    predicted_churn boolean, risk_tier string,
    top_risk_factors array<struct<feature string, impact double, direction string, value double>>,
    model_version string, error_text string, model_path string
"""


def start_scoring(
    requests: DataFrame,
    model: ServingModel,
    predictions: Topic,
    quarantine_dir: str,
    progress_dir: str,
    interval: str | None = None,
    log_dir: str | None = None,
) -> list[StreamingQuery]:
    """Publish a JSON response per valid request, keyed by customer, and quarantine invalid ones.

    If `log_dir` is set, also write a prediction log. Each request is parsed and scored once, and
    the result is appended to a journal in `progress_dir`. Each sink reads the journal with its own
    query, so the outputs are consistent and each has its sink's delivery guarantee. As a result, a
    response may be delayed by two trigger intervals. Restarting with a different model does not
    rescore requests that are already in the journal.
    """
    journal_dir = f"{progress_dir}/journal"
    scored_df = build_responses(
        parse_requests(requests), model.scorer, model.version
    ).withColumns({"model_version": lit(model.version), "model_path": lit(model.path)})
    scoring_query = start(
        make_parquet_writer(scored_df, journal_dir), f"{progress_dir}/scoring", interval
    )
    if not interval:
        await_termination(scoring_query)

    scored_df = requests.sparkSession.readStream.schema(scored_df.schema).parquet(
        journal_dir
    )
    responses_df = scored_df.where(is_valid()).select(
        StructType.fromDDL(RESPONSE_SCHEMA).names
    )
    invalid_df = scored_df.where(~is_valid()).withColumnRenamed("invalid_body", "body")
    writers = {
        "predictions": predictions.stream_writer(
            to_keyed_json(responses_df, "customer_id")
        ),
        "quarantine": make_parquet_writer(
            invalid_df.select(*REQUESTS_SCHEMA.names, "errors"), quarantine_dir
        ),
    }
    if log_dir:
        writers["log"] = make_parquet_writer(
            build_prediction_log(scored_df, col("model_version")), log_dir
        )
    sink_queries = [
        start(writer, f"{progress_dir}/{name}", interval)
        for name, writer in writers.items()
    ]
    return [scoring_query, *sink_queries]


def read_responses(predictions: Topic) -> DataFrame:
    """Read and decode all responses published to the topic."""
    response = from_json(col("msg_value").cast("string"), RESPONSE_SCHEMA)
    return predictions.read().select(inline(array(response)))
