"""Command-line interface: `python -m holdfast JOB --option ...`.

Each job is a function in this module. Its parameters become CLI options and its docstring becomes
the help text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.commands import CommandLine
from holdfast.functions.histograms import DRIFT_THRESHOLD
from holdfast.functions.times import now
from holdfast.models.selection import Budget
from holdfast.operators.drift import baseline_start
from holdfast.operators.versions import MODEL_NAME, PRODUCTION
from holdfast.plans.backtest import backtest_retraining
from holdfast.plans.calibration import (
    calibrate_model,
    compute_calibrated_risk,
    load_calibration,
)
from holdfast.plans.drift import check_drift
from holdfast.plans.events import merge_messages, publish_events
from holdfast.plans.feature_store import (
    build_feature_store,
    refresh_feature_store,
    sync_database,
)
from holdfast.plans.nightly import retrain, retrain_from_features
from holdfast.plans.promotion import promote_if_better
from holdfast.plans.scoring import log_responses, score_feature_table, score_requests
from holdfast.plans.training import train as train_model
from holdfast.schema import (
    CALL_LOG_SCHEMA,
    NUMBERED_EVENTS_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    RAW_EVENTS_SCHEMA,
    REQUESTS_SCHEMA,
)
from holdfast.sources.database import CONNECTIONS, Database
from holdfast.sources.registry import Registry
from holdfast.sources.stores import (
    RawTable,
    open_feature_store,
    open_features,
    open_quarantine_table,
    open_raw_table,
    open_raw_database_table,
)
from holdfast.sources.tables import AppendTable
from holdfast.sources.topics import open_topic
from holdfast.streaming import monitoring
from holdfast.streaming.batched_ingest import BATCH_LIMIT, start_batched_ingest
from holdfast.streaming.dedup import start_bounded_dedup
from holdfast.streaming.ingest import make_feature_updater, start_ingest
from holdfast.streaming.risk import RiskTableUpdater, open_event_risk_table
from holdfast.streaming.runner import StreamingJob, await_termination, run_until
from holdfast.streaming.scoring import start_scoring


def publish(spark, raw, topic, topic_options=None):
    """Publish raw events as JSON messages keyed by customer."""
    return publish_events(
        _read_events(spark, raw), open_topic(spark, topic, topic_options)
    )


def ingest(
    spark,
    topic,
    raw,
    quarantine,
    progress,
    features=None,
    topic_options=None,
    jdbc_options=None,
    interval=None,
):
    """Stream the event topic into the raw table and, optionally, the feature table."""
    messages = open_topic(spark, topic, topic_options).read_stream()
    raw_table = _open_raw_table(spark, raw, jdbc_options)
    quarantine_table = open_quarantine_table(spark, quarantine)
    update_features = (
        make_feature_updater(raw_table, open_feature_store(spark, features))
        if features
        else None
    )
    _run_stream(
        partial(
            start_ingest,
            messages,
            raw_table,
            quarantine_table,
            progress,
            after_write=update_features,
        ),
        interval,
    )


def ingest_batches(
    spark,
    topic,
    raw,
    quarantine,
    progress,
    batch_limit=BATCH_LIMIT,
    topic_options=None,
    jdbc_options=None,
    interval=None,
):
    """Stream the event topic into the raw table in small numbered batches, retrying failed ones."""
    messages = open_topic(spark, topic, topic_options).read_stream()
    tables = _open_raw_table(
        spark, raw, jdbc_options, NUMBERED_EVENTS_SCHEMA
    ), open_quarantine_table(spark, quarantine)
    start_job = partial(
        start_batched_ingest, messages, *tables, progress, batch_limit=batch_limit
    )
    _run_stream(start_job, interval)


def backfill(spark, topic, raw, quarantine, topic_options=None, jdbc_options=None):
    """Merge an entire topic or archive into the raw table in one batch."""
    raw_table = _open_raw_table(spark, raw, jdbc_options)
    quarantine_table = open_quarantine_table(spark, quarantine)
    return merge_messages(
        open_topic(spark, topic, topic_options).read(), raw_table, quarantine_table
    ).count()


def dedup(spark, topic, destination, progress, topic_options=None, interval=None):
    """Deduplicate the event stream, dropping duplicates that arrive within an hour."""
    messages = open_topic(spark, topic, topic_options).read_stream()
    _run_stream(partial(start_bounded_dedup, messages, destination, progress), interval)


def build_features(spark, raw, features):
    """Rebuild the entire feature table."""
    return build_feature_store(
        _read_events(spark, raw), open_feature_store(spark, features)
    )


def refresh_features(spark, raw, features):
    """Incrementally update the feature table with events ingested since its last write."""
    refresh_feature_store(_read_events(spark, raw), open_feature_store(spark, features))


def sync_features(spark, jdbc_url, jdbc_options=None, connections=CONNECTIONS):
    """Rebuild a relational database's feature table from its raw table."""
    sync_database(Database(spark, jdbc_url, jdbc_options or {}, connections))


def train(
    spark,
    features,
    registry,
    model_name=MODEL_NAME,
    budget=Budget(),
    strict=False,
    jdbc_options=None,
):
    """Train, evaluate and register a model, and print the run id."""
    features_df = open_features(spark, features, jdbc_options).read()
    return train_model(
        features_df, Registry(spark, registry, model_name), budget, strict=strict
    ).run_id


def check_and_train(
    spark,
    features,
    registry,
    as_of=None,
    model_name=MODEL_NAME,
    budget=Budget(),
    jdbc_options=None,
):
    """Check a feature table for drift (as of now by default), train on it and print the metrics."""
    source = open_features(spark, features, jdbc_options)
    result = retrain_from_features(
        source, Registry(spark, registry, model_name), as_of, budget
    )
    return json.dumps(
        {"run_id": result.run.run_id, **result.summary().first().asDict()}
    )


def backtest(spark, raw, cutoffs, destination):
    """Retrain on the data available at each cutoff and evaluate each model on subsequent data."""
    backtest_retraining(_read_events(spark, raw), cutoffs, destination)


def calibrate(
    spark,
    features,
    registry,
    calibrations,
    model_name=MODEL_NAME,
    stage=PRODUCTION,
    jdbc_options=None,
):
    """Fit and save a calibration that maps a model's probabilities to observed churn rates."""
    model = Registry(spark, registry, model_name).load(stage)
    calibrate_model(
        open_features(spark, features, jdbc_options).read(), model, calibrations
    )


def promote(spark, registry, model_name=MODEL_NAME, run_id=None):
    """Compare a model version with production and promote it if it performs better."""
    promoted = promote_if_better(Registry(spark, registry, model_name), run_id)
    return (
        f"Promoted version {promoted.version_no}"
        if promoted
        else "Nothing was promoted"
    )


def drift(
    spark,
    features,
    as_of,
    baseline_edges=False,
    threshold=DRIFT_THRESHOLD,
    jdbc_options=None,
):
    """Compare the last 7 days of features with the preceding 30 and print each feature's PSI."""
    source = open_features(spark, features, jdbc_options)
    return json.dumps(check_drift(source, as_of, baseline_edges, threshold).psi)


def nightly(
    spark,
    raw,
    features,
    registry,
    reports,
    as_of,
    model_name=MODEL_NAME,
    budget=Budget(),
):
    """Rebuild features, check drift, train a model, promote it if better, and write a report."""
    feature_store = open_feature_store(spark, features)
    model_registry = Registry(spark, registry, model_name)
    return retrain(
        _read_events(spark, raw), feature_store, model_registry, reports, as_of, budget
    ).report.text


def score(
    spark,
    requests,
    registry,
    destination,
    model_name=MODEL_NAME,
    stage=PRODUCTION,
    log=None,
    calibrations=None,
):
    """Validate, score and explain a table of requests."""
    model = Registry(spark, registry, model_name).load(stage)
    calibration = calibrations and load_calibration(spark, model, calibrations)
    responses = score_requests(
        spark.read.schema(REQUESTS_SCHEMA).parquet(requests), model, destination
    )
    if calibrations:
        scored = responses.where("status = 'success'")
        compute_calibrated_risk(scored, calibration).write.parquet(
            f"{destination}/calibrated"
        )
    if log:
        log_responses(responses, model, AppendTable(spark, log, CALL_LOG_SCHEMA))


def score_features(
    spark,
    features,
    registry,
    destination,
    model_name=MODEL_NAME,
    stage=PRODUCTION,
    jdbc_options=None,
):
    """Score every row of the feature table."""
    model = Registry(spark, registry, model_name).load(stage)
    score_feature_table(
        open_features(spark, features, jdbc_options).read(), model, destination
    )


def score_stream(
    spark,
    requests,
    registry,
    topic,
    quarantine,
    progress,
    model_name=MODEL_NAME,
    stage=PRODUCTION,
    topic_options=None,
    log=None,
    interval=None,
):
    """Score requests as they arrive and publish the predictions."""
    model = Registry(spark, registry, model_name).load(stage)
    request_stream = spark.readStream.schema(REQUESTS_SCHEMA).parquet(requests)
    output_topic = open_topic(spark, topic, topic_options)
    start_job = partial(
        start_scoring,
        request_stream,
        model,
        output_topic,
        quarantine,
        progress,
        log_dir=log,
    )
    _run_stream(start_job, interval)


def score_events(
    spark,
    topic,
    raw,
    quarantine,
    registry,
    destination,
    predictions,
    progress,
    model_name=MODEL_NAME,
    stage=PRODUCTION,
    topic_options=None,
    interval=None,
):
    """Ingest the event topic, update each customer's risk score and publish the changes."""
    updater = RiskTableUpdater(
        open_raw_table(spark, raw),
        Registry(spark, registry, model_name).load(stage),
        open_event_risk_table(spark, destination),
        open_topic(spark, predictions, topic_options),
    )
    messages = open_topic(spark, topic, topic_options).read_stream()
    quarantine_table = open_quarantine_table(spark, quarantine)
    _run_stream(partial(updater.start, messages, quarantine_table, progress), interval)


def watch_service(spark, log, destination, progress, interval=None):
    """Maintain hourly traffic, error, risk and latency totals from the prediction log."""
    log_stream = spark.readStream.schema(PREDICTION_LOG_SCHEMA).parquet(log)
    table = monitoring.hourly_totals_table(spark, destination)
    _run_stream(
        partial(monitoring.start_hourly_totals, log_stream, table, progress), interval
    )


def watch_customers(spark, log, destination, progress, interval=None):
    """Maintain each customer's current risk tier from the prediction log."""
    log_stream = spark.readStream.schema(PREDICTION_LOG_SCHEMA).parquet(log)
    table = monitoring.customer_risk_table(spark, destination)
    _run_stream(
        partial(monitoring.start_customer_risk, log_stream, table, progress), interval
    )


def watch_requests(
    spark, requests, features, as_of, destination, progress, interval=None
):
    """Track the daily drift of incoming requests against the baseline features."""
    request_stream = spark.readStream.schema(REQUESTS_SCHEMA).parquet(requests)
    features_df = open_features(spark, features).read(since=baseline_start(as_of))
    baseline = monitoring.compute_baseline_histograms(features_df, as_of)
    table = monitoring.request_drift_table(spark, destination)
    _run_stream(
        partial(
            monitoring.start_request_drift, request_stream, baseline, table, progress
        ),
        interval,
    )


def report(spark, query, data, destination, as_of=None, budget=None):
    """Run a predefined query on a data directory and write the result as Parquet."""
    query_kwargs = {
        name: value for name, value in (("as_of", as_of), ("budget", budget)) if value
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters:
        raise ValueError(
            f"{query.__name__} takes no {' and no '.join(sorted(unsupported))}"
        )
    query(spark, data, **query_kwargs).write.parquet(destination)


JOBS = (
    publish,
    ingest,
    ingest_batches,
    backfill,
    dedup,
    build_features,
    refresh_features,
    sync_features,
    train,
    check_and_train,
    backtest,
    calibrate,
    promote,
    drift,
    nightly,
    score,
    score_features,
    score_stream,
    score_events,
    watch_service,
    watch_customers,
    watch_requests,
    report,
)


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())


def _moment(text: str) -> datetime:
    return now() if text == "now" else datetime.fromisoformat(text)


def _moments(text: str) -> list[datetime]:
    return [_moment(part.strip()) for part in text.split(",")]


def _budget(text: str) -> Budget:
    return Budget(**json.loads(text))


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"holdfast.queries.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


_OPTIONS = {
    "raw": {
        "help": "the raw event table; ingest and backfill also take a jdbc: address"
    },
    "features": {
        "help": "the feature table; one that is only read may be plain Parquet or jdbc:"
    },
    "topic": {"help": "kafka://host:port/name, or a folder of messages"},
    "topic_options": {
        "type": _json_file,
        "help": "a JSON file of options for the connector",
    },
    "predictions": {
        "help": "the topic for changed predictions, in the form of --topic"
    },
    "batch_limit": {"type": int, "help": "the most events that one write may hold"},
    "cutoffs": {
        "type": _moments,
        "help": "the times of past retrainings, separated by commas",
    },
    "calibrations": {"help": "the folder of calibrations, one per model"},
    "requests": {"help": "a Parquet folder of scoring requests"},
    "log": {"help": "a Parquet folder of prediction log lines"},
    "destination": {"help": "the folder to write to"},
    "quarantine": {"help": "the folder for rejected input"},
    "reports": {"help": "the folder for reports"},
    "progress": {"help": "the folder in which the stream records how far it has got"},
    "interval": {
        "help": "keep running, say every '30 seconds'; by default catch up and end"
    },
    "jdbc_url": {"help": "the database's address"},
    "jdbc_options": {
        "type": _json_file,
        "help": "a JSON file of options, such as credentials",
    },
    "connections": {"type": int, "help": "how many connections to use at once"},
    "registry": {"help": "the model registry's folder"},
    "model_name": {"help": "the model's name in the registry"},
    "stage": {"help": "the stage whose model serves"},
    "run_id": {"help": "the run to gate; by default that of the newest version"},
    "budget": {
        "type": _budget,
        "help": 'limits such as \'{"trials": 5, "trees": [20, 50]}\'',
    },
    "strict": {
        "action": "store_true",
        "help": "keep customers whole in splits and folds",
    },
    "query": {
        "type": _query,
        "help": "a function of holdfast.queries, as scoring.shap_values",
    },
    "data": {"help": "a data folder"},
    "as_of": {
        "type": _moment,
        "help": "'now', or an ISO time, UTC unless it has an offset",
    },
    "baseline_edges": {
        "action": "store_true",
        "help": "bin both periods on the baseline's range",
    },
    "threshold": {"type": float, "help": "the PSI above which a feature has drifted"},
}


def main(argv: Sequence[str] | None = None) -> None:
    CommandLine("holdfast", "Customer-retention jobs.", JOBS, _OPTIONS).run(argv)


def _open_raw_table(
    spark: SparkSession,
    location: str,
    jdbc_options: dict[str, str] | None,
    schema: StructType = RAW_EVENTS_SCHEMA,
) -> RawTable:
    if location.startswith("jdbc:"):
        return open_raw_database_table(
            Database(spark, location, jdbc_options or {}), schema
        )
    return open_raw_table(spark, location, schema)


def _read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw event table, raising if it does not exist.

    Otherwise a mistyped path would be read as an empty table and wipe out downstream tables.
    """
    table = open_raw_table(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"There is no raw table at {path}")
    return table.read()


def _run_stream(
    start_job: Callable[[str | None], StreamingJob], interval: str | None
) -> None:
    if interval is None:
        await_termination(start_job(None))
        return
    shutdown = threading.Event()
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, lambda *_: shutdown.set())
    run_until(shutdown, start_job, interval)
