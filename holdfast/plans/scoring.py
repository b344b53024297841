"""Batch scoring of requests with the current model or the one in production at request time."""

from __future__ import annotations

import logging
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from holdfast.functions.risk import margin_to_probability
from holdfast.operators.answers import (
    build_responses,
    batch_totals,
    build_prediction_log,
    vectorize_requests,
    score_features,
    clear_valid_bodies,
)
from holdfast.operators.frames import collect_bounded
from holdfast.operators.monitoring import STATUSES
from holdfast.operators.ordered import with_band
from holdfast.operators.requests import parse_requests, filter_valid_requests
from holdfast.operators.scoring import Scorer
from holdfast.operators.skew import anti_join_log
from holdfast.operators.versions import FALLBACK_VERSION, PRODUCTION
from holdfast.sources.registry import MAX_LOG_ROWS, Registry, ServingModel
from holdfast.sources.scratch import materialize, scratch_scope
from holdfast.sources.tables import AppendTable

logger = logging.getLogger(__name__)

_REQUESTS_PER_TASK = 200_000


def score_requests(
    requests_df: DataFrame, model: ServingModel, output_dir: str
) -> DataFrame:
    """Score requests, write `answers` and `batch_totals` to a new directory, and return responses.

    Responses are sorted by batch and request id. An invalid or failed request gets an error response
    and does not affect the rest of its batch. Large batches are spread across tasks. Requests are
    parsed before sorting, so parsed values are shuffled instead of the raw bodies.
    """
    spark = requests_df.sparkSession
    sort_cols = ["batch_id", "request_id"]
    with scratch_scope(spark):
        parsed_df = materialize(clear_valid_bodies(parse_requests(requests_df)))
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            parsed_df.count() // _REQUESTS_PER_TASK,
        )
        sorted_df = parsed_df.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        responses_df = build_responses(sorted_df, model.scorer, model.version)
        responses_df = _write_and_reload(responses_df, f"{output_dir}/answers")
    batch_totals(responses_df).write.parquet(f"{output_dir}/batch_totals")
    logger.info(
        "Answered with the model at %s: %s", model.path, count_by_status(responses_df)
    )
    return responses_df


def count_by_status(responses_df: DataFrame) -> dict[str, int]:
    """Count successful, failed and invalid requests."""
    return dict.fromkeys(STATUSES, 0) | dict(
        responses_df.groupBy("status").count().collect()
    )


def log_responses(
    responses_df: DataFrame, model: ServingModel, prediction_log: AppendTable
) -> None:
    """Append stored responses to the monitoring prediction log, skipping those already logged.

    Log rows are keyed by request id, so the log must not contain rows from another id scheme.
    """
    prediction_log.append(
        anti_join_log(
            build_prediction_log(responses_df, model.version),
            prediction_log.read(),
            ["prediction_id"],
        )
    )


def score_feature_table(
    features_df: DataFrame, model: ServingModel, output_dir: str
) -> DataFrame:
    """Score every feature row, write the predictions to a new directory, and return them."""
    return _write_and_reload(
        score_features(features_df, model.scorer, model.version), output_dir
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ProductionPeriod(NamedTuple):
    """A period in which a version was the highest in production; `start` is in microseconds."""

    start: int | None
    version_no: int | None
    model_path: str


def get_production_periods(registry: Registry) -> list[ProductionPeriod]:
    """Build the production timeline from the stage log. The first period has no start or version."""
    history_df = registry.history().withColumn("changed_at", unix_micros("changed_at"))
    log_rows = (
        collect_bounded(history_df, MAX_LOG_ROWS, "the stage log")
        .sort_by("changed_at")
        .to_pylist()
    )
    stored_paths = set(registry.kept_paths())
    latest_by_version = {}
    periods = [ProductionPeriod(None, None, FALLBACK_VERSION)]
    for changed_at, changes in groupby(log_rows, itemgetter("changed_at")):
        for change in changes:
            previous = latest_by_version.get(change["version_no"], change)
            latest_by_version[change["version_no"]] = max(
                previous, change, key=itemgetter("seq")
            )
        production_versions = [
            version_no
            for version_no, row in latest_by_version.items()
            if row["stage"] == PRODUCTION
        ]
        serving_version = max(production_versions, default=None)
        path = (
            FALLBACK_VERSION
            if serving_version is None
            else latest_by_version[serving_version]["model_path"]
        )
        period = ProductionPeriod(
            changed_at,
            serving_version,
            path if path in stored_paths else FALLBACK_VERSION,
        )
        if period[1:] != periods[-1][1:]:
            periods.append(period)
    return periods


def replay_requests(requests_df: DataFrame, registry: Registry) -> DataFrame:
    """Score each valid request with the version that was in production when it arrived."""
    periods = get_production_periods(registry)
    received_micros = unix_micros("received_at")
    with_period_df = with_band(
        requests_df, received_micros, [period.start for period in periods[1:]], "era"
    )
    required_paths = {
        periods[row.era].model_path
        for row in with_period_df.select("era").distinct().collect()
    }
    scorers = registry.load_paths(required_paths)
    with_model_df = vectorize_requests(
        filter_valid_requests(with_period_df)
    ).withColumns(
        {
            "version_no": lit([period.version_no for period in periods]).cast(
                "array<long>"
            )[col("era")],
            "model_path": lit([period.model_path for period in periods])[col("era")],
        }
    )
    margin = Scorer.margin_of_chosen(scorers, "model_path", "features")
    return with_model_df.select(
        "request_id",
        "version_no",
        "model_path",
        margin_to_probability(margin).alias("probability"),
    )
