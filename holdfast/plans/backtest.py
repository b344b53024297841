"""Walk-forward backtesting: retrain on point-in-time data and evaluate on the following period."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.functions.times import as_utc, timestamp_literal
from holdfast.models.learners import (
    BoostedModel,
    BoostingSettings,
    Classifier,
    fit_boosted,
    fit_with_early_stopping,
)
from holdfast.models.selection import FITS_AT_ONCE, Splits
from holdfast.operators.evaluation import roc_auc
from holdfast.operators.features import (
    build_features_from_snapshots,
    materialize_snapshots,
    to_training_matrix,
)
from holdfast.operators.frames import from_records, union_all
from holdfast.schema import DOUBLE, LABEL, LONG, TIMESTAMP, record
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

REPORT_SCHEMA = record(
    cutoff=TIMESTAMP,
    known_rows=LONG,
    test_auc=DOUBLE,
    period_rows=LONG,
    period_auc=DOUBLE,
)


class _BacktestResult(NamedTuple):
    figures: dict
    scores: DataFrame


def backtest_retraining(
    events_df: DataFrame,
    cutoffs: Sequence[datetime],
    output_dir: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Backtest each cutoff, write `scores` and `report` to a new directory, and return the scores.

    Features are rebuilt from the events ingested by each cutoff, so late-arriving events cannot
    leak into its model, even through a history column. That model scores the labelled rows ingested
    up to the next cutoff; the scores are null unless the training data has both classes. The report
    compares the model's AUC on its own test split with its AUC on those rows.
    """
    if not cutoffs:
        raise ValueError("A backtest needs at least one cutoff")
    spark, cutoffs = events_df.sparkSession, sorted(set(map(as_utc, cutoffs)))
    with scratch_scope(spark):
        snapshots = materialize_snapshots(events_df, ["ingested_at"])
        matrix_df = to_training_matrix(
            build_features_from_snapshots(snapshots, ["ingested_at"]), ["ingested_at"]
        )
        out_of_time_df = materialize(
            matrix_df.where(col("ingested_at") > timestamp_literal(cutoffs[0]))
        )
        jobs = [
            partial(
                _backtest_cutoff, snapshots, out_of_time_df, cutoff, until, settings
            )
            for cutoff, until in pairwise([*cutoffs, None])
        ]
        results = run_concurrently(spark, jobs, FITS_AT_ONCE)
        union_all(result.scores for result in results).write.parquet(
            f"{output_dir}/scores"
        )
    report_df = from_records(
        spark, [result.figures for result in results], REPORT_SCHEMA
    )
    report_df.coalesce(1).write.parquet(f"{output_dir}/report")
    return spark.read.parquet(f"{output_dir}/scores")


def _backtest_cutoff(
    snapshots: DataFrame,
    later: DataFrame,
    cutoff: datetime,
    until: datetime | None,
    settings: BoostingSettings,
) -> _BacktestResult:
    is_ingested = col("ingested_at") <= timestamp_literal(cutoff)
    history_df = materialize(
        to_training_matrix(build_features_from_snapshots(snapshots.where(is_ingested)))
    )
    period_df = later
    if until:
        period_df = period_df.where(col("ingested_at") <= timestamp_literal(until))
    model, test_auc = _retrain(history_df, settings)
    scored_df = _score_rows(period_df.where(~is_ingested), model)
    metrics = {
        "cutoff": cutoff,
        "known_rows": history_df.count(),
        "test_auc": test_auc,
        "period_rows": scored_df.count(),
        "period_auc": model and _compute_auc(scored_df),
    }
    logger.info(
        "%(cutoff)s: AUC %(test_auc)s on its test split, %(period_auc)s later", metrics
    )
    output_df = scored_df.select(
        "event_id",
        lit(cutoff.date()).alias("cutoff_date"),
        lit(metrics["known_rows"]).cast("long").alias("known_rows"),
        LABEL,
        "probability",
        lit(metrics["period_auc"]).cast("double").alias("period_auc"),
    )
    return _BacktestResult(metrics, output_df)


def _retrain(
    history_df: DataFrame, settings: BoostingSettings
) -> tuple[BoostedModel | Classifier | None, float | None]:
    """Return a trained model and its test AUC. An empty validation set disables early stopping."""
    splits = _has_both_classes(history_df) and Splits.of(history_df)
    if not (splits and _has_both_classes(splits.training)):
        return None, None
    if splits.validation.isEmpty():
        model = fit_boosted(splits.training, settings)
    else:
        model = fit_with_early_stopping(splits.training, splits.validation, settings)
    return model, _compute_auc(_score_rows(splits.test, model))


def _has_both_classes(df: DataFrame) -> bool:
    return df.select(LABEL).distinct().count() == 2


def _score_rows(df: DataFrame, model: BoostedModel | Classifier | None) -> DataFrame:
    null_probability = lit(None).cast("double")
    scored_df = (
        model.with_probability(df)
        if model
        else df.withColumn("probability", null_probability)
    )
    return materialize(scored_df.select("event_id", LABEL, "probability"))


def _compute_auc(scored_df: DataFrame) -> float | None:
    auc_df = roc_auc(
        scored_df.selectExpr("0 AS whole", LABEL, "probability AS score"), ["whole"]
    )
    return auc_df.agg(F.max("auc")).first()[0]
