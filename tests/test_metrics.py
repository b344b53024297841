"""Tests for evaluation, drift and service metrics."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from holdfast.operators import evaluation
from holdfast.operators.frames import from_records
from holdfast.operators.monitoring import hourly_metrics
from holdfast.queries import AS_OF
from holdfast.queries.evaluation import roc_auc_approx
from holdfast.queries.monitoring import high_risk_reach_approx, latency_percentiles
from holdfast.queries.sql import load_sql
from holdfast.schema import DOUBLE, TIMESTAMP, record
from holdfast.sources.folder import read_table
from holdfast.sources.tables import VersionedTable
from holdfast.streaming import monitoring
from holdfast.streaming.runner import await_termination, replay_as_stream
from tests.support import assert_same_rows, get_expected_rows, pairwise_auc, run_sql


def make_scores_df(spark, scores, labels):
    table = pa.table({"score": scores, "churned": pa.array(labels, pa.int32())})
    return spark.createDataFrame(table).withColumn("set", lit("test"))


def make_periods_df(spark, baseline, recent):
    rows = [
        {"event_timestamp": AS_OF - timedelta(days=days_ago), "x": value}
        for days_ago, values in ((20, baseline), (1, recent))
        for value in values
    ]
    return from_records(spark, rows, record(event_timestamp=TIMESTAMP, x=DOUBLE))


def test_metrics_match_hand_computed_example(spark):
    scored_df = make_scores_df(
        spark, [0.9, 0.8, 0.8, 0.5, 0.4, 0.1], [1, 0, 1, 1, 0, 0]
    )
    assert evaluation.roc_auc(scored_df, ["set"]).first().auc == pytest.approx(5 / 6)
    assert evaluation.average_precision(scored_df, ["set"]).first()[
        -1
    ] == pytest.approx(29 / 36)
    churn_row = (
        evaluation.classification_report(scored_df, ["set"])
        .where("class_label = 1")
        .first()
    )
    assert churn_row[2:] == pytest.approx((0, 3, 3, 0.75, 1, 6 / 7))


@pytest.mark.parametrize(
    "distort",
    [
        lambda score: score,
        lambda score: np.round(score),
        lambda score: 0.5 + score * 1e-12,
        lambda score: np.where(np.abs(score) < 1, score * 0, score),
    ],
    ids=["plain", "tied", "crowded", "signed zeros"],
)
def test_exact_and_approximate_auc_match_pairwise_auc(spark, distort):
    rng = np.random.default_rng(5)
    labels = (rng.random(12_000) < 0.2).astype(int)
    scores = distort(rng.normal(labels))
    scored_df = make_scores_df(spark, scores, labels)
    expected = pairwise_auc(labels, scores)
    assert evaluation.roc_auc(scored_df, ["set"]).first().auc == pytest.approx(
        expected, abs=1e-12
    )
    assert evaluation.approximate_roc_auc(
        scored_df, ["set"]
    ).first().auc == pytest.approx(expected, abs=0.002)


def test_approximate_auc_is_within_tolerance_for_each_holdout_set(spark, data):
    expected = {
        tuple(row.values())[:4]: row["auc"]
        for row in get_expected_rows(data, "roc_auc")
    }
    estimates = {row[:4]: row.auc for row in roc_auc_approx(spark, data).collect()}
    assert estimates == pytest.approx(expected, abs=0.002)


def test_threshold_sweep_flags_only_scores_at_or_above_threshold(spark):
    thresholds = np.arange(101) / 100
    scores = np.concatenate([thresholds, np.nextafter(thresholds[1:], 0)])
    sweep_df = evaluation.threshold_sweep(
        make_scores_df(spark, scores, [1] * len(scores)), ["set"]
    )
    assert {row.threshold_pct: row.flagged for row in sweep_df.collect()} == {
        pct: (scores >= pct / 100).sum() for pct in range(1, 100)
    }


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark, data):
    latencies = defaultdict(list)
    for call in get_expected_rows(data, "calls"):
        if call["latency"] is not None:
            latencies[call["logged_at"].date(), call["model_version"]].append(
                call["latency"]
            )
    rows = latency_percentiles(spark, data).collect()
    assert {row[:2]: row.call_count for row in rows} == {
        k: len(v) for k, v in latencies.items()
    }
    for row in rows:
        values = np.array(latencies[row[:2]])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.001
            assert (values <= estimate).mean() >= quantile - 0.001


def test_high_risk_reach_counts_distinct_customers_across_days(spark, data):
    customers_by_day = defaultdict(list)
    for call in get_expected_rows(data, "calls"):
        if call["customer_id"] is not None and (call["probability"] or 0) > 0.7:
            customers_by_day[call["logged_at"].date()].append(call["customer_id"])
    rows = high_risk_reach_approx(spark, data).collect()
    assert dict(row[:2] for row in rows) == {
        day: len(ids) for day, ids in customers_by_day.items()
    }
    for row in rows:
        customers_30d = {
            c
            for days_ago in range(30)
            for c in customers_by_day.get(row.log_date - timedelta(days_ago), [])
        }
        assert row.customers_day == pytest.approx(
            len(set(customers_by_day[row.log_date])), rel=0.05, abs=2
        )
        assert row.customers_30d == pytest.approx(len(customers_30d), rel=0.05, abs=2)


def test_monitoring_streams_handle_late_and_duplicate_records(
    spark, small_data, tmp_path
):
    log_df = read_table(spark, small_data, "prediction_log")
    totals_table = monitoring.hourly_totals_table(spark, f"{tmp_path}/totals")
    risk_table = monitoring.customer_risk_table(spark, f"{tmp_path}/risk")
    is_recent = col("logged_at") > "2024-04-10"
    for stream in replay_as_stream(
        [log_df.where(is_recent), log_df, log_df.where(~is_recent)]
    ):
        await_termination(
            monitoring.start_hourly_totals(
                stream, totals_table, f"{tmp_path}/totals-progress"
            )
        )
        await_termination(
            monitoring.start_customer_risk(
                stream, risk_table, f"{tmp_path}/risk-progress"
            )
        )
    expected = run_sql(small_data, load_sql("serving_metrics_stream"))
    assert_same_rows(hourly_metrics(totals_table.read()), expected)
    assert_same_rows(
        risk_table.read(), run_sql(small_data, load_sql("customer_risk_stream"))
    )


def test_hourly_totals_update_is_idempotent_after_partial_write_failure(
    spark, small_data, tmp_path, monkeypatch
):
    def failing_upsert(*_):
        raise OSError("made-up failure")

    log_df = read_table(spark, small_data, "prediction_log")
    totals_table = monitoring.hourly_totals_table(spark, str(tmp_path))
    monitoring.update_hourly_totals(log_df.where("status = 'error'"), totals_table)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "upsert", failing_upsert)
        monitoring.update_hourly_totals(log_df, totals_table)
    for _ in range(2):
        monitoring.update_hourly_totals(log_df, totals_table)
    expected = run_sql(small_data, load_sql("serving_metrics_stream"))
    assert_same_rows(hourly_metrics(totals_table.read()), expected)
