import json
import shutil

import pyarrow.parquet as pq
import pytest

from holdfast.cli import JOBS, main
from holdfast.queries.sql import load_sql
from holdfast.sources.stores import open_feature_store, open_raw_table
from holdfast.streaming import monitoring
from tests.support import assert_same_rows, get_expected_rows, run_sql

AS_OF = "2024-04-30T02:00"
SEARCH_BUDGET = '{"trials": 3, "trees": [2, 3], "forest_depth": 3}'


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI job and returns its stdout.

    Options passed positionally by name are set to `tmp_path / name`.
    """

    def run_job(job, *path_options, **options):
        options = {name: tmp_path / name for name in path_options} | options
        capsys.readouterr()
        main(
            [
                job,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ]
        )
        return capsys.readouterr().out.strip()

    return run_job


@pytest.fixture
def inputs(small_data, tmp_path):
    tables = {
        "raw": "raw_customer_events",
        "requests": "scoring_requests",
        "log": "prediction_log",
    }
    for dir_name, table in tables.items():
        (tmp_path / dir_name).mkdir()
        shutil.copyfile(
            f"{small_data}/{table}.parquet", tmp_path / dir_name / "part.parquet"
        )


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_missing_source_raises_file_not_found(run):
    with pytest.raises(FileNotFoundError):
        run("build-features", "raw", "features")
    with pytest.raises(FileNotFoundError):
        run("drift", "features", as_of=AS_OF)


def test_report_writes_query_result(spark, small_data, tmp_path, run):
    run("report", "destination", query="evaluation.roc_auc", data=small_data)
    report_df = spark.read.parquet(f"{tmp_path}/destination")
    assert_same_rows(report_df, run_sql(small_data, load_sql("roc_auc")))
    with pytest.raises(SystemExit):
        run("report", "destination", query="evaluation.unheard_of", data=small_data)


def test_report_accepts_only_options_supported_by_query(
    spark, small_data, tmp_path, run
):
    query = "monitoring.retraining_report"
    run("report", "destination", query=query, data=small_data, as_of="2024-03-01T05:00")
    report = spark.read.parquet(f"{tmp_path}/destination").first()
    assert report.report_time == "2024-03-01 05:00 UTC"
    with pytest.raises(ValueError, match="takes no budget"):
        run("report", "destination", query=query, data=small_data, budget=SEARCH_BUDGET)


def test_reads_plain_parquet_feature_table(spark, small_data, tmp_path, run):
    feature_table = run_sql(small_data, load_sql("feature_table"))
    exported_table = feature_table.drop_columns(["event_id", "nps_score"])
    pq.write_table(exported_table, tmp_path / "features")
    expected_psi = {
        row["feature"]: row["psi"]
        for row in get_expected_rows(small_data, "drift_check")
    }
    del expected_psi["nps_score"]
    assert json.loads(run("drift", "features", as_of=AS_OF)) == expected_psi
    run("score-features", "features", "destination", registry=small_data)
    scored_df = spark.read.parquet(f"{tmp_path}/destination")
    assert scored_df.select("event_id").distinct().count() == exported_table.num_rows


def test_end_to_end_from_publish_to_score(spark, small_data, tmp_path, run):
    event_count = len(get_expected_rows(small_data, "snapshot_extract"))
    assert run(
        "publish", "topic", raw=f"{small_data}/raw_customer_events.parquet"
    ) == str(event_count)
    run("ingest", "topic", "raw", "quarantine", "progress", "features")
    assert open_raw_table(spark, f"{tmp_path}/raw").read().count() == event_count
    assert run("backfill", "topic", "raw", "quarantine") == "0"
    run("dedup", "topic", destination=tmp_path / "passed", progress=tmp_path / "dedup")
    assert spark.read.parquet(f"{tmp_path}/passed").count() == event_count

    expected_psi = {
        row["feature"]: row["psi"]
        for row in get_expected_rows(small_data, "drift_check")
    }
    assert json.loads(run("drift", "features", as_of=AS_OF)) == expected_psi
    run_id = run("train", "features", "registry", budget=SEARCH_BUDGET)
    assert run("promote", "registry", run_id=run_id) == "Promoted version 1"
    report = run(
        "nightly",
        "raw",
        "features",
        "registry",
        "reports",
        as_of=AS_OF,
        budget=SEARCH_BUDGET,
    )
    assert "Decision: skip_promotion" in report

    run(
        "score",
        "registry",
        "destination",
        requests=f"{small_data}/scoring_requests.parquet",
    )
    responses_df = spark.read.parquet(f"{tmp_path}/destination/answers")
    assert {row.model_version for row in responses_df.collect()} == {"Production", None}
    run("score-features", "features", "registry", destination=tmp_path / "scores")
    assert spark.read.parquet(f"{tmp_path}/scores").count() == len(
        get_expected_rows(small_data, "feature_table")
    )


def test_backfill_appends_to_exported_raw_table(
    spark, small_data, tmp_path, inputs, run
):
    run("build-features", "raw", "features")
    run("backfill", "raw", "quarantine", topic=f"{small_data}/topic_messages.parquet")
    run("refresh-features", "raw", "features")
    features_df = open_feature_store(spark, f"{tmp_path}/features").read()
    assert features_df.count() == len(
        get_expected_rows(small_data, "feature_store_stream")
    )
    assert open_raw_table(spark, f"{tmp_path}/raw").read().count() == len(
        get_expected_rows(small_data, "event_ingest_stream")
    )


def test_batch_and_stream_scoring_write_same_prediction_log(
    spark, small_data, tmp_path, inputs, run
):
    batch_log_path = f"{tmp_path}/bulk"
    stream_log_path = f"{tmp_path}/streamed"
    for attempt in ("first", "second"):
        run(
            "score",
            "requests",
            registry=small_data,
            destination=tmp_path / attempt,
            log=batch_log_path,
        )
    path_options = ("requests", "topic", "quarantine", "progress")
    run("score-stream", *path_options, registry=small_data, log=stream_log_path)
    assert spark.read.parquet(batch_log_path).count() == len(
        get_expected_rows(small_data, "batch_scoring")
    )
    assert_same_rows(
        spark.read.parquet(batch_log_path), spark.read.parquet(stream_log_path)
    )


def test_scoring_and_monitoring_streams_write_expected_row_counts(
    spark, small_data, tmp_path, inputs, run
):
    run(
        "score-stream",
        "requests",
        "topic",
        "quarantine",
        "progress",
        registry=small_data,
    )
    assert spark.read.parquet(f"{tmp_path}/topic").count() == len(
        get_expected_rows(small_data, "stream_scoring")
    )

    def run_and_count(job, open_table, *path_options, **options):
        run(
            job,
            *path_options,
            destination=tmp_path / job,
            progress=tmp_path / f"{job}-progress",
            **options,
        )
        return open_table(spark, f"{tmp_path}/{job}").read().count()

    run("build-features", "raw", "features")
    row_counts = {
        "serving_metrics_stream": run_and_count(
            "watch-service", monitoring.hourly_totals_table, "log"
        ),
        "customer_risk_stream": run_and_count(
            "watch-customers", monitoring.customer_risk_table, "log"
        ),
        "request_drift_stream": run_and_count(
            "watch-requests",
            monitoring.request_drift_table,
            "requests",
            "features",
            as_of=AS_OF,
        ),
    }
    assert row_counts == {
        name: len(get_expected_rows(small_data, name)) for name in row_counts
    }


def test_score_applies_stored_calibration(spark, small_data, tmp_path, inputs, run):
    path_options = ("requests", "destination", "calibrations")
    with pytest.raises(FileNotFoundError):
        run("score", *path_options, registry=small_data)
    pq.write_table(
        run_sql(small_data, load_sql("feature_table")), tmp_path / "features"
    )
    run("calibrate", "features", "calibrations", registry=small_data)
    run("score", *path_options, registry=small_data)
    calibrated_df = spark.read.parquet(f"{tmp_path}/destination/calibrated").dropna()
    assert calibrated_df.count() == len(
        get_expected_rows(small_data, "serving_features")
    )


def test_events_ingested_in_batches_can_be_backtested(spark, small_data, tmp_path, run):
    run("publish", "topic", raw=f"{small_data}/raw_customer_events.parquet")
    run("ingest-batches", "topic", "raw", "quarantine", "progress", batch_limit=300)
    assert spark.read.parquet(f"{tmp_path}/raw").where("batch_no = 1").count() == 300
    run("backtest", "raw", "destination", cutoffs=f"{AS_OF}, {AS_OF}")
    (report,) = spark.read.parquet(f"{tmp_path}/destination/report").collect()
    assert report.known_rows == 0
    assert report.period_rows == len(get_expected_rows(small_data, "feature_matrix"))


def test_score_events_starts_from_empty_storage(spark, small_data, tmp_path, run):
    run("publish", "topic", raw=f"{small_data}/raw_customer_events.parquet")
    path_options = (
        "topic",
        "raw",
        "quarantine",
        "destination",
        "predictions",
        "progress",
    )
    run("score-events", *path_options, registry=small_data)
    published_df = spark.read.parquet(f"{tmp_path}/predictions").selectExpr(
        "string(msg_key)"
    )
    customer_ids = {
        row["customer_id"]
        for row in get_expected_rows(small_data, "scorable_snapshots")
    }
    assert sorted(key for (key,) in published_df.collect()) == sorted(customer_ids)


def test_drift_is_checked_at_current_time_before_training(small_data, tmp_path, run):
    feature_table = run_sql(small_data, load_sql("feature_table"))
    pq.write_table(feature_table, tmp_path / "features")
    metrics = json.loads(
        run("check-and-train", "features", "registry", budget=SEARCH_BUDGET)
    )
    assert (metrics["feature_rows"], metrics["baseline_rows"]) == (
        feature_table.num_rows,
        0,
    )
    assert metrics["psi_nps_score"] is None and metrics["test_auc_roc"] > 0.5
