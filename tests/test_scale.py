"""Tests for the query plan and partitioning properties needed on large and skewed tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    lit,
    row_number,
    timestamp_seconds,
    when,
)

from holdfast.operators import skew
from holdfast.operators.answers import build_responses
from holdfast.operators.features import build_features, build_affected_features
from holdfast.operators.ordered import with_preceding_aggregates, with_global_row_number
from holdfast.operators.requests import parse_requests
from holdfast.operators.scoring import Scorer
from holdfast.operators.skew import (
    anti_join_stored,
    anti_join_log,
    find_hot_keys,
    join_lookup,
)
from holdfast.queries import features, scoring
from holdfast.sources.folder import read_table, repartition_if_few_files
from holdfast.sources.key_index import KeyIndex
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import AppendTable, VersionedTable
from tests.support import (
    assert_same_rows,
    make_event,
    make_events_df,
    make_nodes_df,
    parse_utc,
)

# The JVM does not JIT-compile methods above this size, so they run many times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, half of which share one hot key."""
    key = when(col("id") % 2 == 0, "shared").otherwise((col("id") % 999).cast("string"))
    sparse_value = when(col("id") % 9_000 == 100, col("id"))
    return spark.range(30_000, numPartitions=8).select(
        "id",
        key.alias("key"),
        (col("id") % 5).alias("amount"),
        sparse_value.alias("mark"),
    )


def get_max_partition_fraction(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_only_keys_exceeding_per_task_threshold_are_hot(skewed):
    assert find_hot_keys(skewed, "key") == ["shared"]
    assert find_hot_keys(skewed, "id") == []


def test_preceding_aggregates_match_single_window_without_skew(skewed, as_if_large):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            "amount": coalesce(F.sum("amount").over(preceding_window), lit(0)),
            "mark": last("mark", ignorenulls=True).over(preceding_window),
        }
    )
    actual_df = with_preceding_aggregates(
        skewed, "key", ["id"], sums=["amount"], latest=["mark"], descending=True
    )
    assert_same_rows(actual_df, expected_df)
    assert (
        get_max_partition_fraction(actual_df)
        < 0.25
        < 0.5
        < get_max_partition_fraction(expected_df)
    )


def test_global_row_number_is_contiguous_and_avoids_single_partition(
    skewed, as_if_large, plan_of
):
    numbered_df = with_global_row_number(skewed, ["key", desc("id")], "place")
    expected_row_number = row_number().over(Window.orderBy("key", desc("id")))
    assert_same_rows(numbered_df, skewed.withColumn("place", expected_row_number))
    assert "SinglePartition" not in plan_of(numbered_df)


def test_large_lookup_join_avoids_hot_key_skew(skewed, as_if_large):
    lookup_df = materialize(skewed.groupBy("key").count())
    joined_df = join_lookup(skewed, lookup_df, "key")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key"))
    assert get_max_partition_fraction(joined_df) < 0.25


def test_batch_is_broadcast_only_within_size_limit(spark, request, plan_of):
    batch_df = spark.range(95, 105)
    stored_df = materialize(spark.range(100))
    assert "SortMergeJoin" not in plan_of(anti_join_stored(batch_df, stored_df, ["id"]))
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in plan_of(anti_join_stored(batch_df, stored_df, ["id"]))


def test_stored_keys_are_not_shuffled_for_large_batch(
    spark, tmp_path, as_if_large, plan_of
):
    def make_keys_df(start, end):
        return spark.range(start, end).selectExpr("string(id) AS name")

    table = AppendTable(spark, f"{tmp_path}/it's a table", make_keys_df(0, 0).schema)
    index = KeyIndex(table, "name")
    for num_stored in (2000, 4000):
        table.append(make_keys_df(num_stored - 2000, num_stored))
        new_keys_df = index.new_among(make_keys_df(1000, 5000))
        assert not re.search(
            r"Exchange.*\n(.*(Filter|Project).*\n)*.*FileScan", plan_of(new_keys_df)
        )
        assert (
            plan_of(new_keys_df).count("FileScan")
            == plan_of(new_keys_df).count("Bucketed: true")
            == 1
        )
        assert_same_rows(new_keys_df, make_keys_df(num_stored, 5000))
    small_result_df = index.new_among(make_keys_df(3999, 4001))
    assert re.search("SelectedBucketsCount: [12] out of", plan_of(small_result_df))
    assert small_result_df.collect() == [("4000",)] and table.read().count() == 4000


def test_log_anti_join_pushes_down_minimum_batch_offset(spark, plan_of):
    log_df = materialize(spark.range(1000))
    new_df = anti_join_log(
        spark.sql("VALUES 998L, 1000L, NULL AS batch(id)"), log_df, ["id"]
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,998\)", plan_of(new_df, "formatted")
    )
    assert {row.id for row in new_df.collect()} == {1000, None}
    assert (
        anti_join_log(spark.sql("SELECT bigint(NULL) AS id"), log_df, ["id"]).count()
        == 1
    )


def test_scoring_metrics_do_not_shuffle_by_prediction_id(spark, small_data, plan_of):
    plan = plan_of(scoring.request_scoring_metrics(spark, small_data))
    assert "hashpartitioning(prediction_id" not in plan


def test_feature_plan_has_one_scan_shuffle_and_sort_and_no_python_udf(
    spark, data, plan_of
):
    plan = plan_of(build_features(read_table(spark, data, "raw_customer_events")))
    assert [
        plan.count(operator)
        for operator in ("FileScan", "Generate", "Exchange", "Sort ")
    ] == [1] * 4
    assert "Python" not in plan


def test_response_plan_has_no_shuffle_and_one_arrow_udf(spark, data, plan_of):
    parsed_df = parse_requests(read_table(spark, data, "scoring_requests"))
    plan = plan_of(
        build_responses(parsed_df, Scorer.from_nodes(make_nodes_df(spark)), "local")
    )
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_table_with_many_files_is_not_repartitioned(spark, plan_of):
    many_files_df = materialize(
        spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    )
    assert "Exchange" not in plan_of(repartition_if_few_files(many_files_df))


def test_versioned_table_read_since_skips_older_parquet_pages(spark, tmp_path):
    df = spark.range(400_000, numPartitions=2).select(
        "id", timestamp_seconds(col("id") % 100 * 86_400).alias("time")
    )
    table = VersionedTable(spark, str(tmp_path), df.schema, "time")
    table.replace(df)
    execution = table.read(since=parse_utc("1970-04-01"))._jdf.queryExecution()
    assert execution.toRdd().count() == 40_000
    scan = execution.executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 80_000


@pytest.mark.parametrize(
    "query",
    [
        features.feature_matrix,
        features.derived_features,
        features.payload_quality_profile,
        features.churn_rate_by_segment,
        features.outlier_limits_approx,
        scoring.serving_features,
        scoring.top_risk_factors,
        scoring.training_serving_skew,
    ],
)
def test_codegen_methods_stay_within_jit_limit(spark, small_data, plan_of, query):
    df = query(spark, small_data)
    df.collect()
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
    assert max(map(int, method_sizes)) <= JIT_LIMIT_BYTES


def test_batch_too_large_to_broadcast_prefilters_events_before_shuffle(
    spark, as_if_large, monkeypatch
):
    stored_events = [
        make_event(str(i), f"2024-04-0{1 + i % 2}", f"C_{i // 2}") for i in range(1000)
    ]
    events_df = materialize(make_events_df(spark, stored_events))
    candidate_counts = []
    batch_df = events_df.where("int(event_id) < 100")

    def spy_possibly_in(*args):
        candidate_counts.append((candidates_df := skew.possibly_in(*args)).count())
        return candidates_df

    monkeypatch.setattr("holdfast.operators.features.possibly_in", spy_possibly_in)
    spark.conf.set(skew.MAX_BROADCAST_BYTES[0], 1024)
    assert_same_rows(
        build_affected_features(batch_df, events_df), build_features(batch_df)
    )
    assert len(candidate_counts) == 2 and all(
        100 <= count < 250 for count in candidate_counts
    )
