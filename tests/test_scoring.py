import csv
import json
import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from holdfast.functions.risk import prediction_columns
from holdfast.models.ensemble import TreeEnsemble
from holdfast.models.shapley import base_value, shapley_values
from holdfast.operators.scoring import Scorer
from holdfast.plans.scoring import score_requests
from holdfast.schema import FEATURES, MODEL_NODES_SCHEMA, REQUESTS_SCHEMA
from holdfast.sources.registry import ServingModel
from holdfast.sources.topics import FolderTopic
from holdfast.streaming.runner import await_termination, replay_as_stream
from holdfast.streaming.scoring import read_responses, start_scoring
from tests.support import (
    REQUEST,
    TWO_TREES,
    collect_column,
    make_nodes_df,
    collect_records,
    make_requests_df,
)

HIGH_RISK_REQUEST = REQUEST | {
    "customer_id": "C_2",
    "num_support_calls_3m": 10,
    "nps_score": 2,
}
NUM_SHAP_FEATURES = 5


@pytest.fixture
def model(spark):
    return ServingModel(Scorer.from_nodes(make_nodes_df(spark)), "first", "Production")


def make_ensemble(nodes):
    return TreeEnsemble.from_nodes(
        pa.table(list(zip(*nodes)), names=MODEL_NODES_SCHEMA.names[1:])
    )


def make_random_tree(rng, tree_no, max_depth):
    """Build an unbalanced tree that splits on few features, so some repeat along a path."""
    nodes = {}

    def build_subtree(node_no, remaining_depth):
        if remaining_depth == 0 or (node_no and rng.random() < 0.15):
            node_fields = (
                "leaf",
                0.0,
                -1,
                -1,
                rng.uniform(-1, 1),
                rng.uniform(0.01, 50),
            )
        else:
            children = (2 * node_no + 1, 2 * node_no + 2)
            cover = sum(build_subtree(child, remaining_depth - 1) for child in children)
            node_fields = (
                rng.choice(FEATURES[:NUM_SHAP_FEATURES]),
                float(rng.randrange(4)),
                *children,
                0.0,
                cover,
            )
        nodes[node_no] = (tree_no, node_no, *node_fields)
        return node_fields[-1]

    build_subtree(0, max_depth)
    return nodes


def expected_tree_output(tree, row, coalition, node_no=0):
    _, _, feature, threshold, left, right, value, cover = tree[node_no]
    if feature == "leaf":
        return value
    feature_idx = FEATURES.index(feature)
    if feature_idx in coalition:
        return expected_tree_output(
            tree, row, coalition, left if row[feature_idx] <= threshold else right
        )
    return (
        sum(
            tree[child][-1] * expected_tree_output(tree, row, coalition, child)
            for child in (left, right)
        )
        / cover
    )


def brute_force_shapley(trees, row, feature_idx):
    other_features = [i for i in range(NUM_SHAP_FEATURES) if i != feature_idx]
    return sum(
        (
            expected_tree_output(tree, row, {*coalition, feature_idx})
            - expected_tree_output(tree, row, coalition)
        )
        / (NUM_SHAP_FEATURES * math.comb(NUM_SHAP_FEATURES - 1, size))
        for tree in trees
        for size in range(NUM_SHAP_FEATURES)
        for coalition in combinations(other_features, size)
    )


@pytest.mark.parametrize("seed", range(3))
def test_shapley_values_match_brute_force(seed):
    rng = random.Random(seed)
    trees = [
        make_random_tree(rng, tree_no, depth)
        for tree_no, depth in enumerate([3, 0, 1, 7])
    ]
    ensemble = make_ensemble([node for tree in trees for node in tree.values()])
    rows = (
        np.random.default_rng(seed).integers(0, 5, (300, len(FEATURES))).astype(float)
    )
    rows[1:4, :2] = [[-np.inf], [np.inf], [np.nan]]
    shap_values = shapley_values(ensemble, rows)
    expected = [
        [brute_force_shapley(trees, row, i) for i in range(NUM_SHAP_FEATURES)]
        for row in rows[:8]
    ]
    np.testing.assert_allclose(
        shap_values[:8, :NUM_SHAP_FEATURES], expected, atol=1e-12
    )
    np.testing.assert_allclose(
        base_value(ensemble) + shap_values.sum(axis=1),
        ensemble.margins(rows),
        atol=1e-12,
    )
    assert not shap_values[:, NUM_SHAP_FEATURES:].any()
    for batch_size in (0, 1, 100):
        assert (
            shapley_values(ensemble, rows[:batch_size]) == shap_values[:batch_size]
        ).all()
        assert (
            ensemble.margins(rows[:batch_size]) == ensemble.margins(rows)[:batch_size]
        ).all()


@pytest.mark.parametrize(
    "nodes",
    [
        TWO_TREES[:-1],
        TWO_TREES[1:],
        [(0, 0, "shoe_size", 1.0, 1, 2, 0.0, 2.0), *TWO_TREES[1:]],
    ],
)
def test_rejects_corrupt_model(nodes):
    with pytest.raises(ValueError):
        make_ensemble(nodes)


def test_label_and_tier_use_unrounded_probability(spark):
    cases = {
        0.24999: (0.25, False, "low"),
        0.25: (0.25, False, "medium"),
        0.49996: (0.5, False, "medium"),
        0.5: (0.5, True, "high"),
        0.75: (0.75, True, "critical"),
    }
    predictions_df = spark.createDataFrame(pa.table({"p": list(cases)})).withColumns(
        prediction_columns(col("p"))
    )
    assert {row.p: row[1:] for row in predictions_df.collect()} == cases


def test_responses_contain_prediction_with_risk_factors_or_errors(
    spark, model, tmp_path
):
    requests_df = make_requests_df(
        spark, [REQUEST, REQUEST | {"nps_score": 11}, HIGH_RISK_REQUEST], batch_id=4
    )
    low_risk, invalid, high_risk = collect_records(
        score_requests(requests_df, model, str(tmp_path)), "request_id"
    )
    assert (low_risk["churn_probability"], low_risk["risk_tier"]) == (0.1824, "low")
    assert (high_risk["churn_probability"], high_risk["risk_tier"]) == (
        0.8808,
        "critical",
    )
    assert [tuple(factor.values()) for factor in low_risk["top_risk_factors"]] == [
        ("num_support_calls_3m", -0.75, "decreases_churn_risk", 0),
        ("monthly_charges", 0.6, "increases_churn_risk", 75.5),
        ("nps_score", -0.15, "decreases_churn_risk", 7),
        ("tenure_months", 0, "decreases_churn_risk", 12),
        ("total_charges", 0, "decreases_churn_risk", 906),
    ]
    assert invalid["errors"] == [{"field_name": "nps_score", "problem": "range"}]
    assert (
        invalid["customer_id"]
        is invalid["top_risk_factors"]
        is invalid["risk_tier"]
        is None
    )
    assert spark.read.parquet(f"{tmp_path}/batch_totals").collect() == [(4, 3, 2, 1, 0)]


def test_large_batch_responses_are_written_in_request_order(spark, model, tmp_path):
    requests_df = make_requests_df(spark, [REQUEST] * 1001, batch_id=1).repartition(5)
    score_requests(requests_df, model, str(tmp_path))
    files = sorted((tmp_path / "answers").glob("*.parquet"))
    written_ids = [
        request_id
        for file in files
        for request_id in pq.read_table(file)["request_id"].to_pylist()
    ]
    assert len(files) > 1
    assert written_ids == list(range(1001))


def test_stream_publishes_exactly_once_across_crash_and_model_switch(
    spark, model, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/predictions")

    def run_scoring(bodies, first_id, serving_model):
        make_requests_df(spark, bodies, first_id).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        stream_df = spark.readStream.schema(REQUESTS_SCHEMA).parquet(f"{tmp_path}/in")
        await_termination(
            start_scoring(
                stream_df,
                serving_model,
                topic,
                f"{tmp_path}/invalid",
                f"{tmp_path}/progress",
            )
        )

    run_scoring([REQUEST, "{cut"], 0, model)
    # Delete the checkpoint commit files to simulate a crash right after the sink writes.
    for commit_file in tmp_path.glob("progress/*/commits/*"):
        commit_file.unlink()
    run_scoring([HIGH_RISK_REQUEST], 2, model._replace(path="second"))

    assert collect_column(read_responses(topic), "model_path", "request_id") == [
        "first",
        "second",
    ]
    for message in topic.read().collect():
        assert (
            bytes(message.msg_key).decode()
            == json.loads(message.msg_value)["customer_id"]
        )
    (invalid,) = spark.read.parquet(f"{tmp_path}/invalid").collect()
    assert (invalid.body, invalid.errors) == ("{cut", [("body", "malformed")])


def test_lagging_sink_receives_original_responses(spark, model, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/predictions")
    log_dir = f"{tmp_path}/log"
    sink_args = topic, f"{tmp_path}/invalid", f"{tmp_path}/progress"
    (stream_df,) = replay_as_stream([make_requests_df(spark, [REQUEST, "{cut"])])
    await_termination(start_scoring(stream_df, model, *sink_args))
    await_termination(
        start_scoring(
            stream_df, model._replace(version="Staging"), *sink_args, log_dir=log_dir
        )
    )
    log_df = (
        spark.read.parquet(log_dir)
        .orderBy("prediction_id")
        .select("status", "model_version")
    )
    assert log_df.collect() == [("success", "Production"), ("invalid", "Production")]
    assert topic.read().count() == 1


def test_running_stream_reads_requests_once_for_all_sinks(spark, model, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/predictions")
    log_dir = f"{tmp_path}/log"
    replay = replay_as_stream(
        [
            make_requests_df(spark, [REQUEST]),
            make_requests_df(spark, [HIGH_RISK_REQUEST], 1),
        ]
    )
    sink_args = topic, f"{tmp_path}/invalid", f"{tmp_path}/progress"
    queries = start_scoring(
        next(replay), model, *sink_args, "200 milliseconds", log_dir
    )
    try:
        next(replay)
        for query in queries:
            query.processAllAvailable()
        sources = [query.lastProgress.sources[0].description for query in queries]
    finally:
        for query in queries:
            query.stop()
    assert ["journal" in source for source in sources] == [False, True, True, True]
    assert collect_column(read_responses(topic), "request_id", "request_id") == [0, 1]
    assert spark.read.parquet(log_dir).count() == 2
