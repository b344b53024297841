"""Test queries against hand-calculated results on a small synthetic dataset.

The five valid snapshots and their margins (log-odds) under the production model:

    event  time         charges  calls  nps  tenure  churned  margin
    a1     04-01             50      1    9      12        0    -2.5
    a2     04-25 10:00       80      3    2       5        1     3.0
    b1     04-02            100      4    7      24        0     0.5
    c1     none              40      5    -       6        1     1.0
    d1     04-26             80      0    8       3        1    -1.5
"""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pytest import approx

from holdfast.queries import evaluation, features, ingestion, monitoring, scoring
from holdfast.schema import MODEL_NODES_SCHEMA, TABLE_SCHEMAS
from tests.support import (
    REQUEST,
    TWO_TREES,
    make_event,
    make_message_json,
    make_messages_df,
    collect_records,
    make_requests_df,
    parse_utc,
)

# PSI when one period falls in a single bin and the other is split evenly across two other bins:
# 0.9999 ln(10,000) + 2 * 0.4999 ln(5,000).
DISJOINT_PSI = 17.7249
PREVIOUS_CHARGE_TREE = [
    (2, 0, "prev_monthly_charges", 10.0, 1, 2, 0.0, 100.0),
    (2, 1, "leaf", 0.0, -1, -1, 0.0, 50.0),
    (2, 2, "leaf", 0.0, -1, -1, 1.0, 50.0),
]
CHALLENGER_TREE = [
    (0, 0, "tenure_months", 11.5, 1, 2, 0.0, 2.0),
    (0, 1, "leaf", 0.0, -1, -1, 1.0, 1.0),
    (0, 2, "leaf", 0.0, -1, -1, -1.0, 1.0),
]
INVALID_FIELDS_BY_REASON = {
    "no_label": {"churned": "maybe", "tenure_months": None},
    "no_tenure": {"tenure_months": None, "monthly_charges": None},
    "no_charges": {"monthly_charges": None, "tenure_months": 121},
    "charges_range": {"monthly_charges": 500.01, "tenure_months": -1},
    "tenure_range": {"tenure_months": 121, "num_support_calls_3m": 51},
    "calls_range": {"num_support_calls_3m": 51},
}


def chance(margin):
    return 1 / (1 + math.exp(-margin))


def generate_snapshot_events():
    field_names = (
        "monthly_charges num_support_calls_3m nps_score tenure_months churned".split()
    )
    valid_snapshots = [
        ("a1", "2024-04-01", "2024-04-01T03:00", (50, 1, 9, 12, 0), "annual", "paypal"),
        (
            "a2",
            "2024-04-25T10:00",
            "2024-04-25T10:01",
            (80, 3, 2, 5, 1),
            "annual",
            "paypal",
        ),
        (
            "b1",
            "2024-04-02",
            "2024-04-01T12:00",
            (100, 4, 7, 24, 0),
            "biennial",
            "direct_debit",
        ),
        (
            "c1",
            None,
            "2024-04-01T05:00",
            (40, 5, None, 6, 1),
            "Annual",
            "bank_transfer",
        ),
        (
            "d1",
            "2024-04-26",
            "2024-04-28T01:00",
            (80, 0, 8, 3, 1),
            "monthly",
            "credit_card",
        ),
    ]
    for event_id, event_time, ingested_at, values, contract, payment in valid_snapshots:
        fields = dict(
            zip(field_names, values), contract_type=contract, payment_method=payment
        )
        yield make_event(
            event_id, event_time, event_id[0].upper(), ingested_at, **fields
        )
    for reason, fields in INVALID_FIELDS_BY_REASON.items():
        yield make_event(f"x {reason}", None, "X", "2024-03-01", **fields)


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Return a function that runs a query on the test dataset and collects sorted row tuples."""
    payloads = [
        make_message_json("a1", plan="Basic"),
        make_message_json("n"),
        make_message_json("n", tenure_months=1),
    ]
    messages = collect_records(
        make_messages_df(spark, [*payloads, "{cut"]), "msg_offset"
    )
    request_bodies = [
        REQUEST | {"monthly_charges": 10},
        REQUEST | {"monthly_charges": 500},
        "{cut",
    ]
    next_day_df = make_requests_df(spark, [REQUEST], 3, "2024-04-26")
    requests_df = make_requests_df(spark, request_bodies).union(next_day_df)
    predictions = [
        (1, "A", parse_utc("2024-04-10"), "success", 0.7, 5.0),
        (1, "A", parse_utc("2024-04-10"), "success", 0.7, 5.0),
        (2, "A", parse_utc("2024-04-25T10:00"), "success", 0.8, 40.0),
        (3, "B", parse_utc("2024-04-01"), "success", 0.6, 2000.0),
        (4, "B", parse_utc("2024-04-01"), "error", 0.9, 1.0),
    ]
    log_columns = "prediction_id customer_id logged_at status churn_probability latency_ms".split()
    holdout_scores = [
        (1, 1, 0.9),
        (1, 0, 0.1),
        (2, 1, 0.5),
        (2, 0, 0.5),
        (3, 0, 0.2),
        (4, 1, None),
    ]
    models = {"local": TWO_TREES + PREVIOUS_CHARGE_TREE, "other": CHALLENGER_TREE}
    tables = {
        "raw_customer_events": [
            row | {"id": i} for i, row in enumerate(generate_snapshot_events())
        ],
        "topic_messages": [*messages, messages[1]],
        "scoring_requests": collect_records(requests_df),
        "prediction_log": [
            dict(zip(log_columns, row), model_version="local") for row in predictions
        ],
        "holdout_scores": [
            {
                "run_id": "r",
                "eval_set": f"fold_{fold}",
                "churned": label,
                "score": score,
            }
            for fold, label, score in holdout_scores
        ],
        "model_nodes": [
            dict(zip(MODEL_NODES_SCHEMA.names, (path, *node)))
            for path in models
            for node in models[path]
        ],
    }
    data_dir = tmp_path_factory.mktemp("business")
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")

    def run_query(query, *columns, where="true"):
        result_df = query(spark, str(data_dir)).where(where).select(*columns or "*")
        return sorted(map(tuple, result_df.collect()))

    return run_query


def test_ingest_reconciliation_and_event_id_conflicts(rows_of):
    assert rows_of(ingestion.ingest_reconciliation) == [(0, 5, 4, 3, 1, 1, 1, 1)]
    assert rows_of(ingestion.event_id_conflicts) == [
        (0, 0, "a1", "store", "nps_score,plan"),
        (0, 2, "n", "topic", "tenure_months"),
    ]


def test_ingest_lateness(rows_of):
    assert rows_of(ingestion.ingest_lateness) == [
        (date(2024, 3, 1), 6, 6, 0, 0, None, None),
        (date(2024, 4, 1), 3, 1, 1, 1, (3 - 12) * 3600 / 2, 3 * 3600),
        (date(2024, 4, 25), 1, 0, 0, 0, 60, 60),
        (date(2024, 4, 28), 1, 0, 0, 1, 49 * 3600, 49 * 3600),
    ]


def test_cleaning_rejects_report_first_matching_reason(rows_of):
    expected = sorted(
        (f"x {reason}", "X", reason) for reason in INVALID_FIELDS_BY_REASON
    )
    assert rows_of(features.cleaning_rejects) == expected


def test_feature_bucketing_and_category_encoding(rows_of):
    valid_filter = "event_id < 'x'"
    columns = "event_id", "nps_group", "tenure_bucket"
    bucketed_rows = rows_of(features.derived_features, *columns, where=valid_filter)
    assert bucketed_rows == [
        ("a1", "promoter", "established"),
        ("a2", "detractor", "new"),
        ("b1", "passive", "loyal"),
        ("c1", "detractor", "growing"),
        ("d1", "passive", "new"),
    ]
    columns = "event_id", "contract_encoded", "payment_encoded"
    encoded_rows = rows_of(features.category_encoding, *columns, where=valid_filter)
    assert encoded_rows == [
        ("a1", 1, 2),
        ("a2", 1, 2),
        ("b1", 2, 3),
        ("c1", 0, 1),
        ("d1", 0, 0),
    ]


def test_latest_customer_features(rows_of):
    columns = (
        "event_id",
        "prev_monthly_charges",
        "rolling_avg_support_calls",
        "snapshot_count",
    )
    latest_rows = rows_of(features.latest_customer_features, *columns)
    assert latest_rows == [
        ("a2", 50, 2, 2),
        ("b1", 0, 4, 1),
        ("c1", 0, 5, 1),
        ("d1", 0, 0, 1),
    ]


def test_churn_rate_and_evaluation_by_segment(rows_of):
    dimension_filter = "dimension IN ('nps_group', 'region')"
    assert rows_of(features.churn_rate_by_segment, where=dimension_filter) == [
        ("nps_group", "detractor", 2, 2, 2, 1.0, 60),
        ("nps_group", "passive", 2, 2, 1, 0.5, 90),
        ("nps_group", "promoter", 1, 1, 0, 0.0, 50),
        ("region", "unknown", 5, 4, 3, 0.6, 70),
    ]
    mean_probability = sum(map(chance, (-2.5, 3, 0.5, 1, -1.5))) / 5
    assert rows_of(evaluation.segment_evaluation, where=dimension_filter) == [
        approx(
            ("nps_group", "detractor", 2, 1.0, (chance(3) + chance(1)) / 2, None, 1, 1)
        ),
        approx(
            ("nps_group", "passive", 2, 0.5, (chance(0.5) + chance(-1.5)) / 2, 0, 0, 0)
        ),
        approx(("nps_group", "promoter", 1, 0.0, chance(-2.5), None, 0, 0)),
        approx(("region", "unknown", 5, 0.6, mean_probability, 5 / 6, 2 / 3, 2 / 3)),
    ]


def test_cross_validation_summary(rows_of):
    """Per-fold AUCs are 1, 1/2 and undefined; per-fold F1 scores are 1, 2/3 and 0."""
    assert rows_of(evaluation.cv_summary) == [
        approx(("r", 3, 0.75, 0.25, 5 / 9, 14**0.5 / 9))
    ]


def test_recommends_promoting_better_challenger(rows_of):
    assert rows_of(evaluation.champion_challenger) == [
        approx(("local", 5, 5 / 6, 2 / 3, True, "skip_promotion")),
        ("other", 5, 1, 1, False, "promote_model"),
    ]


def test_high_risk_customers(rows_of):
    assert rows_of(scoring.high_risk_customers) == [
        approx(("A", "a2", 80, chance(3), "critical", "num_support_calls_3m", 1)),
        approx(("C", "c1", 40, chance(1), "high", "num_support_calls_3m", 2)),
    ]


def test_serving_defaults_increase_first_snapshot_margins_by_one(rows_of):
    a1, b1, c1, d1 = (
        chance(margin + 1) - chance(margin) for margin in (-2.5, 0.5, 1, -1.5)
    )
    assert rows_of(scoring.training_serving_skew) == [
        ("critical", "critical", 1, 0, 0),
        approx(("high", "critical", 2, (b1 + c1) / 2, b1)),
        approx(("low", "low", 1, a1, a1)),
        approx(("low", "medium", 1, d1, d1)),
    ]


def test_drift_backfill_uses_only_data_ingested_by_check_date(rows_of):
    date_filter = "month(check_date) = 4 AND day(check_date) IN (1, 2, 27, 30)"
    actual = rows_of(
        monitoring.drift_backfill,
        where=f"feature = 'monthly_charges' AND {date_filter}",
    )
    assert [row[2:] for row in actual] == [
        (0, 0, None, False),
        (2, 0, None, False),
        (1, 2, DISJOINT_PSI, True),
        (2, 2, DISJOINT_PSI, True),
    ]


def test_request_and_score_drift(rows_of):
    assert rows_of(
        monitoring.request_drift_stream, where="feature = 'monthly_charges'"
    ) == [
        (date(2024, 4, 25), "monthly_charges", 2, 0, False),
        (date(2024, 4, 26), "monthly_charges", 1, DISJOINT_PSI, True),
    ]
    assert rows_of(monitoring.score_drift) == [("local", 1, 2, DISJOINT_PSI, True)]


def test_serving_metrics(rows_of):
    actual = {
        (metric, label): value
        for metric, label, value in rows_of(monitoring.serving_metrics)
    }
    expected = {
        ("requests", "success"): 3,
        ("requests", "error"): 1,
        ("probability_bucket", "0.5"): 0,
        ("probability_bucket", "0.7"): 2,
        ("probability_sum", "total"): 2.1,
        ("latency_bucket", "0.005"): 1,
        ("latency_bucket", "1.0"): 2,
        ("latency_bucket", "+Inf"): 3,
        ("latency_sum", "total"): 2.045,
        ("high_risk", "total"): 1,
    }
    assert len(actual) == 27 and {key: actual[key] for key in expected} == approx(
        expected
    )


def test_outcome_uses_first_snapshot_after_prediction(rows_of):
    assert rows_of(monitoring.risk_tier_outcomes) == [
        ("local", "critical", 1, 0, None, None),
        approx(("local", "high", 2, 2, 0.65, 0.5)),
    ]
