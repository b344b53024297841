"""Table schemas, model input order and validation rules for scoring requests."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LABEL = "churned"

# Customer fields in the payload of a snapshot event.
PAYLOAD_SCHEMA = record(
    age_group=STRING,
    region=STRING,
    plan=STRING,
    contract_type=STRING,
    payment_method=STRING,
    tenure_months=INT,
    monthly_charges=DOUBLE,
    total_charges=DOUBLE,
    avg_monthly_usage_gb=DOUBLE,
    num_logins_last_30d=INT,
    num_features_used=INT,
    last_login_days_ago=INT,
    num_support_calls_3m=INT,
    num_complaints_6m=INT,
    avg_support_resolution_hours=DOUBLE,
    num_late_payments=INT,
    billing_issues_flag=INT,
    nps_score=INT,
    email_open_rate=DOUBLE,
    referrals_made=INT,
    churned=INT,
)
PAYLOAD_FIELDS = tuple(PAYLOAD_SCHEMA.names)
ATTRIBUTES = tuple(field.name for field in PAYLOAD_SCHEMA if field.dataType == STRING)

# The model inputs, in the order of the feature vector.
MODEL_INPUTS_SCHEMA = record(
    tenure_months=INT,
    monthly_charges=DOUBLE,
    total_charges=DOUBLE,
    avg_monthly_usage_gb=DOUBLE,
    num_logins_last_30d=INT,
    num_features_used=INT,
    last_login_days_ago=INT,
    num_support_calls_3m=INT,
    num_complaints_6m=INT,
    avg_support_resolution_hours=DOUBLE,
    num_late_payments=INT,
    nps_score=INT,
    email_open_rate=DOUBLE,
    referrals_made=INT,
    plan_encoded=INT,
    contract_encoded=INT,
    payment_encoded=INT,
    charges_per_tenure=DOUBLE,
    total_vs_expected_ratio=DOUBLE,
    logins_per_feature=DOUBLE,
    is_dormant=INT,
    engagement_score=DOUBLE,
    support_distress_score=INT,
    calls_per_tenure=DOUBLE,
    is_promoter=INT,
    is_detractor=INT,
    is_long_tenure=INT,
    risk_composite=DOUBLE,
    rolling_avg_logins_30d=DOUBLE,
    rolling_avg_support_calls=DOUBLE,
    prev_monthly_charges=DOUBLE,
    charges_change_pct=DOUBLE,
)
FEATURES = tuple(MODEL_INPUTS_SCHEMA.names)
# Training matrix columns. `features` is the array of model inputs.
MATRIX_COLUMNS = ("event_id", "features", LABEL)

FEATURE_TABLE_SCHEMA = StructType(
    [
        *record(event_id=STRING, customer_id=STRING, event_timestamp=TIMESTAMP),
        *MODEL_INPUTS_SCHEMA,
        PAYLOAD_SCHEMA[LABEL],
    ]
)


class CategoricalField(NamedTuple):
    """A categorical payload field, ordinal-encoded by index in `values`."""

    encoded_as: str
    values: tuple[str, ...]


CATEGORIES = {
    "plan": CategoricalField(
        "plan_encoded", ("Basic", "Standard", "Premium", "Enterprise")
    ),
    "contract_type": CategoricalField(
        "contract_encoded", ("monthly", "annual", "biennial")
    ),
    "payment_method": CategoricalField(
        "payment_encoded", ("credit_card", "bank_transfer", "paypal", "direct_debit")
    ),
}


class RequestField(NamedTuple):
    """A numeric scoring request field, valid from 0 to `upper` and required unless it has a default."""

    name: str
    kind: type
    upper: float | None = None
    default: float | None = None


REQUEST_FIELDS = (
    RequestField("tenure_months", int, upper=120),
    RequestField("monthly_charges", float, upper=1000),
    RequestField("total_charges", float),
    RequestField("plan_encoded", int, upper=3),
    RequestField("contract_encoded", int, upper=2),
    RequestField("payment_encoded", int, upper=3),
    RequestField("avg_monthly_usage_gb", float, default=50),
    RequestField("num_logins_last_30d", int, default=10),
    RequestField("num_features_used", int, upper=50, default=5),
    RequestField("last_login_days_ago", int, upper=365, default=3),
    RequestField("num_support_calls_3m", int, upper=100, default=0),
    RequestField("num_complaints_6m", int, upper=50, default=0),
    RequestField("avg_support_resolution_hours", float, default=24),
    RequestField("num_late_payments", int, upper=50, default=0),
    RequestField("nps_score", int, upper=10, default=7),
    RequestField("email_open_rate", float, upper=1, default=0.4),
    RequestField("referrals_made", int, default=0),
    RequestField("billing_issues_flag", int, upper=1, default=0),
)

RAW_EVENTS_SCHEMA = record(
    event_id=STRING,
    customer_id=STRING,
    event_type=STRING,
    event_timestamp=TIMESTAMP,
    ingested_at=TIMESTAMP,
    payload=STRING,
)
# Raw events with a serial ID and the number of the batch that wrote each row.
NUMBERED_EVENTS_SCHEMA = StructType(
    [*record(id=LONG), *RAW_EVENTS_SCHEMA, *record(batch_no=LONG)]
)
MESSAGES_SCHEMA = record(
    msg_offset=LONG,
    msg_partition=INT,
    msg_time=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)
REJECTED_MESSAGES_SCHEMA = StructType([*MESSAGES_SCHEMA, *record(reason=STRING)])
REQUESTS_SCHEMA = record(
    request_id=LONG, batch_id=LONG, received_at=TIMESTAMP, body=STRING
)
PREDICTION_LOG_SCHEMA = record(
    prediction_id=LONG,
    logged_at=TIMESTAMP,
    customer_id=STRING,
    status=STRING,
    model_version=STRING,
    churn_probability=DOUBLE,
    latency_ms=DOUBLE,
)
# The prediction log schema as written by the scoring jobs.
CALL_LOG_SCHEMA = StructType(
    [*PREDICTION_LOG_SCHEMA, *record(batch_id=LONG, error_text=STRING)]
)
HOLDOUT_SCORES_SCHEMA = record(
    run_id=STRING, eval_set=STRING, churned=INT, score=DOUBLE
)
RUN_ENTRIES_SCHEMA = record(
    entry_id=LONG,
    run_id=STRING,
    kind=STRING,
    entry_name=STRING,
    entry_value=DOUBLE,
    logged_at=TIMESTAMP,
)
STAGE_LOG_SCHEMA = record(
    seq=LONG,
    model_name=STRING,
    version_no=LONG,
    run_id=STRING,
    stage=STRING,
    model_path=STRING,
    changed_at=TIMESTAMP,
)
MODEL_NODES_SCHEMA = record(
    model_path=STRING,
    tree_no=LONG,
    node_no=LONG,
    feature=STRING,
    threshold=DOUBLE,
    left_no=LONG,
    right_no=LONG,
    leaf_value=DOUBLE,
    cover=DOUBLE,
)

# Schemas of the tables in a data directory. `id` is a raw event's database-assigned serial ID.
TABLE_SCHEMAS = {
    "raw_customer_events": StructType([*record(id=LONG), *RAW_EVENTS_SCHEMA]),
    "topic_messages": MESSAGES_SCHEMA,
    "scoring_requests": REQUESTS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
    "run_entries": RUN_ENTRIES_SCHEMA,
    "stage_log": STAGE_LOG_SCHEMA,
    "model_nodes": MODEL_NODES_SCHEMA,
}
