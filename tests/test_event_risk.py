import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.sources.scratch import materialize
from holdfast.sources.stores import open_quarantine_table, open_raw_table
from holdfast.sources.topics import FolderTopic
from holdfast.streaming.risk import RiskTableUpdater, open_event_risk_table
from holdfast.streaming.runner import await_termination, replay_as_stream
from tests.support import (
    TWO_TREES,
    make_event,
    make_events_df,
    make_message_json,
    make_messages_df,
    collect_records,
    make_serving_model,
)

STORED_EVENTS = [
    make_event("m", "2024-04-10", churned=None),
    make_event("n", "2024-04-10", customer="C_2"),
    make_event("o", None, customer="C_3"),
]
INCOMING_MESSAGES = [
    make_message_json(
        "late",
        timestamp="2024-04-05T00:00:00",
        monthly_charges=999,
        num_logins_last_30d=0,
    ),
    make_message_json("old", customer_id="C_3"),
    "{",
    make_message_json("a", customer_id="C_3"),
    make_message_json("new", customer_id="c_1", num_support_calls_3m=5, churned=None),
]


class UnreachableTopic:
    def publish(self, messages):
        raise ConnectionError


@pytest.fixture
def keeper(spark, tmp_path):
    raw_table = open_raw_table(spark, f"{tmp_path}/raw")
    risk_table = open_event_risk_table(spark, f"{tmp_path}/risk")
    raw_table.append(make_events_df(spark, STORED_EVENTS))
    return RiskTableUpdater(
        raw_table,
        make_serving_model(spark),
        risk_table,
        FolderTopic(spark, f"{tmp_path}/out"),
    )


def read_published_messages(updater):
    messages = collect_records(updater.predictions.read(), "msg_offset")
    return [(row["msg_key"].decode(), json.loads(row["msg_value"])) for row in messages]


def test_late_events_update_latest_snapshot_after_publish_failure(
    spark, tmp_path, keeper
):
    stream_args = (
        open_quarantine_table(spark, f"{tmp_path}/rejects"),
        f"{tmp_path}/progress",
    )
    stream = next(replay_as_stream([make_messages_df(spark, INCOMING_MESSAGES)]))
    keeper.score_stored()
    with pytest.raises(StreamingQueryException):
        await_termination(
            replace(keeper, predictions=UnreachableTopic()).start(stream, *stream_args)
        )
    await_termination(keeper.start(stream, *stream_args))

    columns = (
        "event_id",
        "rolling_avg_logins_30d",
        "prev_monthly_charges",
        "risk_tier",
    )
    expected = {
        "C_1": ["m", 5, 999, "low"],
        "C_2": ["n", 10, 0, "low"],
        "C_3": ["old", 10, 50, "low"],
        "c_1": ["new", 10, 0, "high"],
    }
    stored_rows = [
        (row["customer_id"], row) for row in collect_records(keeper.table.read())
    ]
    for rows in (stored_rows, read_published_messages(keeper)):
        assert {key: [row[name] for name in columns] for key, row in rows} == expected
    assert sorted(key for key, _ in read_published_messages(keeper)[3:]) == [
        "C_1",
        "C_3",
        "c_1",
    ]
    assert stream_args[0].read().count() == 1


def test_older_snapshot_does_not_overwrite_latest(spark, keeper, either_plan):
    keeper.raw.append(
        make_events_df(spark, [make_event("p", "2024-02-01", customer="C_2")])
    )
    keeper.score_stored()
    older_df = make_events_df(spark, [make_event("z", "2023-01-01", customer="C_2")])
    keeper.raw.append(older_df)
    keeper.update(older_df)
    assert (keeper.table.version(), len(read_published_messages(keeper))) == (1, 3)


def test_rescores_all_customers_only_when_model_changes(spark, keeper):
    keeper.score_stored()
    keeper.score_stored()
    assert keeper.table.version() == 1
    replace(keeper, model=make_serving_model(spark, TWO_TREES[5:])).score_stored()
    assert [row["risk_tier"] for _, row in read_published_messages(keeper)] == [
        "low"
    ] * 3 + ["medium"] * 3


def test_update_does_not_materialize_payload_column(
    spark, keeper, either_plan, monkeypatch
):
    materialized_cols = set()

    def materialize_spy(df):
        materialized_cols.update(df.columns)
        return materialize(df)

    monkeypatch.setattr("holdfast.operators.features.materialize", materialize_spy)
    keeper.update(make_events_df(spark, STORED_EVENTS[:2]))
    assert [
        row["event_id"] for row in collect_records(keeper.table.read(), "event_id")
    ] == ["m", "n"]
    assert "monthly_charges" in materialized_cols and "payload" not in materialized_cols
