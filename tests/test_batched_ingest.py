import pytest
from pyspark.errors import StreamingQueryException
from holdfast.queries.ingestion import event_ingest_database
from holdfast.schema import NUMBERED_EVENTS_SCHEMA
from holdfast.sources.stores import open_quarantine_table, open_raw_table
from holdfast.streaming.batched_ingest import IngestCheckpoint, start_batched_ingest
from holdfast.streaming.runner import await_termination, replay_as_stream
from tests.support import (
    make_message_json,
    make_messages_df,
)


def test_batches_are_committed_in_order_without_a_spark_job_per_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("holdfast.streaming.batched_ingest._BATCHES_AT_A_TIME", 4)
    stream = next(
        replay_as_stream(
            [make_messages_df(spark, [make_message_json(str(n)) for n in range(15)])]
        )
    )
    raw_table = open_raw_table(spark, f"{tmp_path}/raw", NUMBERED_EVENTS_SCHEMA)
    checkpoint_dir = f"{tmp_path}/progress"
    quarantine_table = open_quarantine_table(spark, f"{tmp_path}/rejects")
    observed_states = []
    append_counts = []
    monkeypatch.setattr(
        type(raw_table), "append", lambda _, df: append_counts.append(df.count())
    )

    def flaky_confirm():
        observed_states.append(
            (
                IngestCheckpoint.recorded(spark, checkpoint_dir).last_id,
                raw_table.read().count(),
            )
        )
        if len(observed_states) in (3, 4, 5):
            raise ConnectionError

    with pytest.raises(StreamingQueryException):
        await_termination(
            start_batched_ingest(
                stream,
                raw_table,
                quarantine_table,
                checkpoint_dir,
                None,
                2,
                confirm=flaky_confirm,
            )
        )
    await_termination(
        start_batched_ingest(
            stream,
            raw_table,
            quarantine_table,
            checkpoint_dir,
            None,
            2,
            confirm=flaky_confirm,
        )
    )
    assert observed_states == [
        (0, 2),
        (2, 4),
        *[(4, 6)] * 3,
        (4, 8),
        (8, 10),
        (10, 12),
        (12, 14),
        (14, 15),
    ]
    assert append_counts == [0, 0] and not list(tmp_path.glob("raw/_staged*"))
    stored_rows = sorted(
        raw_table.read().select("id", "event_id", "batch_no", "ingested_at").collect()
    )
    assert [row[:3] for row in stored_rows] == [
        (n + 1, str(n), n // 2 + 1) for n in range(15)
    ]
    assert stored_rows == sorted(stored_rows, key=lambda row: row.ingested_at)
