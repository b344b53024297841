"""Streaming ingestion from the event topic into the raw table and the feature table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.messages import accepted_events, decode_messages
from holdfast.plans.events import merge_decoded
from holdfast.plans.feature_store import upsert_features
from holdfast.sources.scratch import materialize
from holdfast.sources.stores import RawTable
from holdfast.sources.tables import AppendTable, VersionedTable
from holdfast.streaming.runner import for_each_batch, start


def start_ingest(
    messages: DataFrame,
    raw: RawTable,
    quarantine: AppendTable,
    progress_dir: str,
    interval: str | None = None,
    after_write: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Write each new event exactly once, including late events, and quarantine invalid messages.

    Events are deduplicated by id against the raw table, so the stream is stateless and batches are
    safe to replay. `after_write` receives each batch's accepted events before the batch is
    committed to the checkpoint.
    """

    def write_batch(batch_df: DataFrame) -> None:
        decoded_df = materialize(decode_messages(batch_df))
        merge_decoded(decoded_df, raw, quarantine)
        if after_write:
            after_write(accepted_events(decoded_df))

    return start(for_each_batch(messages, write_batch), progress_dir, interval)


def make_feature_updater(
    raw: RawTable, feature_store: VersionedTable
) -> Callable[[DataFrame], None]:
    """Return an `after_write` callback that upserts the feature rows a batch adds or affects.

    The callback uses all accepted events, not just the newly inserted ones, so replaying a batch
    after a failure between the two writes makes the tables consistent again.
    """
    return lambda accepted_df: upsert_features(accepted_df, raw.read(), feature_store)


def arrival_position() -> Column:
    """Return a numeric sort key that is non-decreasing in (partition, offset) order."""
    return col("msg_partition") * 64.0 + log1p(greatest("msg_offset", lit(0)))
