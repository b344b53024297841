"""Ingestion in small numbered batches, for a raw table that cannot handle large writes."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.times import timestamp_literal, now
from holdfast.operators.messages import ARRIVAL_ORDER, decode_messages
from holdfast.operators.ordered import with_global_row_number
from holdfast.operators.skew import get_shuffle_parallelism
from holdfast.plans.events import filter_new_events, quarantine_and_deduplicate
from holdfast.sources import files
from holdfast.sources.scratch import materialize
from holdfast.sources.stores import RawTable
from holdfast.sources.tables import AppendTable
from holdfast.streaming.runner import for_each_batch, start

logger = logging.getLogger(__name__)

BATCH_LIMIT = 500
WRITE_ATTEMPTS = 3

_RECORDS_PER_FOLDER = 1000
_BATCHES_AT_A_TIME = 1000
# Larger batches justify their own Spark job, so they are not staged.
_MAX_STAGED_ROWS = 10_000


class IngestCheckpoint(NamedTuple):
    """The last written batch and its highest ID, persisted in the name of an empty marker file."""

    batch_no: int = 0
    last_id: int = 0

    @classmethod
    def recorded(cls, spark: SparkSession, progress_dir: str) -> IngestCheckpoint:
        for folder in files.glob_paths(spark, f"{progress_dir}/batches/*"):
            for path in files.glob_paths(spark, f"{folder}/[0-9]*"):
                return cls(*map(int, path.rpartition("/")[2].split("-")))
        return cls()

    def record(
        self,
        spark: SparkSession,
        progress_dir: str,
        replacing: IngestCheckpoint | None = None,
    ) -> None:
        """Save the checkpoint. Renaming the caller's last marker is far cheaper than creating one."""
        if replacing and replacing._folder == self._folder:
            files.rename(spark, replacing._path(progress_dir), self._path(progress_dir))
        else:
            files.write_text(spark, self._path(progress_dir), "")

    @property
    def _folder(self) -> str:
        return f"batches/{self.batch_no // _RECORDS_PER_FOLDER:012d}"

    def _path(self, progress_dir: str) -> str:
        return f"{progress_dir}/{self._folder}/{self.batch_no:015d}-{self.last_id}"

    def caught_up_with(self, raw: RawTable) -> IngestCheckpoint:
        """Return a checkpoint advanced past any rows that were written but never checkpointed."""
        uncheckpointed_df = raw.read().where(col("id") > self.last_id)
        batch_no, last_id = uncheckpointed_df.agg(
            F.max("batch_no"), F.max("id")
        ).first()
        return IngestCheckpoint(
            max(self.batch_no, batch_no or 0), last_id or self.last_id
        )


def start_batched_ingest(
    messages: DataFrame,
    raw: RawTable,
    quarantine: AppendTable,
    progress_dir: str,
    interval: str | None = None,
    batch_limit: int = BATCH_LIMIT,
    append: Callable[[DataFrame], None] | None = None,
    confirm: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Write each new event once with a sequential ID, at most `batch_limit` rows per write.

    Each micro-batch is decoded, deduplicated and assigned IDs in parallel across the cluster. Only
    the writes are sequential, in arrival order, so set the limit as high as the table allows.
    Progress is checkpointed after each write. `append` performs the write and defaults to
    `raw.append`. `confirm` is called after each write and can fail it by raising.

    For a file-based table, one Spark job stages many small batches with the same ingestion
    timestamp. Writing a batch then only moves its file into the table.
    """
    if batch_limit < 1:
        raise ValueError("A batch must hold at least one event")

    def process_micro_batch(micro_batch_df: DataFrame) -> None:
        spark = micro_batch_df.sparkSession
        new_df = quarantine_and_deduplicate(
            materialize(decode_messages(micro_batch_df)), raw, quarantine
        )
        checkpoint = IngestCheckpoint.recorded(spark, progress_dir).caught_up_with(raw)
        final_id = checkpoint.last_id + new_df.count()
        # Materialized in ID order, so each batch reads only its own Parquet pages.
        pending_df = materialize(
            with_global_row_number(new_df, ARRIVAL_ORDER, "n").withColumn(
                "id", col("n") + checkpoint.last_id
            )
        )
        while checkpoint.last_id < final_id:
            end_id = min(
                checkpoint.last_id + _BATCHES_AT_A_TIME * batch_limit, final_id
            )
            batch_no = expr(
                f"{checkpoint.batch_no + 1} + (id - {checkpoint.last_id + 1}) div {batch_limit}"
            )
            chunk_df = _filter_id_range(
                pending_df, checkpoint.last_id, end_id
            ).withColumn("batch_no", batch_no)
            checkpoint = write_batches(chunk_df, checkpoint, end_id)

    def write_batches(
        chunk_df: DataFrame, checkpoint: IngestCheckpoint, end_id: int
    ) -> IngestCheckpoint:
        spark, last_saved = chunk_df.sparkSession, None
        with ExitStack() as stack:
            commit_staged = None
            if (
                not append
                and isinstance(raw, AppendTable)
                and batch_limit <= _MAX_STAGED_ROWS
            ):
                # Retries reuse this timestamp, so `ingested_at` never decreases across batches.
                chunk_df = _with_ingested_at(chunk_df)
                repartitioned_df = chunk_df.repartition(
                    get_shuffle_parallelism(spark), "batch_no"
                )
                commit_staged = stack.enter_context(
                    raw.staged(repartitioned_df, "batch_no")
                )
            while checkpoint.last_id < end_id:
                next_checkpoint = IngestCheckpoint(
                    checkpoint.batch_no + 1,
                    min(checkpoint.last_id + batch_limit, end_id),
                )
                get_batch = partial(
                    _filter_id_range,
                    chunk_df,
                    checkpoint.last_id,
                    next_checkpoint.last_id,
                )
                write_with_retry(
                    get_batch,
                    commit_staged and partial(commit_staged, next_checkpoint.batch_no),
                )
                next_checkpoint.record(spark, progress_dir, replacing=last_saved)
                checkpoint = last_saved = next_checkpoint
        return checkpoint

    def write_with_retry(
        get_batch: Callable[[], DataFrame], commit_staged: Callable[[], None] | None
    ) -> None:
        """Write one batch. A failed write may be partial, so retries write only the missing rows."""
        for attempt in range(1, WRITE_ATTEMPTS + 1):
            missing_df = (
                materialize(filter_new_events(raw, get_batch()))
                if attempt > 1
                else None
            )
            try:
                if commit_staged and missing_df is None:
                    commit_staged()
                else:
                    (append or raw.append)(
                        _with_ingested_at(
                            get_batch() if missing_df is None else missing_df
                        )
                    )
                confirm()
                return
            except Exception as error:
                if attempt == WRITE_ATTEMPTS:
                    raise
                logger.warning("Retrying a write that failed: %s", error)

    return start(
        for_each_batch(messages, process_micro_batch), f"{progress_dir}/topic", interval
    )


def _filter_id_range(rows: DataFrame, after_id: int, last_id: int) -> DataFrame:
    return rows.where(col("id").between(after_id + 1, last_id))


def _with_ingested_at(rows: DataFrame) -> DataFrame:
    return (
        rows
        if "ingested_at" in rows.columns
        else rows.withColumn("ingested_at", timestamp_literal(now()))
    )
