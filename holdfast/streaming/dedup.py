"""Streaming deduplication of events by ID within a bounded time window.

A watermark would also drop every message later than the window, whether or not it is a duplicate.
Instead, the output table serves as the state: each batch is anti-joined to its recent partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.frames import from_names
from holdfast.operators.messages import (
    EVENT_COLUMNS,
    accepted_events,
    decode_messages,
    deduplicate_events,
)
from holdfast.operators.skew import anti_join_stored
from holdfast.sources import files
from holdfast.sources.scratch import materialize, scratch_scope
from holdfast.sources.tables import configure_append
from holdfast.streaming.runner import start

DEDUP_WINDOW = timedelta(hours=1)


@dataclass(frozen=True)
class DeduplicatedEventSink:
    """A deduplicating sink. Its clock is the high-water mark of `msg_time`, in microseconds.

    Each event stores the clock value after its batch and is partitioned into clock periods of
    length `memory`. Replays are idempotent: a rerun batch appends only its missing events.
    """

    spark: SparkSession
    path: str
    clock_dir: str
    memory: timedelta = DEDUP_WINDOW

    def pass_on(self, messages: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            accepted_df = materialize(
                accepted_events(decode_messages(messages), "msg_time")
            )
            prev_clock = self.clock_after(batch_id - 1)
            new_clock = max(
                prev_clock,
                accepted_df.agg(F.max(unix_micros("msg_time"))).first()[0] or 0,
            )
            deduplicated_df = deduplicate_events(accepted_df).select(*EVENT_COLUMNS)
            new_df = anti_join_stored(
                deduplicated_df, self.remembered_at(prev_clock, new_clock), ["event_id"]
            )
            clock_cols = {
                "clock": lit(new_clock).cast("long"),
                "period": lit(new_clock // self._span),
            }
            configure_append(
                new_df.withColumns(clock_cols).write.partitionBy("period")
            ).parquet(self.path)
        # Store the clock value in the file name, so a partial write is never visible.
        if not files.exists(
            self.spark, marker_path := f"{self.clock_dir}/{batch_id}/{new_clock}"
        ):
            files.write_text(self.spark, marker_path, "")

    def clock_after(self, batch_id: int) -> int:
        marker_paths = files.glob_paths(self.spark, f"{self.clock_dir}/{batch_id}/*")
        return max((int(path.rpartition("/")[2]) for path in marker_paths), default=0)

    def remembered_at(self, *clocks: int) -> DataFrame:
        """Return the event IDs written within the `memory` window before the given clock values."""
        periods = {
            clock // self._span - lookback for clock in clocks for lookback in (0, 1)
        }
        partition_dirs = [f"{self.path}/period={period}" for period in periods]
        partition_dirs = [
            path for path in partition_dirs if files.exists(self.spark, path)
        ]
        if not partition_dirs:
            return from_names(self.spark, "event_id", [])
        seen_df = self.spark.read.schema("event_id string, clock long").parquet(
            *partition_dirs
        )
        return seen_df.where(col("clock") >= min(clocks) - self._span).select(
            "event_id"
        )

    @property
    def _span(self) -> int:
        return self.memory // timedelta(microseconds=1)


def start_bounded_dedup(
    messages: DataFrame,
    destination: str,
    progress_dir: str,
    interval: str | None = None,
    memory: timedelta = DEDUP_WINDOW,
) -> StreamingQuery:
    """Write accepted events, dropping duplicates sent within `memory` of the first occurrence.

    The window uses the message timestamp, not event time. An ID that has not been seen within the
    window is always written, however late its message is.
    """
    sink = DeduplicatedEventSink(
        messages.sparkSession, destination, f"{progress_dir}/clock", memory
    )
    return start(
        messages.writeStream.foreachBatch(sink.pass_on), progress_dir, interval
    )
