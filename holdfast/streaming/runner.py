"""Helpers to start, replay and shut down streaming jobs.

Every job takes a `progress_dir` (its checkpoint location) and a trigger `interval`. Without an
interval, the job processes all available data and then terminates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from threading import Event

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdfast.sources.scratch import new_scratch_path, scratch_scope

_POLL_SECONDS = 1

# A running job: a single query, or one query per sink.
StreamingJob = StreamingQuery | list[StreamingQuery]


def start(
    writer: DataStreamWriter, progress_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", progress_dir).trigger(**trigger).start()


def make_parquet_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends to a Parquet directory with exactly-once semantics."""
    return stream_df.writeStream.format("parquet").option("path", path)


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls `handler` on each micro-batch of new or updated rows.

    A batch is committed only after `handler` returns, so it may be processed more than once.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def await_termination(job: StreamingJob) -> None:
    """Wait for a job to terminate. If a query fails, stop the others and raise its exception."""
    try:
        for query in _as_query_list(job):
            query.awaitTermination()
    finally:
        for query in _as_query_list(job):
            query.stop()


def run_until(
    shutdown: Event, start_job: Callable[[str | None], StreamingJob], interval: str
) -> None:
    """Run a job until `shutdown` is set, then drain any pending data."""
    queries = _as_query_list(start_job(interval))
    while all(query.isActive for query in queries) and not shutdown.wait(_POLL_SECONDS):
        pass
    failures = [query.exception() for query in queries if not query.isActive]
    for query in queries:
        query.stop()
    for failure in filter(None, failures):
        raise failure
    await_termination(start_job(None))


def _as_query_list(job: StreamingJob) -> list[StreamingQuery]:
    return job if isinstance(job, list) else [job]


def in_parts(df: DataFrame, sort_key: Column, parts: int = 2) -> list[DataFrame]:
    """Split a DataFrame into similarly sized, consecutive ranges of a non-null numeric sort key."""
    probabilities = [i / parts for i in range(1, parts)]
    quantiles = df.select(sort_key.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    bounds = [-math.inf, *(quantiles or [0.0] * len(probabilities)), math.inf]
    return [
        df.where((sort_key > low) & (sort_key <= high))
        for low, high in pairwise(bounds)
    ]


def replay_as_stream(parts: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Replay static DataFrames as a file stream, yielding the stream after appending each part."""
    spark = parts[0].sparkSession
    source_dir = new_scratch_path(spark, "inbox")
    for part in parts:
        part.write.mode("append").parquet(source_dir)
        yield spark.readStream.schema(part.schema).parquet(source_dir)
