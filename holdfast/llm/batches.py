"""Utilities for applying vectorized functions to a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from holdfast.session import broadcast_with_package

_SLICE_BYTES = 256 * 1024
_ROW_BYTES = 128


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str = "text") -> Column:
    """Return a string column with nulls replaced by "" and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices whose working arrays fit in the CPU cache."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, _ROW_BYTES)
        for values in batch.columns:
            if values.type in (pa.string(), pa.large_string()):
                row_sizes += pc.binary_length(values).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_rows(
    df: DataFrame,
    kernel: Callable[..., Sequence[pa.Array | np.ndarray]],
    inputs: Sequence[Column],
    output_ddl: str,
    keep: Sequence[str],
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to `inputs` and return the `keep` columns followed by those in `output_ddl`.

    An output column replaces a `keep` column of the same name. The kernel is broadcast, so its size
    must be bounded, and anything it caches persists across tasks on a worker. No shuffle is needed.
    """
    output_schema = StructType.fromDDL(output_ddl)
    kept_cols = [
        name for name in keep if name.lower() not in map(str.lower, output_schema.names)
    ]
    # Alias columns by position to avoid name collisions.
    selected_cols = [*map(column, kept_cols), *inputs]
    num_kept = len(kept_cols)
    input_df = df.select(
        [col.alias(f"_{index}") for index, col in enumerate(selected_cols)]
    )
    schema = StructType(input_df.schema.fields[:num_kept] + output_schema.fields)
    broadcast_kernel = broadcast_with_package(df.sparkSession, kernel)
    names = schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            outputs = broadcast_kernel.value(*batch.columns[num_kept:])
            yield pa.record_batch([*batch.columns[:num_kept], *outputs], names=names)

    return input_df.mapInArrow(map_partition, schema).toDF(
        *kept_cols, *output_schema.names
    )


def sum_over_partitions(
    df: DataFrame, accumulate: Callable[..., None], shape: tuple[int, ...]
) -> np.ndarray:
    """Aggregate all rows into a fixed-shape array of sums.

    Each partition starts from zeros and calls `accumulate(total, *columns)` per slice. Spark then
    sums the partial results element-wise, so the driver collects only one array regardless of the
    number of partitions.
    """
    broadcast_accumulate = broadcast_with_package(df.sparkSession, accumulate)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_batches(batches):
            broadcast_accumulate.value(total, *batch.columns)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix, one row per list."""
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
