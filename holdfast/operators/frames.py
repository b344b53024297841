"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode_outer, max_by, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schema import STRING, record


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, via Arrow so no Python worker is needed."""
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def from_names(spark: SparkSession, column: str, names: Iterable[str]) -> DataFrame:
    """Create one row per name. Union it with data before grouping to preserve empty groups."""
    return from_records(
        spark, [{column: name} for name in names], record(**{column: STRING})
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect to an Arrow table, raising rather than truncating if `max_rows` is exceeded."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Cannot load {description}: more than {max_rows:,} rows")
    return table


def materialize_in_memory(
    rows: DataFrame, max_rows: int, description: str
) -> DataFrame:
    """Materialize a small DataFrame on the driver so repeated broadcasts do not recompute it."""
    return rows.sparkSession.createDataFrame(
        collect_bounded(rows, max_rows, description), rows.schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing the optimizer from inlining it into every filter on it."""
    return rows.withColumn(name, explode_outer(array(value)))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_key(rows, keys, min_by, order_cols)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key (nulls sort first), plus any per-key `aggregates`."""
    return _one_per_key(rows, keys, max_by, order_cols, **aggregates)


def _one_per_key(rows, keys, agg_func, order_cols, **aggregates) -> DataFrame:
    non_key_struct = struct(*[name for name in rows.columns if name not in keys])
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order_cols)).alias("picked"),
        *[value.alias(name) for name, value in aggregates.items()],
    )
    return deduplicated.select(*keys, "picked.*", *aggregates).select(
        *rows.columns, *aggregates
    )
