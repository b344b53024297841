"""Readers for a data directory that stores each `TABLE_SCHEMAS` table as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.schema import TABLE_SCHEMAS
from holdfast.sources import files

_MIN_BYTES_PER_TASK = 100 * 1024
_SPLITTABLE_BYTES_PER_CORE = 64 * 1024 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table with few input files to parallelize expensive per-row parsing.

    Tables that already have enough parallelism, including all large tables, are not shuffled.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * len(paths) >= num_cores:
        return df
    total_bytes = sum(files.size(spark, path) for path in paths)
    num_partitions = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    if (
        num_partitions <= len(paths)
        or total_bytes > num_cores * _SPLITTABLE_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_partitions, *keys)


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(
        read_table(spark, data_dir, "raw_customer_events"), "id"
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(read_table(spark, data_dir, "topic_messages"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(
        read_table(spark, data_dir, "scoring_requests"), "request_id"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. The braces make the path a glob, so it can match a single file."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, f"{{{name}}}")
    )
