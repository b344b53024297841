"""Readers for a corpus directory of Parquet tables: documents, labels, pages and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from holdfast.sources.folder import repartition_if_few_files, get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(read_corpus(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Flag the 20% holdout split that is excluded from training. Null if `doc_id` is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
