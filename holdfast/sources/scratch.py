"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

They outlive any executor, so a lost machine never costs more than the tasks it was running. Each
process works in a new folder of its own, which is removed when the process ends.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import resolve_hadoop_path

_lock = threading.Lock()
_process_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="holdfast-"))
    return configured_dir or sc.getCheckpointDir()


def get_process_folder(spark: SparkSession) -> str:
    """Return this process's scratch directory, creating it on first use."""
    checkpoint_dir = get_checkpoint_folder(spark)
    with _lock:
        if checkpoint_dir not in _process_folders:
            process_dir = f"{checkpoint_dir.rstrip('/')}/holdfast-{uuid4().hex}"
            fs, hadoop_path = resolve_hadoop_path(spark, process_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _process_folders[checkpoint_dir] = process_dir
        return _process_folders[checkpoint_dir]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{_scope.get() or get_process_folder(spark)}/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit, so long-running streams do not accumulate them."""
    scope_dir = new_scratch_path(spark, "scope")
    fs, hadoop_path = resolve_hadoop_path(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, truncating lineage and allowing column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    # Vector values rarely repeat, so skip building a dictionary that Parquet would only discard.
    vector_cols = [name for name, dtype in df.dtypes if dtype == "array<double>"]
    write_options = {
        f"parquet.enable.dictionary#{name}.list.element": False for name in vector_cols
    }
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
