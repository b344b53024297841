"""SparkSession setup and helpers for shipping this package and small models to executors."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast, SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def start_session(job_name: str) -> SparkSession:
    """Get or create a SparkSession for the CLI. Cluster size and memory are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(f"holdfast {job_name}")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )


def broadcast_with_package(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size, and ship this package so executors need not install it."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _shipped_app_ids:
            sc.addPyFile(_zip_package(Path(SparkFiles.getRootDirectory(), "package")))
            _shipped_app_ids.add(sc.applicationId)
    return sc.broadcast(value)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int
) -> list[T]:
    """Run independent Spark jobs concurrently so executors stay busy while any one job is waiting."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def _zip_package(output_dir: Path) -> str:
    output_dir.mkdir(exist_ok=True)
    with zipfile.ZipFile(output_dir / f"{__package__}-code.zip", "w") as archive:
        for name, source in _iter_source_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    return archive.filename


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
