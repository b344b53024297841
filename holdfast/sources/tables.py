"""Single-writer Parquet tables that support append, replace and upsert.

Committed files are never deleted or overwritten, so writes do not affect concurrent readers.
"""

from __future__ import annotations

import json
import secrets
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import islice
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import DataType, StructType

from holdfast.functions.times import timestamp_literal, utc_date, utc_month
from holdfast.operators.frames import from_records, last_per_key, union_all
from holdfast.schema import DATE, INT, LONG, record
from holdfast.sources import files

_COMMITTED = "_COMMITTED"
_METADATA_FILE = "_notes.json"
_MAX_CHANGE_SETS = 16
# Compact changes into a new full version once they exceed both this fraction of it and this size.
_MAX_CHANGED_FRACTION = 0.25
_MIN_FOLDED_BYTES = 64 * 1024 * 1024


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer to append with a random application attempt ID.

    Writes with the same attempt ID share a staging directory, so reusing one would also commit
    files left behind by a crashed write.
    """
    staging_options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    return writer.options(**staging_options).mode("append")


@dataclass(frozen=True)
class _BaseTable:
    spark: SparkSession
    path: str
    schema: StructType
    time_column: str | None = None

    def _scan(self, paths: Sequence[str], **extra: DataType) -> DataFrame:
        schema = StructType([*self.schema, *record(**extra)])
        if not paths:
            return from_records(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _from_time(self, rows: DataFrame, since: datetime | None) -> DataFrame:
        if since:
            rows = rows.where(col(self.time_column) >= timestamp_literal(since))
        return rows.select(self.schema.names)


@dataclass(frozen=True)
class AppendTable(_BaseTable):
    """An append-only Parquet table. It reads as empty until the first append.

    If `time_column` is set, the table is partitioned by that column's UTC month.
    """

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self, since: datetime | None = None) -> DataFrame:
        df = self._scan([self.path] if self.exists() else [], month=INT)
        if since:
            df = df.where(
                isnull("month") | (col("month") >= utc_month(timestamp_literal(since)))
            )
        return self._from_time(df, since)

    def append(self, rows: DataFrame) -> None:
        """Append rows. An unpartitioned table stays unpartitioned, or Spark would skip its files."""
        partition_cols = self._folders()
        rows = rows.select(self.schema.names).withColumns(partition_cols)
        configure_append(rows.write.partitionBy(*partition_cols)).parquet(self.path)

    @contextmanager
    def staged(self, rows: DataFrame, part: str) -> Iterator[Callable[[int], None]]:
        """Stage rows in a hidden directory in one Spark job, so many small appends need no jobs.

        Yields a function that appends the rows for a given `part` value by moving their files.
        """
        staging_dir = f"{self.path}/_staged-{uuid4().hex}"
        partition_cols = self._folders()
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, staging_dir)
        fs.mkdirs(hadoop_path)
        try:
            rows = rows.select(self.schema.names).withColumns(
                {"part": col(part), **partition_cols}
            )
            rows.write.partitionBy("part", *partition_cols).parquet(
                f"{staging_dir}/rows"
            )
            moves_by_part = defaultdict(dict)
            depth = 1 + len(partition_cols)
            for source in files.glob_paths(
                self.spark, f"{staging_dir}/rows/{'*/' * depth}*.parquet"
            ):
                part_dir, *partition_dirs, filename = source.split("/")[-1 - depth :]
                part_id = int(part_dir.removeprefix("part="))
                moves_by_part[part_id][source] = "/".join(
                    [self.path, *partition_dirs, f"{part_id}-{filename}"]
                )
            targets = (
                target for moves in moves_by_part.values() for target in moves.values()
            )
            for target_dir in {target.rpartition("/")[0] for target in targets}:
                files.make_folder(self.spark, target_dir)

            def commit_part(part_id: int) -> None:
                for source, target in moves_by_part.pop(part_id).items():
                    files.rename(self.spark, source, target)

            yield commit_part
        finally:
            fs.delete(hadoop_path, True)

    def _folders(self) -> dict[str, Column]:
        if self.time_column and not any(
            files.glob_paths(self.spark, f"{self.path}/*.parquet")
        ):
            return {"month": utc_month(self.time_column)}
        return {}


class _TableVersion(NamedTuple):
    number: int
    kind: str
    folder: str


@dataclass(frozen=True)
class VersionedTable(_BaseTable):
    """A table stored as numbered Parquet directories, each visible once it has a commit marker.

    A "full" version is a snapshot of the table, a "changes" version holds the rows of one upsert,
    and a "merged" version holds all rows upserted since the last snapshot. Cleanup of superseded
    directories is left to the storage's retention policy.

    If `time_column` is set, snapshot files are sorted by its UTC day, so reads with `since` skip
    earlier Parquet pages. Partitioning by day would scatter each task's few late-arriving rows
    across hundreds of small files.
    """

    key: Sequence[str] = ()

    def version(self) -> int:
        """Return the number of committed writes."""
        return next((version.number for version in self._newest_first()), 0)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        change_sets = self._change_sets()
        snapshot_dirs = self._last_full()
        # A snapshot committed between the two listings supersedes the change sets.
        change_sets = [
            folder for folder in change_sets if folder > max(snapshot_dirs, default="")
        ]
        df = self._scan(snapshot_dirs, day=DATE)
        if since:
            df = df.where(
                isnull("day") | (col("day") >= utc_date(timestamp_literal(since)))
            )
        if change_sets:
            changes_df = self._scan(change_sets, _version=LONG)
            unchanged_df = df.join(
                changes_df.select(*self.key), list(self.key), "left_anti"
            )
            df = union_all(
                [
                    self._latest(changes_df) if change_sets[1:] else changes_df,
                    unchanged_df,
                ]
            )
        return self._from_time(df, since)

    def replace(
        self, rows: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        rows = rows.select(self.schema.names)
        if self.time_column:
            rows = rows.withColumn(
                "day", utc_date(self.time_column)
            ).sortWithinPartitions("day")
        self._commit(rows.write, self.version() + 1, "full", metadata)

    def upsert(
        self, rows: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Insert or replace rows by `key`. The input must have one row per key.

        The snapshot is rewritten only once the accumulated changes are large, so the amortized
        cost of compaction is proportional to the size of the upserts.
        """
        next_version, kind = self.version() + 1, "changes"
        version_col = lit(next_version).cast("long")
        changes_df = rows.select(self.schema.names).withColumn("_version", version_col)
        change_sets = self._change_sets()
        compaction_threshold = max(
            _MIN_FOLDED_BYTES, _MAX_CHANGED_FRACTION * self._bytes_in(self._last_full())
        )
        if self._bytes_in(change_sets) > compaction_threshold:
            unchanged_df = self.read().join(
                changes_df.select(*self.key), list(self.key), "left_anti"
            )
            self.replace(union_all([changes_df, unchanged_df]), metadata)
            return
        if len(change_sets) >= _MAX_CHANGE_SETS:
            merged_df = self._latest(
                self._scan(change_sets, _version=LONG).unionByName(changes_df)
            )
            changes_df = merged_df.withColumn("_version", version_col)
            kind = "merged"
        self._commit(changes_df.write, next_version, kind, metadata)

    def notes(self) -> dict[str, Any]:
        """Return the most recently committed metadata."""
        for version in self._newest_first():
            if files.exists(self.spark, f"{version.folder}/{_METADATA_FILE}"):
                return json.loads(
                    files.read_text(self.spark, f"{version.folder}/{_METADATA_FILE}")
                )
        return {}

    def missing_columns(self) -> list[str]:
        """Return the schema columns missing from the latest write, which read as null."""
        latest = next(self._newest_first(), None)
        written_cols = (
            latest
            and files.read_text(self.spark, f"{latest.folder}/{_COMMITTED}").split()
        )
        return [
            name
            for name in self.schema.names
            if written_cols and name not in written_cols
        ]

    def _commit(
        self, writer: DataFrameWriter, version_no: int, kind: str, metadata
    ) -> None:
        version_dir = f"{self.path}/{version_no:010d}-{kind}-{uuid4().hex[:8]}"
        writer.parquet(version_dir)
        if metadata is not None:
            files.write_text(
                self.spark, f"{version_dir}/{_METADATA_FILE}", json.dumps(metadata)
            )
        files.write_text(
            self.spark, f"{version_dir}/{_COMMITTED}", " ".join(self.schema.names)
        )

    def _newest_first(self, kind_pattern: str = "*") -> Iterator[_TableVersion]:
        for folder in files.glob_paths(
            self.spark, f"{self.path}/[0-9]*-{kind_pattern}-*"
        ):
            if files.exists(self.spark, f"{folder}/{_COMMITTED}"):
                version_no, kind, _ = folder.rpartition("/")[2].split("-")
                yield _TableVersion(int(version_no), kind, folder)

    def _last_full(self) -> list[str]:
        return [version.folder for version in islice(self._newest_first("full"), 1)]

    def _bytes_in(self, folders: Sequence[str]) -> int:
        return sum(files.get_folder_size(self.spark, folder) for folder in folders)

    def _change_sets(self) -> list[str]:
        """Return the directories that hold all rows upserted since the last snapshot."""
        folders = []
        for _, kind, folder in self._newest_first():
            if kind != "full":
                folders.append(folder)
            if kind != "changes":
                break
        return folders

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return last_per_key(changes_df, self.key, ["_version"]).drop("_version")
