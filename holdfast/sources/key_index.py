"""A bucketed key index for finding new keys without shuffling the stored data."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.operators.skew import anti_join_stored, fits_broadcast
from holdfast.sources import files
from holdfast.sources.tables import AppendTable

# Session config key and default for a new index's bucket count. Existing indexes keep their count.
BUCKETS = ("spark.holdfast.keyBuckets", 64)

_MAX_UNINDEXED_ROWS = 20_000_000
_MAX_PUSHED_KEYS = 1_000


@dataclass(frozen=True)
class KeyIndex:
    """A bucketed, sorted Spark table of an `AppendTable`'s keys, stored in a hidden subdirectory.

    Manifests list the indexed data files, and keys in unindexed files are read directly. Lookups
    are therefore never stale, and a failed update does not affect correctness. The index is updated
    when many unindexed rows accumulate or a large batch arrives, so each key is shuffled only once.
    """

    table: AppendTable
    key: str

    def new_among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table. `df` must have one row per key."""
        keys_df = df.select(self.key)
        unindexed_files = self._uncovered_files()
        if unindexed_files:
            reader = self.table.spark.read.schema(keys_df.schema).option(
                "recursiveFileLookup", True
            )
            unindexed_df = reader.parquet(*map(unquote, unindexed_files))
            if unindexed_df.count() <= _MAX_UNINDEXED_ROWS and fits_broadcast(keys_df):
                df = anti_join_stored(df, unindexed_df, [self.key])
            else:
                self._add(unindexed_df, unindexed_files)
        if not self._lists():
            return df
        index_df = self.table.spark.table(self._catalogued())
        key_values = [value for (value,) in keys_df.take(_MAX_PUSHED_KEYS + 1)]
        if len(key_values) <= _MAX_PUSHED_KEYS:
            # Push the keys down as a filter to enable bucket pruning and Parquet page skipping.
            index_df = index_df.where(col(self.key).isin(key_values))
        existing_keys_df = index_df.join(
            keys_df.hint("shuffle_hash"), self.key, "left_semi"
        )
        return df.join(existing_keys_df, self.key, "left_anti").select(df.columns)

    def _add(self, keys_df: DataFrame, source_files: list[str]) -> None:
        keys_df.repartition(self._buckets(), self.key).write.insertInto(
            self._catalogued()
        )
        manifest = "\n".join(map(_get_relative_file_path, source_files))
        files.write_text(
            self.table.spark, f"{self._folder}/covers-{uuid4().hex}.txt", manifest
        )

    def _uncovered_files(self) -> list[str]:
        manifests = (files.read_text(self.table.spark, path) for path in self._lists())
        indexed_files = {
            name for manifest in manifests for name in manifest.splitlines()
        }
        return [
            uri
            for uri in self.table.read().inputFiles()
            if _get_relative_file_path(uri) not in indexed_files
        ]

    def _catalogued(self) -> str:
        """Register an external table and return its name. Bucketing requires a catalog table."""
        location = f"{self._folder}/buckets-{self._buckets()}"
        name = f"holdfast_keys_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        fs, path = files.resolve_hadoop_path(self.table.spark, location)
        escaped_location = (
            fs.makeQualified(path).toString().replace("\\", "\\\\").replace("'", "\\'")
        )
        self.table.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name}
                ({self.key} {self.table.schema[self.key].dataType.simpleString()}) USING parquet
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self._buckets()} BUCKETS
            LOCATION '{escaped_location}'""")
        self.table.spark.catalog.refreshTable(name)
        return name

    def _buckets(self) -> int:
        for folder in files.glob_paths(self.table.spark, f"{self._folder}/buckets-*"):
            return int(folder.rpartition("-")[2])
        config_key, default = BUCKETS
        return int(self.table.spark.conf.get(config_key, str(default)))

    def _lists(self) -> list[str]:
        return list(files.glob_paths(self.table.spark, f"{self._folder}/covers-*.txt"))

    @property
    def _folder(self) -> str:
        return f"{self.table.path}/_keys"


def _get_relative_file_path(uri: str) -> str:
    """Return the partition directory and file name, so the index stays valid if the table moves."""
    return "/".join(uri.split("/")[-2:])
