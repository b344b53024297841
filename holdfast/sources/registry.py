"""Model registry backed by append-only run and stage logs, plus the saved models."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from holdfast.functions.times import now
from holdfast.operators.frames import collect_bounded, from_records
from holdfast.operators.scoring import MAX_MODEL_NODES, Scorer
from holdfast.operators.versions import (
    FALLBACK_VERSION,
    MODEL_NAME,
    PRODUCTION,
    UNSTAGED,
    get_current_versions,
    get_logged_aucs,
    resolve_serving_models,
)
from holdfast.schema import FEATURES, MODEL_NODES_SCHEMA, TABLE_SCHEMAS
from holdfast.sources.files import write_text
from holdfast.sources.folder import get_table_path
from holdfast.sources.tables import AppendTable, VersionedTable

logger = logging.getLogger(__name__)

NUM_EXAMPLE_INPUTS = 5
# The logs grow with training runs, not data volume, so they stay far below this limit.
MAX_LOG_ROWS = 1_000_000
MAX_LOADED_NODES = 5 * MAX_MODEL_NODES


def new_run_id() -> str:
    return uuid4().hex


class MissingModelError(LookupError):
    """Raised when neither the requested model nor the fallback can be loaded."""


class ModelVersion(NamedTuple):
    version_no: int
    run_id: str
    stage: str
    model_path: str


class ServingModel(NamedTuple):
    """A loaded model. `version` is the stage or fallback name reported in scoring responses."""

    scorer: Scorer
    path: str
    version: str

    @property
    def fingerprint(self) -> str:
        """Hash of the path and the trees. The path alone is not unique, as fallbacks reuse it."""
        trees = self.scorer.model
        digest = hashlib.sha256(self.path.encode())
        for values in (
            trees.feature,
            trees.threshold,
            trees.left,
            trees.right,
            trees.leaf_value,
        ):
            digest.update(values.tobytes())
        return digest.hexdigest()[:32]


class Registry:
    """A registry scoped to one model name. Its root has the same layout as a data directory."""

    def __init__(self, spark: SparkSession, root: str, model_name: str = MODEL_NAME):
        self.spark = spark
        self.root = root
        self.model_name = model_name
        self.stage_log = self._table("stage_log")
        self.run_entries = self._table("run_entries")
        self._saved = self._table("model_nodes")
        self._fallback = VersionedTable(
            spark, f"{root}/fallback_model", MODEL_NODES_SCHEMA
        )

    def _table(self, name: str) -> AppendTable:
        return AppendTable(
            self.spark, get_table_path(self.root, name), TABLE_SCHEMAS[name]
        )

    def copy_to(self, root: str, *table_names: str) -> Registry:
        """Copy the named tables to a new registry at `root` and return it."""
        target = Registry(self.spark, root, self.model_name)
        for name in table_names:
            target._table(name).append(self._table(name).read())
        return target

    def newest_version(self) -> ModelVersion | None:
        return self._highest_version(lit(True))

    def version_in(
        self, stage: str, before_seq: int | None = None
    ) -> ModelVersion | None:
        """Return the highest version in a stage, not necessarily the last one moved there."""
        return self._highest_version(col("stage") == stage, before_seq)

    def version_of(self, run_id: str) -> ModelVersion | None:
        return self._highest_version(col("run_id") == run_id)

    def first_promotion(self, version: ModelVersion) -> int | None:
        """Return the `seq` of a version's first promotion to production, or None."""
        is_promotion = (col("version_no") == version.version_no) & (
            col("stage") == PRODUCTION
        )
        return self.history().where(is_promotion).agg(F.min("seq")).first()[0]

    def _highest_version(
        self, condition: Column, before_seq: int | None = None
    ) -> ModelVersion | None:
        history_df = self.history()
        if before_seq is not None:
            history_df = history_df.where(col("seq") < before_seq)
        versions_df = get_current_versions(history_df).where(condition)
        row = (
            versions_df.select(*ModelVersion._fields)
            .orderBy(desc("version_no"))
            .first()
        )
        return row and ModelVersion(*row)

    def history(self) -> DataFrame:
        """Return the stage log filtered to this model name."""
        return self.stage_log.read().where(col("model_name") == self.model_name)

    def logged_auc(self, version: ModelVersion | None) -> float:
        """Return the test AUC of a version's run, or 0 if the version or log entry is missing."""
        if version is None:
            return 0.0
        run = get_logged_aucs(
            self.run_entries.read().where(col("run_id") == version.run_id)
        ).first()
        return run.auc if run else 0.0

    def log_entries(self, entries_df: DataFrame) -> None:
        """Append `run_id`, `kind`, `entry_name` and `entry_value` rows to the end of the run log."""
        sort_keys = [(name, "ascending") for name in ("run_id", "kind", "entry_name")]
        entries = collect_bounded(
            entries_df, MAX_LOG_ROWS, "the new run entries"
        ).sort_by(sort_keys)
        self._append(self.run_entries, entries.to_pylist(), "entry_id", "logged_at")

    def register(self, run_id: str, model_path: str) -> ModelVersion:
        """Register a run's model as the next version, or return the run's existing version."""
        if existing := self.version_of(run_id):
            return existing
        latest = self.newest_version()
        version = ModelVersion(
            latest.version_no + 1 if latest else 1, run_id, UNSTAGED, model_path
        )
        self.move([(version, UNSTAGED)])
        return version

    def move(self, transitions: Sequence[tuple[ModelVersion, str]]) -> None:
        """Record stage transitions atomically, in the given order."""
        rows = [
            {**version._asdict(), "model_name": self.model_name, "stage": stage}
            for version, stage in transitions
        ]
        self._append(self.stage_log, rows, "seq", "changed_at")

    def _append(
        self, table: AppendTable, rows: list[dict], seq_col: str, time_col: str
    ) -> None:
        """Add sequence numbers and a timestamp, then append the rows atomically as one file."""
        last_seq = table.read().agg(F.max(seq_col)).first()[0] or 0
        timestamp = now()
        records = [
            row | {seq_col: last_seq + n, time_col: timestamp}
            for n, row in enumerate(rows, 1)
        ]
        table.append(from_records(self.spark, records, table.schema).coalesce(1))

    def save_model(self, run_id: str, nodes_df: DataFrame, inputs_df: DataFrame) -> str:
        """Save the trees, feature order and a few example inputs, and return the model path."""
        model_path = f"runs/{run_id}/model-{uuid4().hex[:8]}"
        model_dir = self.folder_of(model_path)
        write_text(self.spark, f"{model_dir}/features.json", json.dumps(FEATURES))
        feature_exprs = [
            f"features[{index}] AS {name}" for index, name in enumerate(FEATURES)
        ]
        examples = (
            inputs_df.selectExpr(*feature_exprs)
            .limit(NUM_EXAMPLE_INPUTS)
            .toArrow()
            .to_pylist()
        )
        write_text(self.spark, f"{model_dir}/example_inputs.json", json.dumps(examples))
        self._saved.append(
            nodes_df.withColumn("model_path", lit(model_path)).coalesce(1)
        )
        return model_path

    def save_fallback(self, nodes_df: DataFrame) -> None:
        self._fallback.replace(nodes_df.withColumn("model_path", lit(FALLBACK_VERSION)))

    def folder_of(self, model_path: str) -> str:
        """Return the artifact directory of a saved model."""
        return f"{self.root}/{model_path}"

    def nodes(self) -> DataFrame:
        """Return the tree nodes of all saved models, including the latest fallback."""
        if not self._fallback.version():
            return self._saved.read()
        non_fallback_df = self._saved.read().where(
            col("model_path") != FALLBACK_VERSION
        )
        return non_fallback_df.unionByName(self._fallback.read())

    def kept_paths(self) -> list[str]:
        paths_df = self.nodes().select("model_path").distinct()
        return sorted(
            collect_bounded(paths_df, MAX_LOG_ROWS, "the model paths")[0].to_pylist()
        )

    def load_path(self, model_path: str) -> Scorer:
        try:
            return Scorer.from_nodes(
                self.nodes().where(col("model_path") == model_path)
            )
        except ValueError as error:
            raise MissingModelError(
                f"No usable model at {model_path!r}: {error}"
            ) from error

    def load_paths(self, model_paths: Collection[str]) -> dict[str, Scorer]:
        """Load several models, raising if their combined size is too large to broadcast."""
        node_count = self.nodes().where(col("model_path").isin(*model_paths)).count()
        if node_count > MAX_LOADED_NODES:
            raise ValueError(
                f"Cannot load {len(model_paths)} models of {node_count:,} nodes at once"
            )
        return {path: self.load_path(path) for path in model_paths}

    def load(self, stage: str = PRODUCTION) -> ServingModel:
        """Load the highest version in a stage, or else the fallback. Never tries a lower version."""
        if version := self.version_in(stage):
            try:
                return ServingModel(
                    self.load_path(version.model_path), version.model_path, stage
                )
            except MissingModelError as error:
                logger.warning("%s", error)
        logger.warning(
            "Serving the fallback in place of %s at %s", self.model_name, stage
        )
        return ServingModel(
            self.load_path(FALLBACK_VERSION), FALLBACK_VERSION, FALLBACK_VERSION
        )

    def serving_table(self) -> DataFrame:
        """Resolve serving models for all model names, raising if a required fallback is missing."""
        serving_df = resolve_serving_models(self.stage_log.read(), self.nodes())
        if (
            FALLBACK_VERSION not in self.kept_paths()
            and not serving_df.where("node_count IS NULL").isEmpty()
        ):
            raise MissingModelError(
                f"The fallback model {FALLBACK_VERSION!r} is needed but missing"
            )
        return serving_df
