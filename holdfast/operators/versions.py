"""The current state of the run log and the stage log, and the promotion gate based on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from holdfast.operators.frames import last_per_key

MODEL_NAME = "retention_model"
UNSTAGED, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)
# The path and reported version of the fallback model, served when no other model is available.
FALLBACK_VERSION = "local"

GATE_METRIC = "test_auc_roc"
PROMOTION_MARGIN = 0.005
PROMOTE, SKIP = "promote_model", "skip_promotion"


def get_current_versions(stage_log_df: DataFrame) -> DataFrame:
    """Return the latest stage log row for each model version."""
    return last_per_key(stage_log_df, ["model_name", "version_no"], ["seq"])


def get_latest_run_entries(run_entries_df: DataFrame) -> DataFrame:
    """Return the latest logged value of each run's parameters and metrics."""
    key_cols = ["run_id", "kind", "entry_name"]
    return run_entries_df.groupBy(key_cols).agg(
        max_by("entry_value", "entry_id").alias("entry_value")
    )


def get_logged_aucs(run_entries_df: DataFrame) -> DataFrame:
    """Return each run's latest logged test `auc`, or 0 if it has none."""
    is_auc = (col("kind") == "metric") & (col("entry_name") == GATE_METRIC)
    latest_auc = max_by("entry_value", when(is_auc, col("entry_id")))
    return run_entries_df.groupBy("run_id").agg(
        coalesce(latest_auc, lit(0.0)).alias("auc")
    )


def exceeds_promotion_margin(new_auc, prod_auc):
    """Check whether `new_auc` beats `prod_auc` by at least the margin. Takes numbers or columns."""
    return new_auc >= prod_auc + PROMOTION_MARGIN


def decision(new_auc: Column, prod_auc: Column) -> Column:
    return when(exceeds_promotion_margin(new_auc, prod_auc), PROMOTE).otherwise(SKIP)


def resolve_serving_models(stage_log_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return the serving model and its size for each model name and stage.

    This is the highest version currently in the stage if its model is still stored, and the
    fallback model otherwise.
    """
    version_in_stage = when(
        col("stage") == col("asked"), struct("version_no", "model_path")
    )
    highest_versions_df = (
        get_current_versions(stage_log_df)
        .withColumn("asked", explode(lit(list(STAGES))))
        .groupBy("model_name", "asked")
        .agg(F.max(version_in_stage).alias("highest"))
        .select("model_name", col("asked").alias("stage"), "highest.*")
    )
    model_sizes_df = nodes_df.groupBy("model_path").agg(
        count_distinct("tree_no").alias("tree_count"), count("*").alias("node_count")
    )
    is_stored = isnotnull("node_count")
    resolved_df = highest_versions_df.join(model_sizes_df, "model_path", "left").select(
        "model_name",
        "stage",
        "version_no",
        when(is_stored, col("model_path"))
        .otherwise(FALLBACK_VERSION)
        .alias("model_path"),
        when(is_stored, col("stage"))
        .otherwise(FALLBACK_VERSION)
        .alias("model_version"),
    )
    return resolved_df.join(model_sizes_df, "model_path", "left").select(
        *resolved_df.columns, "tree_count", "node_count"
    )
