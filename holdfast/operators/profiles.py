"""Summary statistics for the feature table: overall, per customer segment and per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    percentile_approx,
)

from holdfast.functions.risk import margin_to_probability
from holdfast.operators.evaluation import churn_class_metrics, roc_auc
from holdfast.operators.features import is_labelled
from holdfast.operators.frames import from_names, union_all
from holdfast.schema import ATTRIBUTES, FEATURES, LABEL

SEGMENT_DIMENSIONS = (*ATTRIBUTES, "nps_group", "tenure_bucket")

_SEGMENT = ["dimension", "segment"]
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
_QUANTILE_ACCURACY = 4000


def explode_segments(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `dimension` with its `segment`, plus an "all" rollup row."""
    map_entries = ", ".join(
        f"'{name}', coalesce({name}, 'unknown')" for name in SEGMENT_DIMENSIONS
    )
    segment_pairs = explode(expr(f"map('all', 'all', {map_entries})")).alias(*_SEGMENT)
    return df.select(segment_pairs, *df.drop(*SEGMENT_DIMENSIONS).columns)


def compute_segment_churn(features: DataFrame) -> DataFrame:
    """Compute row and customer counts, churn rate and mean charge of labelled rows per segment."""
    labelled_df = features.where(is_labelled()).select(
        "customer_id", LABEL, "monthly_charges", *SEGMENT_DIMENSIONS
    )
    return (
        explode_segments(labelled_df)
        .groupBy(*_SEGMENT)
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum(LABEL).alias("churned_rows"),
            avg(LABEL).alias("churn_rate"),
            avg("monthly_charges").alias("mean_monthly_charges"),
        )
    )


def compute_segment_performance(scored_df: DataFrame) -> DataFrame:
    """Compute AUC, precision, recall and churn rate per segment from labelled rows with a `margin`."""
    segmented_df = explode_segments(scored_df)
    margin_df = segmented_df.withColumnRenamed("margin", "score")
    probability_df = segmented_df.withColumn(
        "score", margin_to_probability(col("margin"))
    )
    rates_df = probability_df.groupBy(*_SEGMENT).agg(
        count("*").alias("row_count"),
        avg(LABEL).alias("churn_rate"),
        avg("score").alias("mean_probability"),
    )
    return (
        rates_df.join(roc_auc(margin_df, _SEGMENT), _SEGMENT)
        .join(churn_class_metrics(probability_df, _SEGMENT), _SEGMENT)
        .select(*rates_df.columns, "auc", "churn_precision", "churn_recall")
    )


def compute_feature_quantiles(features: DataFrame) -> DataFrame:
    """Compute count, min, max, p01, p50 and p99 per feature, with a rank error of at most 0.025%."""
    unpivoted_df = features.unpivot([], list(FEATURES), "feature", "value")
    feature_names_df = from_names(features.sparkSession, "feature", FEATURES)
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        union_all([unpivoted_df, feature_names_df])
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            *[
                quantiles[position].alias(name)
                for position, name in enumerate(_QUANTILES)
            ],
            F.max("value").alias("max_value"),
        )
    )
