"""Per-group classification metrics for rows with a `score` and a binary label.

Groups may be heavily skewed. Counts are therefore pre-aggregated, and the exact ranking metrics
split each group's scores into range buckets (bands) that are aggregated separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    rint,
    row_number,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from holdfast.functions.risk import DECISION_THRESHOLD, share
from holdfast.operators.ordered import with_band
from holdfast.operators.skew import get_shuffle_parallelism
from holdfast.schema import LABEL

EVAL_SET_KEY = ("run_id", "eval_set")
FOLD_PREFIX = "fold_"

_BANDS_PER_TASK = 4
# Number of quantiles per class, and the accuracy of the sketch that computes them. Together they
# bound the AUC error at 2 * (1 / (2 * 1000) + 1 / 5000) = 0.0014.
_NUM_QUANTILES = 1000
_SKETCH_ACCURACY = 5000


def filter_valid_scores(df: DataFrame) -> DataFrame:
    return df.where(isnotnull("score") & col(LABEL).isin(0, 1))


def roc_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC: the fraction of concordant pairs, with ties counted as half."""
    band_totals = _count_concordant_pairs(
        _counts_per_score(scored, group_cols), [*group_cols, "band"], "score"
    )
    return _count_concordant_pairs(band_totals, group_cols, "band", col("won")).select(
        *group_cols, "positives", "negatives", _auc().alias("auc")
    )


def approximate_roc_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.002 in one pass, shuffling only a quantile sketch per class."""
    midpoints = ", ".join(
        f"{(i + 0.5) / _NUM_QUANTILES}D" for i in range(_NUM_QUANTILES)
    )
    sketches = scored.groupBy(*group_cols, LABEL).agg(
        count("*").alias("rows"),
        percentile_approx("score", expr(f"array({midpoints})"), _SKETCH_ACCURACY).alias(
            "at"
        ),
    )
    quantiles = sketches.select(
        *group_cols, LABEL, "rows", explode("at").alias("score")
    )
    counts = quantiles.groupBy(*group_cols, "score").agg(
        F.sum(col("rows") * col(LABEL)).alias("positives"),
        F.sum(col("rows") * (1 - col(LABEL))).alias("negatives"),
    )
    return _count_concordant_pairs(counts, group_cols, "score").select(
        *group_cols,
        expr(f"positives div {_NUM_QUANTILES} AS positives"),
        expr(f"negatives div {_NUM_QUANTILES} AS negatives"),
        _auc().alias("auc"),
    )


def average_precision(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum precision times the recall increase at each distinct score; 0 if there are no positives."""
    band_keys = [*group_cols, "band"]
    counts = _counts_per_score(scored, group_cols).withColumn(
        "rows", col("positives") + col("negatives")
    )
    band_totals = counts.groupBy(*band_keys).agg(
        F.sum("positives").alias("hits"), F.sum("rows").alias("n")
    )
    band_offsets = band_totals.select(
        *band_keys,
        _sum_before("hits", _cumulative_window(group_cols, desc("band"))).alias(
            "hits_above"
        ),
        _sum_before("n", _cumulative_window(group_cols, desc("band"))).alias(
            "flagged_above"
        ),
    )
    desc_window = _cumulative_window(band_keys, desc("score"))
    running_totals = counts.withColumns(
        {
            "hits": F.sum("positives").over(desc_window),
            "flagged": F.sum("rows").over(desc_window),
        }
    )
    precision = expr("(hits + hits_above) / (flagged + flagged_above)")
    return (
        running_totals.join(band_offsets, band_keys)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            share(F.sum(precision * col("positives")), F.sum("positives")).alias(
                "average_precision"
            ),
        )
    )


def classification_report(
    scored: DataFrame, group_cols: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return confusion matrix counts, precision, recall and F1, with one row per group and class."""
    predicted = (col("score") >= threshold).cast("int")

    def confusion_matrix_row(label: int) -> Column:
        has_label = col(LABEL) == label
        return struct(
            lit(label).alias("class_label"),
            count_if(has_label & (predicted == 0)).alias("predicted_0"),
            count_if(has_label & (predicted == 1)).alias("predicted_1"),
            count_if(has_label).alias("support"),
            count_if(has_label & (predicted == label)).alias("hits"),
            count_if(predicted == label).alias("flagged"),
        )

    matrices = scored.groupBy(*group_cols).agg(
        array(confusion_matrix_row(0), confusion_matrix_row(1)).alias("matrix")
    )
    return (
        matrices.select(*group_cols, inline("matrix"))
        .withColumns(_precision_recall_f1("class", col("support")))
        .drop("hits", "flagged")
    )


def churn_class_metrics(
    scored: DataFrame, group_cols: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return precision, recall and F1 for the churn class, with one row per group."""
    churn_report = classification_report(scored, group_cols, threshold).where(
        "class_label = 1"
    )
    metrics = ("precision", "recall", "f1")
    return churn_report.select(
        *group_cols, *[col(f"class_{name}").alias(f"churn_{name}") for name in metrics]
    )


def threshold_sweep(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute churn precision, recall and F1 at thresholds from 1% to 99%, and flag the best F1."""
    score = col("score")
    rounded_pct = rint(score * 100)
    floor_pct = least(rounded_pct - (score < rounded_pct / 100).cast("int"), lit(99))
    counts = scored.groupBy(
        *group_cols, greatest(floor_pct, lit(0)).cast("int").alias("pct")
    ).agg(
        struct(count("*").alias("rows"), F.sum(LABEL).alias("positives")).alias(
            "counts"
        )
    )
    per_group = counts.groupBy(*group_cols).agg(
        map_from_entries(collect_list(struct("pct", "counts"))).alias("by_pct"),
        F.sum("counts.positives").alias("positives"),
    )
    thresholds = per_group.withColumn(
        "threshold_pct", explode(sequence(lit(1), lit(99)))
    )
    bin_counts = try_element_at("by_pct", "threshold_pct")
    desc_window = _cumulative_window(group_cols, desc("threshold_pct"))
    f1_rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("churn_f1"), "threshold_pct"
    )
    return (
        thresholds.withColumn(
            "flagged", F.sum(coalesce(bin_counts["rows"], lit(0))).over(desc_window)
        )
        .withColumn(
            "hits", F.sum(coalesce(bin_counts["positives"], lit(0))).over(desc_window)
        )
        .withColumns(_precision_recall_f1("churn", col("positives")))
        .withColumn("is_best", row_number().over(f1_rank_window) == 1)
        .drop("by_pct", "positives")
    )


def auc_and_churn_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return roc_auc(scored, group_cols).join(
        churn_class_metrics(scored, group_cols), list(group_cols)
    )


def fold_statistics(is_fold: Column | bool = True) -> list[Column]:
    """Return mean and population stddev aggregates of AUC and F1 from `auc_and_churn_metrics`."""
    auc, f1 = (when(lit(is_fold), col(name)) for name in ("auc", "churn_f1"))
    return [
        avg(auc).alias("cv_auc_mean"),
        stddev_pop(auc).alias("cv_auc_std"),
        avg(f1).alias("cv_f1_mean"),
        stddev_pop(f1).alias("cv_f1_std"),
    ]


def summarise_folds(scored: DataFrame) -> DataFrame:
    """Return the cross-validation fold count and `fold_statistics` for each run."""
    fold_metrics = auc_and_churn_metrics(scored.where(_is_fold()), EVAL_SET_KEY)
    fold_count = count("*").cast("int").alias("fold_count")
    return fold_metrics.groupBy("run_id").agg(fold_count, *fold_statistics())


def run_metrics(scored: DataFrame) -> DataFrame:
    """Compute each run's twelve holdout metrics as `entry_name` and `entry_value` rows.

    A metric is omitted if its evaluation set is missing or its value is undefined.
    """
    avg_precision = average_precision(scored.where("eval_set = 'test'"), EVAL_SET_KEY)
    per_set = (
        auc_and_churn_metrics(scored, EVAL_SET_KEY)
        .join(avg_precision, list(EVAL_SET_KEY), "left")
        .withColumn("threshold", lit(DECISION_THRESHOLD))
    )

    def get_metric(eval_set: str, metric: str) -> Column:
        return F.max(when(col("eval_set") == eval_set, col(metric)))

    per_run = per_set.groupBy("run_id").agg(
        get_metric("logistic_regression", "auc").alias("logistic_regression_auc"),
        get_metric("random_forest", "auc").alias("random_forest_auc"),
        *fold_statistics(_is_fold()),
        get_metric("test", "auc").alias("test_auc_roc"),
        get_metric("test", "average_precision").alias("test_avg_precision"),
        get_metric("test", "churn_f1").alias("test_f1"),
        get_metric("test", "churn_precision").alias("test_precision_churn"),
        get_metric("test", "churn_recall").alias("test_recall_churn"),
        get_metric("test", "threshold").alias("test_threshold"),
    )
    return per_run.unpivot("run_id", None, "entry_name", "entry_value").dropna()


def _is_fold() -> Column:
    return col("eval_set").startswith(FOLD_PREFIX)


def _counts_per_score(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each class per group and distinct score, and assign scores to quantile bands."""
    num_bands = _BANDS_PER_TASK * get_shuffle_parallelism(scored.sparkSession)
    boundaries = scored.approxQuantile(
        "score", [i / num_bands for i in range(1, num_bands)], 0.25 / num_bands
    )
    counts = scored.groupBy(*group_cols, "score").agg(
        F.sum(LABEL).alias("positives"), F.sum(1 - col(LABEL)).alias("negatives")
    )
    return with_band(counts, col("score"), boundaries, "band")


def _count_concordant_pairs(
    counts: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    inner_pairs: Column | None = None,
) -> DataFrame:
    """Count positive-negative pairs per group in which the positive ranks higher by `order_col`.

    `inner_pairs` is the concordant count within a single row of `counts`. By default those pairs
    are treated as ties and count as half.
    """
    positives = col("positives").cast("double")
    inner_pairs = (
        positives * col("negatives") / 2 if inner_pairs is None else inner_pairs
    )
    concordant = (
        positives * _sum_before("negatives", _cumulative_window(group_cols, order_col))
        + inner_pairs
    )
    return (
        counts.withColumn("won", concordant)
        .groupBy(*group_cols)
        .agg(*[F.sum(name).alias(name) for name in ("positives", "negatives", "won")])
    )


def _auc() -> Column:
    return try_divide("won", col("positives").cast("double") * col("negatives"))


def _cumulative_window(
    group_cols: Sequence[str], order_col: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _sum_before(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(window) - col(name)


def _precision_recall_f1(prefix: str, support: Column) -> dict[str, Column]:
    true_positives = col("hits")
    predicted_positives = col("flagged")
    return {
        f"{prefix}_precision": share(true_positives, predicted_positives),
        f"{prefix}_recall": share(true_positives, support),
        f"{prefix}_f1": share(2 * true_positives, predicted_positives + support),
    }
