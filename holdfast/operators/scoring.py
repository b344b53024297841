"""Scoring and explaining rows with a boosted-tree model, as columns for tables and streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    posexplode,
    split,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from holdfast.functions.isolation import apply_kernel
from holdfast.functions.vectors import (
    vectors_to_matrix,
    matrix_to_vectors,
    coalesce_batches,
)
from holdfast.models.ensemble import TreeEnsemble
from holdfast.models.shapley import base_value, shapley_values
from holdfast.operators.frames import collect_bounded
from holdfast.schema import FEATURES, LABEL
from holdfast.session import broadcast_with_package

# Twice the largest model that training can produce, 1,000 trees of depth 9; about 100 MB.
MAX_MODEL_NODES = 2_050_000
TOP_FACTORS = 5

# Each leaf's contribution table is recomputed once per batch of this many rows.
_EXPLAIN_BATCH_SIZE = 30_000
_SCORE_RESULT_TYPE = pa.struct({"margin": pa.float64(), "error_text": pa.string()})
_EXPLAIN_RESULT_TYPE = pa.struct(
    {
        "margin": pa.float64(),
        "positions": pa.list_(pa.int32()),
        "impacts": pa.list_(pa.float64()),
        "error_text": pa.string(),
    }
)


class Scorer:
    """Scores rows with a model broadcast once to the executors. No method shuffles input rows."""

    def __init__(self, spark: SparkSession, model: TreeEnsemble):
        self.model = model
        self._shared = broadcast_with_package(spark, model)
        self._guard = lambda inputs: None

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame) -> Scorer:
        """Build a scorer from one model's rows in the node table."""
        table = collect_bounded(
            nodes_df.drop("model_path"), MAX_MODEL_NODES, "the model"
        )
        return cls(nodes_df.sparkSession, TreeEnsemble.from_nodes(table))

    def guarded_by(self, guard: Callable[[np.ndarray], None]) -> Scorer:
        """Return a copy of this scorer that calls `guard` on each input matrix before scoring it.

        The guard applies to `with_margin` and `with_top_factors`, and may raise to fail scoring.
        """
        guarded_scorer = copy(self)
        guarded_scorer._guard = guard
        return guarded_scorer

    @property
    def base_value(self) -> float:
        return base_value(self.model)

    def margin(self, features: Column | str) -> Column:
        """Return the log-odds of churn."""
        broadcast_model = self._shared

        @arrow_udf("double")
        def margin(vectors: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.margins(vectors_to_matrix(vectors)))

        return margin(features)

    def contributions(self, features: Column | str) -> Column:
        """Return the Shapley value of every feature, in log-odds."""
        broadcast_model = self._shared

        @arrow_udf("array<double>")
        def contributions(vectors: pa.Array) -> pa.Array:
            return matrix_to_vectors(
                shapley_values(broadcast_model.value, vectors_to_matrix(vectors))
            )

        return contributions(features)

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add `margin`, or `error_text` where scoring a row fails. Null `features` give nulls."""
        broadcast_model, guard = self._shared, self._guard

        @arrow_udf(from_arrow_type(_SCORE_RESULT_TYPE))
        def score(vectors: pa.Array) -> pa.Array:
            model = broadcast_model.value

            def kernel(inputs: np.ndarray) -> list[pa.Array]:
                guard(inputs)
                return [pa.array(model.margins(inputs))]

            return apply_kernel(kernel, vectors, _SCORE_RESULT_TYPE, isolate=True)

        return df.withColumn("_scored", score("features")).select(
            *df.columns, "_scored.*"
        )

    def with_top_factors(
        self, df: DataFrame, count: int = TOP_FACTORS, isolate: bool = False
    ) -> DataFrame:
        """Add `margin` and `factors`: the top `count` features by descending absolute impact.

        Ties are broken by feature order, and an impact of zero counts as decreasing the risk. Rows
        with null `features` are skipped and get nulls. With `isolate`, a row whose scoring
        fails gets an `error_text` instead of failing the job.
        """
        broadcast_model, guard = self._shared, self._guard

        @arrow_udf(from_arrow_type(_EXPLAIN_RESULT_TYPE))
        def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value

            def kernel(inputs: np.ndarray) -> list[pa.Array]:
                guard(inputs)
                shap_values = shapley_values(model, inputs)
                top_indices = np.argsort(-np.abs(shap_values), axis=1, kind="stable")[
                    :, :count
                ]
                return [
                    pa.array(model.margins(inputs)),
                    matrix_to_vectors(top_indices.astype(np.int32)),
                    matrix_to_vectors(
                        np.take_along_axis(shap_values, top_indices, axis=1)
                    ),
                ]

            for vectors in coalesce_batches(batches, _EXPLAIN_BATCH_SIZE):
                yield apply_kernel(kernel, vectors, _EXPLAIN_RESULT_TYPE, isolate)

        def build_factor(feature_index: Column, impact: Column) -> Column:
            direction = when(impact > 0, "increases_churn_risk").otherwise(
                "decreases_churn_risk"
            )
            return struct(
                get_feature_name(feature_index).alias("feature"),
                impact.alias("impact"),
                direction.alias("direction"),
                col("features")[feature_index].alias("value"),
            )

        return df.withColumn("_top", explain("features")).select(
            *df.columns,
            "_top.margin",
            zip_with("_top.positions", "_top.impacts", build_factor).alias("factors"),
            "_top.error_text",
        )

    def importance(self, matrix_df: DataFrame) -> DataFrame:
        """Rank features by mean absolute Shapley value, breaking ties by feature order."""
        contributions_df = matrix_df.select(
            self.contributions("features").alias("contributions")
        )
        mean_exprs = [
            f"struct(-coalesce(avg(abs(contributions[{feature_index}])), 0D) AS negated,"
            f" {feature_index} AS position)"
            for feature_index in range(len(FEATURES))
        ]
        ranking_df = contributions_df.selectExpr(
            f"sort_array(array({', '.join(mean_exprs)})) AS ranking"
        )
        return ranking_df.select(posexplode("ranking").alias("place", "entry")).select(
            get_feature_name(col("entry.position")).alias("feature"),
            F.abs("entry.negated").alias("mean_abs_shap"),
            (col("place") + 1).alias("importance_rank"),
        )

    def loss_by_round(self, matrix_df: DataFrame) -> list[float]:
        """Compute the mean log loss on labelled rows after each boosting round, in one pass."""
        broadcast_model = self._shared

        def sum_partition_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            num_rounds = len(broadcast_model.value.roots)
            losses, row_count = np.zeros(num_rounds), 0
            for batch in batches:
                loss_signs = 1 - 2 * batch[LABEL].to_numpy()
                staged_margins = broadcast_model.value.margins_by_round(
                    vectors_to_matrix(batch["features"])
                )
                losses += [
                    np.logaddexp(0, loss_signs * margins).sum()
                    for margins in staged_margins
                ]
                row_count += batch.num_rows
            if row_count:
                round_numbers = np.arange(1, num_rounds + 1, dtype=np.int32)
                row_counts = np.full(num_rounds, row_count)
                yield pa.record_batch(
                    {"round_no": round_numbers, "loss": losses, "rows": row_counts}
                )

        partial_sums_df = matrix_df.select("features", LABEL).mapInArrow(
            sum_partition_losses, "round_no int, loss double, rows long"
        )
        # Decimal sums are order-independent, so a no-op round cannot look like an improvement.
        total_loss = F.sum(col("loss").cast("decimal(38, 18)")).cast("double")
        round_losses_df = partial_sums_df.groupBy("round_no").agg(
            total_loss / F.sum("rows")
        )
        return [loss for _, loss in sorted(round_losses_df.collect())]

    @staticmethod
    def margin_of_chosen(
        scorers: Mapping[str, Scorer], model_col: str, features_col: str
    ) -> Column:
        """Compute each row's margin with the model named in its `model_col`, in one pass."""
        broadcast_models = {name: scorer._shared for name, scorer in scorers.items()}

        @arrow_udf("double")
        def margin(model_names: pa.Array, vectors: pa.Array) -> pa.Array:
            encoded_names = model_names.dictionary_encode()
            inputs = vectors_to_matrix(vectors)
            margins = np.empty(len(inputs))
            for code, name in enumerate(encoded_names.dictionary.to_pylist()):
                mask = encoded_names.indices.to_numpy() == code
                margins[mask] = broadcast_models[name].value.margins(inputs[mask])
            return pa.array(margins)

        return margin(model_col, features_col)


def get_feature_name(feature_index: Column) -> Column:
    return split(lit(",".join(FEATURES)), ",")[feature_index]
