"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces
training to one linear system whose terms are aggregated per partition. Isotonic regression then
maps leave-one-out ridge scores to the fraction of good documents. Every labelled row is used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from holdfast.llm.batches import (
    matrix_to_lists,
    lists_to_matrix,
    map_rows,
    sum_over_partitions,
    text_or_empty,
)
from holdfast.llm.terms import to_terminated_bytes, hash_byte_runs, is_space
from holdfast.sources.scratch import materialize

STATISTICS = (
    "log_bytes",
    "capitals",
    "digits",
    "stops",
    "exclamations",
    "symbols",
    "line_breaks",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_line_bytes",
)
# Character classes for the six statistics from "capitals" to "line_breaks".
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_MIN_STDDEV = 0.05
_SCORE_GRID = np.linspace(-1, 2, 3001)


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Ratios are square-rooted to stabilise variance."""
    text_bytes = to_terminated_bytes(texts)
    byte_classes = np.frombuffer(
        text_bytes.values.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    words, word_lengths = hash_byte_runs(text_bytes, ~is_space(text_bytes.values))
    vocabulary, term_counts = words.tally()
    lines, line_lengths = hash_byte_runs(text_bytes, text_bytes.values != ord("\n"))
    line_lengths[
        np.unique(lines.values + lines.owners.astype(np.uint64), return_index=True)[1]
    ] = 0
    doc_word_keys = words.values + words.owners.astype(np.uint64)
    num_words = np.maximum(words.sizes, 1)
    byte_counts = [
        text_bytes.count(byte_classes == n + 1) for n in range(len(_CHARACTER_CLASSES))
    ]
    word_counts = [
        words.count(word_lengths <= 3),
        vocabulary.sizes,
        vocabulary.reduce(np.maximum, term_counts - 1),
        words.count(doc_word_keys[1:] == doc_word_keys[:-1]),
    ]
    return np.column_stack(
        [
            np.log(text_bytes.sizes),
            *np.sqrt(byte_counts / text_bytes.sizes),
            np.log1p(words.reduce(np.add, word_lengths) / num_words),
            *np.sqrt(word_counts / num_words),
            np.sqrt(lines.reduce(np.add, line_lengths) / text_bytes.sizes),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features for a Gaussian kernel with bandwidths `widths`, plus linear terms.

    A Gaussian kernel alone does not extrapolate, so text worse than any training example would get
    the mean score. The linear terms (the scaled statistics) extend the trend beyond that range.
    """

    centre: np.ndarray
    widths: np.ndarray
    frequencies: np.ndarray

    @property
    def count(self) -> int:
        return 2 * self.frequencies.shape[1] + len(self.centre)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        scaled = (statistics - self.centre) / self.widths
        angles = scaled @ self.frequencies
        fourier_terms = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([fourier_terms, scaled])

    def add_equations(
        self, total: np.ndarray, statistics: pa.Array, targets: pa.Array
    ) -> None:
        features = self(lists_to_matrix(statistics))
        total += features.T @ np.column_stack([features, targets.to_numpy()])


@dataclass(frozen=True)
class RidgeModel:
    """Ridge regression with intercept `prior`; `inverse` is the regularised inverse Gram matrix."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    inverse: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return self.prior + self.features(statistics) @ self.weights

    def add_outcomes(
        self, total: np.ndarray, statistics: pa.Array, labels: pa.Array
    ) -> None:
        """Accumulate row counts and positive-label counts, binned by leave-one-out score."""
        features = self.features(lists_to_matrix(statistics))
        labels = labels.to_numpy()
        leverage = ((features @ self.inverse) * features).sum(1)
        loo_scores = (self.prior + features @ self.weights - leverage * labels) / (
            1 - leverage
        )
        bins = np.searchsorted(_SCORE_GRID[:-1], loo_scores)
        np.add.at(total, bins, np.column_stack([np.ones(len(labels)), labels]))


@dataclass(frozen=True)
class QualityModel:
    ridge: RidgeModel
    knots: np.ndarray
    probabilities: np.ndarray

    def score_statistics(self, doc_stats: DataFrame) -> DataFrame:
        """Return (doc_id, score) for `text_statistics` output, without rereading the texts."""
        inputs = [col("statistics")]
        return map_rows(
            doc_stats, self._of_statistics, inputs, "score double", ["doc_id"]
        )

    def score_texts(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's `keep` columns and its `score`, the probability of good quality.

        A null text is scored as an empty string. A `keep` column named `score` is replaced.
        """
        return map_rows(docs, self._of_texts, [text_or_empty()], "score double", keep)

    def _of_statistics(self, statistics: pa.Array) -> list:
        scores = np.interp(
            self.ridge(lists_to_matrix(statistics)), self.knots, self.probabilities
        )
        return [scores.clip(0, 1).round(9)]

    def _of_texts(self, texts: pa.Array) -> list:
        return self._of_statistics(*_statistics_kernel(texts))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return (doc_id, statistics) over each row's full text, treating a null text as empty."""
    return map_rows(
        docs,
        _statistics_kernel,
        [text_or_empty()],
        "statistics array<double>",
        ["doc_id"],
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    frequencies: int = 128,
    bandwidth: float = 4.0,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts `labels` (doc_id, quality) from `text_statistics` output.

    Labels other than 0 and 1 and null ids are ignored, and multiple labels for a document are
    averaged. With a single class every score equals that class; with no labels every score is 0.5.
    """
    labels_by_doc = labels.where(col("quality").isin(0, 1)).groupBy("doc_id")
    examples = doc_stats.join(
        labels_by_doc.agg(avg("quality").alias("label")), "doc_id"
    )
    examples = materialize(examples.select("statistics", "label"))

    num_rows, sums, sum_squares = sum_over_partitions(
        examples, _accumulate_moments, (3, len(STATISTICS) + 1)
    )
    means = sums / np.maximum(num_rows, 1)
    mean_squares = sum_squares / np.maximum(num_rows, 1)
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, _MIN_STDDEV**2))[:-1]
    random_frequencies = np.random.default_rng(seed).standard_normal(
        (len(STATISTICS), frequencies)
    )
    features = FourierFeatures(means[:-1], bandwidth * stddevs, random_frequencies)
    prior = float(means[-1])

    centred = examples.withColumn("label", col("label") - prior)
    shape = (features.count, features.count + 1)
    equations = sum_over_partitions(centred, features.add_equations, shape)
    # Avoid `inv` and `solve`: OpenBLAS's threaded LU can hang in a process that has forked a JVM.
    inverse = np.linalg.pinv(
        equations[:, :-1] + penalty * np.eye(features.count), hermitian=True
    )
    ridge = RidgeModel(features, prior, inverse @ equations[:, -1], inverse)

    counts, positives = sum_over_partitions(
        examples, ridge.add_outcomes, (len(_SCORE_GRID), 2)
    ).T
    non_empty = counts > 0
    if not non_empty.any():
        return QualityModel(ridge, np.zeros(1), np.full(1, 0.5))
    return QualityModel(
        ridge,
        _SCORE_GRID[non_empty],
        isotonic_regression(positives[non_empty], counts[non_empty]),
    )


def isotonic_regression(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to `totals / weights` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, weights, np.ones(len(totals))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_totals, pool_weights, pool_sizes = np.transpose(pools)
    return np.repeat(pool_totals / pool_weights, pool_sizes.astype(int))


def _statistics_kernel(texts: pa.Array) -> list:
    return [matrix_to_lists(compute_statistics(texts))]


def _accumulate_moments(
    total: np.ndarray, statistics: pa.Array, labels: pa.Array
) -> None:
    values = np.column_stack([lists_to_matrix(statistics), labels.to_numpy()])
    total += [(values**power).sum(0) for power in range(3)]
