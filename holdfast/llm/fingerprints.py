"""Document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of terms weighted by term frequency. Each sample selects a term and a quantized
weight level, using gamma variates seeded only by the term. The probability that two texts collide
on a sample equals their weighted Jaccard similarity: the sum of the element-wise minimum weights
divided by the sum of the maximum weights.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, size, substring

from holdfast.llm.batches import map_rows, text_or_empty
from holdfast.llm.terms import RaggedArray, mix64, odd_multipliers, hash_shingles

_SAMPLE_BYTES = 2


@dataclass(frozen=True)
class WeightedSampler:
    """Weighted MinHash over shingles of `width` words, with ASCII letters lowercased."""

    samples: int = 64
    width: int = 1
    seed: int = 3

    def fingerprint(
        self,
        docs_df: DataFrame,
        columns: Mapping[str, str] | None = None,
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the `keep` columns and a binary fingerprint of each row's full text.

        `columns` maps each text column to its output column, by default `text` to `fingerprint`.
        An output replaces a `keep` column of the same name. Identical texts have identical
        fingerprints. Texts that are null or contain no words get an all-zero fingerprint.
        """
        columns = columns or {"text": "fingerprint"}
        output_ddl = ", ".join(f"`{name}` binary" for name in columns.values())
        return map_rows(
            docs_df, self._of_texts, list(map(text_or_empty, columns)), output_ddl, keep
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate similarity as the fraction of samples that match between two fingerprints."""
        starts = range(1, _SAMPLE_BYTES * self.samples, _SAMPLE_BYTES)
        matches = F.filter(
            sequence(lit(starts[0]), lit(starts[-1]), lit(starts.step)),
            lambda pos: substring(left, pos, _SAMPLE_BYTES)
            == substring(right, pos, _SAMPLE_BYTES),
        )
        return size(matches) / self.samples

    def sample(self, terms: RaggedArray, weights: np.ndarray) -> np.ndarray:
        """Return a 16-bit hash of the selected term and level for each text and sample.

        Weights must be positive.
        """
        signatures = np.zeros((len(terms.sizes), self.samples), np.uint64)
        sizes = terms.sizes
        seeds = terms.values.astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        log_weights = np.log(weights, dtype=np.float32)
        multipliers = odd_multipliers(5 * self.samples, self.seed).astype(np.uint32)
        for sample_idx, sample_multipliers in enumerate(
            multipliers.reshape(self.samples, 5, 1)
        ):
            uniform = (
                (((seeds * sample_multipliers) >> 8) | 1)
                .view(np.int32)
                .astype(np.float32)
            )
            uniform *= 2.0**-24
            step, scale = -np.log(uniform[:2] * uniform[2:4])
            level = np.floor(log_weights / step + uniform[4])
            rank = np.log(scale) - step * (level - uniform[4] + 1)
            min_indices = np.flatnonzero(
                rank == np.repeat(terms.reduce(np.minimum, rank), sizes)
            )
            selected = min_indices[
                np.searchsorted(min_indices, terms.offsets[non_empty])
            ]
            signatures[non_empty, sample_idx] = terms.values[selected] + level[
                selected
            ].astype(np.uint64)
        return mix64(signatures).astype(f">u{_SAMPLE_BYTES}")

    def _of_texts(self, *columns: pa.Array) -> list:
        signatures = (
            self.sample(*hash_shingles(texts, self.width).tally()) for texts in columns
        )
        return [
            pa.array([row.tobytes() for row in matrix], pa.binary())
            for matrix in signatures
        ]
