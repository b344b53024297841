"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a binary naive Bayes classifier
over hashed byte n-grams. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): for each
language, a bit is weighted by its classifier's training accuracy on that language.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from holdfast.llm.batches import map_rows, sum_over_partitions, text_or_empty
from holdfast.llm.lookups import long_array_literal
from holdfast.llm.terms import RaggedArray, to_terminated_bytes, odd_multipliers
from holdfast.operators.frames import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 16
_SMOOTHING = 0.02
_MAX_EXHAUSTIVE_LANGUAGES = 6
_LETTER_PATTERN = regex.compile(r"\p{L}")
_NON_LETTER_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_letters else 0x20
    for byte in range(256)
)


def extract_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's n-gram hash buckets and their weights (square roots of the counts).

    Text is lowercased, and each run of non-letter ASCII characters collapses to a single space.
    """
    encoded = to_terminated_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(
        encoded.values.tobytes().translate(_NON_LETTER_TO_SPACE), np.uint8
    )
    in_word = data != 0x20
    encoded = RaggedArray(data, encoded.offsets).where(in_word | np.roll(in_word, 1))
    window = lagged = encoded.values.astype(np.uint32)
    buckets = []
    for order, multiplier in enumerate(
        odd_multipliers(max(_NGRAM_ORDERS), 2).astype(np.uint32), 1
    ):
        if order in _NGRAM_ORDERS:
            buckets.append((window * multiplier) >> (32 - _BUCKET_BITS))
        lagged = np.roll(lagged, 1)
        lagged[encoded.offsets[:-1][encoded.sizes > 0]] = 0x20
        window = (window << 8) | lagged
    ngrams, counts = RaggedArray(
        np.column_stack(buckets).ravel(), encoded.offsets * len(_NGRAM_ORDERS)
    ).tally()
    return ngrams, np.sqrt(counts, dtype=np.float32)


def build_codewords(languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: exhaustive for a few languages, otherwise Hadamard."""
    if languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        bits = (splits >> np.arange(languages)[:, None]) & 1
    else:
        columns = np.arange(1, 2 ** (languages - 1).bit_length())
        bits = np.bitwise_count(columns & np.arange(languages)[:, None]) & 1
    return 2.0 * bits - 1


@dataclass(frozen=True)
class BitClassifiers:
    """One binary classifier per bit of `code`. `log_ratios` has shape (bits, n-gram buckets)."""

    code: np.ndarray
    log_ratios: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the +1 class margin per text and bit, which grows as sqrt(text length)."""
        ngrams, weights = extract_ngrams(texts)
        buckets = ngrams.values.astype(np.intp)
        sums = np.zeros((len(texts), len(self.log_ratios)))
        for bit, ratios in enumerate(self.log_ratios):
            sums[:, bit] = ngrams.reduce(np.add, ratios.take(buckets) * weights)
        return sums / np.sqrt(np.maximum(ngrams.reduce(np.add, weights), 1))[:, None]

    def add_hits(self, total: np.ndarray, texts: pa.Array, languages: pa.Array) -> None:
        lang_indices = languages.to_numpy()
        np.add.at(
            total, lang_indices, self.margins(texts) * self.code[lang_indices] > 0
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    bits: BitClassifiers
    reliability: np.ndarray
    min_lead: float

    def predict(
        self, docs_df: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the `keep` columns followed by lang_pred, score (0 to 1) and ambiguous.

        A prediction is ambiguous if the top two scores differ by less than `min_lead`. Ties are
        broken alphabetically. Texts that are null or contain no letters get `und` with score 0 and
        are not ambiguous; the same applies to all texts if the model has no languages. Output
        columns replace `keep` columns of the same name.
        """
        output_ddl = "lang_pred string, score double, ambiguous boolean"
        return map_rows(docs_df, self._predicted, [text_or_empty()], output_ddl, keep)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return per-text language scores as a softmax of the negative weighted logistic loss."""
        is_positive = self.bits.code > 0
        loss = np.logaddexp(0, -margins) @ (self.reliability * is_positive).T
        loss += np.logaddexp(0, margins) @ (self.reliability * ~is_positive).T
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        return (odds / odds.sum(1, keepdims=True)).round(9)

    def _predicted(self, texts: pa.Array) -> list:
        is_scorable = np.array(
            [
                bool(self.languages and _LETTER_PATTERN.search(t))
                for t in texts.to_pylist()
            ]
        )
        scores = np.zeros((len(texts), len(self.languages) + 2))
        if is_scorable.any():
            scores[is_scorable, 1:-1] = self.decode(
                self.bits.margins(texts.filter(is_scorable))
            )
        second_score, top_score = np.sort(scores, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, *self.languages]).take(scores.argmax(1))
        return [
            predictions,
            top_score,
            is_scorable & (top_score - second_score < self.min_lead),
        ]


def fit_language_model(
    docs_df: DataFrame, examples_per_language: int = 50_000, min_lead: float = 0.1
) -> LanguageModel:
    """Train on the (doc_id, text, lang) rows that have a non-null `lang` and at least one letter.

    Languages with more than `examples_per_language` rows are downsampled to roughly that many whole
    documents by hashing `doc_id`. Raises an error if there are more than `MAX_LANGUAGES` languages.
    """
    labelled_df = docs_df.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset="lang"
    )
    lang_counts = collect_bounded(
        labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "the languages"
    )
    all_langs, row_counts = lang_counts.sort_by("lang").to_pydict().values()

    def sample_examples(languages: list[str]) -> DataFrame:
        lang_idx = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
        row_count = get(
            long_array_literal(row_counts[all_langs.index(lang)] for lang in languages),
            lang_idx.cast("int"),
        )
        is_sampled = pmod(xxhash64("doc_id"), row_count) < examples_per_language
        has_letter = col("text").rlike(_LETTER_PATTERN.pattern)
        return labelled_df.where(is_sampled & has_letter).select(
            text_or_empty(), lang_idx
        )

    counts = sum_over_partitions(
        sample_examples(all_langs),
        _accumulate_ngrams,
        (len(all_langs), 2**_BUCKET_BITS),
    )
    trained_langs = [lang for lang, row in zip(all_langs, counts) if row.any()]
    counts, code = counts[counts.any(1)], build_codewords(len(trained_langs))
    ngram_probs = counts / counts.sum(1, keepdims=True) + _SMOOTHING / 2**_BUCKET_BITS
    positive_probs, negative_probs = (
        (mask / mask.sum(0)).T @ ngram_probs for mask in (code > 0, code < 0)
    )
    classifiers = BitClassifiers(
        code, np.log(positive_probs / negative_probs).astype(np.float32)
    )

    hits = (
        sum_over_partitions(
            sample_examples(trained_langs), classifiers.add_hits, code.shape
        )
        + 1
    )
    return LanguageModel(
        tuple(trained_langs), classifiers, hits / hits.sum(1, keepdims=True), min_lead
    )


def _accumulate_ngrams(total: np.ndarray, texts: pa.Array, languages: pa.Array) -> None:
    ngrams, weights = extract_ngrams(texts)
    flat_indices = (
        np.repeat(languages.to_numpy() << _BUCKET_BITS, ngrams.sizes) + ngrams.values
    )
    np.add.at(total.reshape(-1), flat_indices, weights.astype(np.float64))
