"""Vectorized hashing of words, lines and shingles in a batch of texts into flat 64-bit arrays."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd constants for multiplicative hashing, deterministic across machines."""
    return (
        mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) * _GOLDEN
        )
        | 1
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length list per text, with list `i` at `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray, dtype=None) -> np.ndarray:
        """Reduce `values`, which are aligned with `self.values`, per text. Empty lists give 0."""
        non_empty = self.sizes > 0
        result = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
        result[non_empty] = ufunc.reduceat(
            values, self.offsets[:-1][non_empty], dtype=result.dtype
        )
        return result

    def count(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's distinct values in ascending order, along with their counts."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            values[starts[:-1]], np.searchsorted(starts, self.offsets)
        ), np.diff(starts)


def to_byte_arrays(strings: pa.Array) -> RaggedArray:
    """Return the bytes of each string or binary value."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def to_terminated_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes with a trailing line feed, so no word spans two texts."""
    empty = pa.scalar("", texts.type)
    line_feed = pa.scalar("\n", texts.type)
    return to_byte_arrays(pc.binary_join_element_wise(texts, empty, line_feed))


def hash_byte_runs(
    text: RaggedArray, mask: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the hash and length of each contiguous run of bytes selected by `mask`."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    padded = np.concatenate([text.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(text.values), "<u8", padded, strides=(1,))

    num_chunks = (lengths + 7) >> 3
    run_ids = np.repeat(np.arange(len(starts)), num_chunks)
    chunk_offsets = 8 * positions_within_groups(num_chunks)
    remaining = lengths[run_ids] - chunk_offsets
    chunks = (
        uint64_view[starts[run_ids] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    totals = np.cumsum(mix64(mix64(chunks) + remaining.astype(np.uint64) * _GOLDEN))[
        np.cumsum(num_chunks) - 1
    ]
    hashes = np.diff(totals, prepend=np.uint64(0))
    return RaggedArray(hashes, np.searchsorted(starts, text.offsets)), lengths


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash every shingle of `width` consecutive words; a shorter text forms a single shingle.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """
    text = to_terminated_bytes(pc.ascii_lower(texts))
    words, _ = hash_byte_runs(text, ~is_space(text.values))
    if width == 1:
        return words
    padded = np.zeros(len(words.values) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.values)) + width * words.owners] = words.values
    windows = sum(
        padded[offset : len(padded) - width + offset] * multiplier
        for offset, multiplier in enumerate(odd_multipliers(width, seed=0))
    )
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    text_starts = words.offsets[:-1] + width * np.arange(len(texts))
    indices = np.repeat(text_starts, counts) + positions_within_groups(counts)
    return RaggedArray(mix64(windows[indices]), sizes_to_offsets(counts))
