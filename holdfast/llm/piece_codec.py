"""Backtracking encoder and decoder for SentencePiece BPE models.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that encoding the pair's concatenated text yields the same two pieces. The
encoder therefore takes the longest piece that an Aho-Corasick automaton matches at each position,
falls back to shorter ones while the match is incompatible with the previous piece, and backtracks
when none remain. A position that fails once always fails, so tracking failed positions in a
bitfield keeps the running time linear in the text length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import cached_property, lru_cache
from itertools import count, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from holdfast.llm.backtracking import WORD_END, BacktrackingEncoder
from holdfast.llm.batches import map_rows, text_or_empty
from holdfast.llm.terms import RaggedArray, sizes_to_offsets

_SPACE_MARKER = "▁"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_PAIR_CACHE_SIZE = 2**15
_FIRST_CHAR_INDEX = 1 + 256
# Larger batches have a higher share of repeated words, which are only encoded once.
_SLICE_BYTES = 2 * 1024 * 1024
_PROBE_TEXT = "  Ünïcode ﬁne,\tＡ  2026 \U0001fae0\n<s> "


@dataclass(frozen=True)
class PieceCodec:
    """A model's vocabulary. Pieces use plain spaces; `silent` (control) ids decode to nothing."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]
    silent: frozenset[int]

    @classmethod
    def load(cls, path: str | Path) -> PieceCodec:
        """Load a BPE model with byte fallback, a dummy prefix and no normalisation.

        Raises ValueError for any other kind of model, or one whose pieces span word boundaries.
        """
        model = SentencePieceProcessor(model_file=str(path))
        all_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
            for token_id in all_ids
            if not any(check(token_id) for check in reserved_checks)
        }
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        surfaces = {
            **{token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)},
            **{token_id: piece.encode() for piece, token_id in ids.items()},
            model.unk_id(): model.decode([model.unk_id()]).encode(),
        }
        codec = cls(
            ids,
            {piece: model.get_score(token_id) for piece, token_id in ids.items()},
            byte_ids,
            tuple(surfaces.get(token_id, b"") for token_id in all_ids),
            frozenset(filter(model.is_control, all_ids)),
        )
        spans_words = any(" " in piece.lstrip(" ") for piece in ids)
        scores_are_ranks = all(
            score == math.floor(score) for score in codec.scores.values()
        )
        (probe_ids,) = codec.encode(pa.array([_PROBE_TEXT])).to_pylist()
        if (
            spans_words
            or not scores_are_ranks
            or probe_ids != model.encode(_PROBE_TEXT)
        ):
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")
        return codec

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each worker rebuilds its own."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def encode_texts(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's `keep` columns and the token `ids` of its full text, without BOS/EOS.

        A null or empty text produces an empty list. A `keep` column named `ids` is replaced.
        """
        output_schema = "ids array<int>"
        return map_rows(
            docs, self._encoded, [text_or_empty()], output_schema, keep, _SLICE_BYTES
        )

    def decode_ids(self, df: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's `keep` columns and the text decoded from its `ids`, as `decoded`.

        Null ids are skipped and a null list decodes to an empty string. Each invalid UTF-8 byte
        becomes U+FFFD, and an out-of-vocabulary id raises an error.
        """
        ids = coalesce(array_compact("ids"), array()).cast("array<int>")
        return map_rows(df, self._decoded, [ids], "decoded string", keep)

    def round_trip(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Run `encode_texts` and `decode_ids` in one pass, to check where encoding is lossy."""
        output_schema = "ids array<int>, decoded string"
        return map_rows(
            docs,
            self._there_and_back,
            [text_or_empty()],
            output_schema,
            keep,
            _SLICE_BYTES,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token id lists, tokenizing each distinct word only once."""
        words, text_offsets = _split_words(texts)
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = RaggedArray(
            id_lists.flatten().to_numpy(),
            sizes_to_offsets(id_lists.value_lengths().to_numpy()),
        )
        surfaces = pa.LargeListArray.from_arrays(
            ids.offsets, self._surfaces.take(ids.values)
        )
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        is_control = np.isin(ids.values, list(self.silent))
        content_ids = ids.where(~is_control) if is_control.any() else ids
        has_control = np.diff(content_ids.offsets) < np.diff(ids.offsets)
        texts = []
        for row, data in enumerate(joined):
            segments = (
                self._between_silences(id_lists[row].as_py())
                if has_control[row]
                else [data]
            )
            text = "".join(map(_decode_utf8, segments))
            has_prefix = (
                text
                and content_ids.values[content_ids.offsets[row]] in self._word_starts
            )
            texts.append(text[1:] if has_prefix else text)
        return pa.array(texts, pa.string())

    def split(self, word: str) -> list[str]:
        """Split a word into pieces. An out-of-vocabulary character becomes its own piece."""
        data = word.encode()
        starts = np.flatnonzero(
            self._backtracker.split(np.frombuffer(data + WORD_END, np.uint8))
        )
        boundaries = [start for start in starts if data[start] & 0xC0 != 0x80]
        return [
            data[start:end].decode()
            for start, end in pairwise([*boundaries, len(data)])
        ]

    def merged(self, text: str) -> list[str]:
        """Apply standard BPE merges to a short text: best-scoring pair first, leftmost on ties."""
        return _apply_bpe_merges(text, self.scores)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        empty, terminator = (pa.scalar(value, words.type) for value in (b"", WORD_END))
        data, offsets = _get_bytes_and_offsets(
            pc.binary_join_element_wise(words, empty, terminator)
        )
        symbol_at = self._backtracker.split(data)
        starts = np.flatnonzero(symbol_at)
        ids = self._symbol_ids.take(symbol_at[starts])
        if (ids < 0).any():
            counts = np.where(ids < 0, self._backtracker.sizes[symbol_at[starts]], 1)
            ids = np.repeat(ids, counts)
            starts = np.repeat(
                starts - sizes_to_offsets(counts)[:-1], counts
            ) + np.arange(len(ids))
            ids[ids < 0] = np.take(self.byte_ids, data[starts[ids < 0]])
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets).astype(np.int32), ids
        )

    def _between_silences(self, ids: list[int]) -> list[bytes]:
        """Split at control ids so that bytes on either side do not decode as one character."""
        runs = groupby(ids, self.silent.__contains__)
        return [
            b"".join(self.surfaces[token_id] for token_id in run) for _, run in runs
        ]

    def _encoded(self, texts: pa.Array) -> list:
        return [self.encode(texts)]

    def _decoded(self, id_lists: pa.Array) -> list:
        return [self.decode(id_lists)]

    def _there_and_back(self, texts: pa.Array) -> list:
        ids = self.encode(texts)
        return [ids, self.decode(ids)]

    @cached_property
    def _symbols(self) -> list[str]:
        """Symbol table: the empty string, 256 byte-fallback placeholders, characters and pieces."""
        chars = dict.fromkeys("".join(self.ids))
        placeholder = next(char for char in map(chr, count()) if char not in chars)
        return ["", *placeholder * 256, *(chars | self.ids)]

    @cached_property
    def _symbol_ids(self) -> np.ndarray:
        """Token id per symbol, or -1 for a character that only occurs inside longer pieces."""
        piece_ids = [
            self.ids.get(symbol, -1) for symbol in self._symbols[_FIRST_CHAR_INDEX:]
        ]
        return np.array([-1, *self.byte_ids, *piece_ids], np.int32)

    @cached_property
    def _backtracker(self) -> BacktrackingEncoder:
        symbols, scores = self._symbols, self.scores
        symbol_to_index = dict(
            zip(symbols[_FIRST_CHAR_INDEX:], count(_FIRST_CHAR_INDEX))
        )

        def find_longest_prefix(piece: str) -> int:
            prefixes = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            return next(filter(None, map(symbol_to_index.get, prefixes)), 0)

        @lru_cache(_PAIR_CACHE_SIZE)
        def is_compatible(left: int, right: int) -> bool:
            pair = [symbols[left], symbols[right]] if left else [symbols[right]]
            return _apply_bpe_merges("".join(pair), scores) == pair

        pieces = [
            b"",
            *(bytes([byte]) for byte in range(256)),
            *map(str.encode, symbol_to_index),
        ]
        return BacktrackingEncoder(
            pieces, list(map(find_longest_prefix, symbols)), is_compatible
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self.surfaces, pa.large_binary())

    @cached_property
    def _word_starts(self) -> frozenset[int]:
        return frozenset(
            token_id for piece, token_id in self.ids.items() if piece.startswith(" ")
        )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, with leading spaces, and each text's word offset."""
    unescaped = pc.replace_substring(texts.cast(pa.large_binary()), _SPACE_MARKER, " ")
    prefixed = pc.binary_replace_slice(unescaped, 0, 0, " ")
    data, offsets = _get_bytes_and_offsets(
        pc.if_else(pc.greater(pc.binary_length(unescaped), 0), prefixed, unescaped)
    )
    is_space = data == ord(" ")
    is_boundary = np.append(is_space, True) & np.append(True, ~is_space)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a newly computed (unsliced) array without nulls."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[: offsets[-1]], offsets


def _apply_bpe_merges(text: str, scores: dict[str, float]) -> list[str]:
    pieces, get_score = list(text), scores.get
    pair_scores = [
        get_score(left + right, -math.inf) for left, right in pairwise(pieces)
    ]
    while pair_scores and (best_score := max(pair_scores)) > -math.inf:
        i = pair_scores.index(best_score)
        pieces[i] += pieces.pop(i + 1)
        del pair_scores[i]
        if i > 0:
            pair_scores[i - 1] = get_score(pieces[i - 1] + pieces[i], -math.inf)
        if i < len(pair_scores):
            pair_scores[i] = get_score(pieces[i] + pieces[i + 1], -math.inf)
    return pieces


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
