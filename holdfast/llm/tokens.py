"""Batch tokenization, with a cache so that each distinct word is encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from pathlib import Path
from weakref import WeakMethod

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import Model

from holdfast.llm.terms import RaggedArray, sizes_to_offsets

_CACHE_BYTES = 96 * 1024 * 1024
_ENTRY_BYTES = 160
_PROBE_TEXT = " It's  42,\tNaïve\n\nwords. OK?! Straße; a: b, "
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PUNCTUATION = ".,;:!?"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache(dict):
    """A size-bounded cache of words to their 32-bit token ids.

    Once full, it stops adding entries rather than evicting, since frequent words appear early.

    `encode` is a bound method of the cache's owner. It is held by weak reference, so that a worker
    frees both objects as soon as it moves on to another job.
    """

    def __init__(self, encode: Callable[[Hashable], Sequence[int]]) -> None:
        self._encode = WeakMethod(encode)
        self._room = _CACHE_BYTES

    def __missing__(self, word) -> bytes:
        packed = array("i", self._encode()(word)).tobytes()
        entry_size = _ENTRY_BYTES + len(word) + len(packed)
        if entry_size <= self._room:
            self[word], self._room = packed, self._room - entry_size
        return packed

    def ids_of(self, texts: Iterable[Iterable[Hashable]]) -> RaggedArray:
        """Return the token ids of texts that are already split into words."""
        packed = [b"".join(map(self.__getitem__, words)) for words in texts]
        sizes = np.array([len(ids) // 4 for ids in packed])
        return RaggedArray(
            np.frombuffer(b"".join(packed), np.int32), sizes_to_offsets(sizes)
        )


@dataclass(frozen=True)
class TextTokenizer:
    """A `tokenizers` wrapper that embeds the definition, so executors do not need the file."""

    definition: str

    @classmethod
    def load(cls, path: str | Path) -> TextTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        """Exclude caches from pickling; each worker builds its own."""
        return {"definition": self.definition}

    def encode(self, texts: Sequence[bytes]) -> RaggedArray:
        """Encode UTF-8 texts to token ids, without adding special tokens."""
        by_word = self._works_by_word
        return self._cache.ids_of(text.split() if by_word else [text] for text in texts)

    def _word_ids(self, word: bytes) -> list[int]:
        """Encode one word.

        Plain words bypass normalization and pre-tokenization, which dominate the library's runtime.
        """
        if match := self._plain_word.fullmatch(word.decode()):
            tokens = self._model.tokenize(match[1].translate(self._spelling))
            return [token.id for token in tokens] + self._ids_of_stops[match[2]]
        return self._ids(word)

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._word_ids if self._works_by_word else self._ids)

    @cached_property
    def _ids_of_stops(self) -> dict[str, list[int]]:
        suffixes = (
            "".join(chars)
            for size in range(4)
            for chars in product(_PUNCTUATION, repeat=size)
        )
        return {suffix: self._ids(suffix.encode()) for suffix in suffixes}

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table to the normalized form of each letter that does not split a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        translation_table = {}
        for letter in _LATIN_LETTERS:
            word = (
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            parts = (
                [part for part, _ in pre_tokenizer.pre_tokenize_str(word)]
                if pre_tokenizer
                else [word]
            )
            if len(parts) == 1:
                translation_table[ord(letter)] = parts[0][1:-1]
        return translation_table

    @cached_property
    def _plain_word(self) -> re.Pattern:
        return re.compile(
            f"([a{''.join(map(chr, self._spelling))}]+)([{_PUNCTUATION}]{{0,3}})"
        )

    @cached_property
    def _works_by_word(self) -> bool:
        """Whether words can be encoded independently. If not, each text is encoded as a whole."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens]).encode()
        per_word_ids = [
            token_id for word in probe.split() for token_id in self._word_ids(word)
        ]
        return per_word_ids == self._ids(probe)
