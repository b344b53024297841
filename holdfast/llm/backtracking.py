"""Backtracking subword tokenization, vectorized across all words in a batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

# Word terminator. This byte never occurs in UTF-8, so matches cannot cross word boundaries.
WORD_END = b"\xff"

_LANE_BYTES = 256
_PAIR_CACHE_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Below this many words, a vectorized step costs more than processing each word individually.
_MIN_VECTORIZED_WORDS = 32


class BacktrackingEncoder:
    """Encode words as token ids, where each id is an index into `vocab`.

    Token 0 must be empty, and every single byte must be a token. Duplicate tokens resolve to the
    last id. `fallback_ids` maps each token to the shorter token to try next, or 0 if there is none.
    """

    def __init__(
        self,
        vocab: Sequence[bytes],
        fallback_ids: list[int],
        is_compatible: Callable[[int, int], bool],
    ) -> None:
        self.sizes = np.array(list(map(len, vocab)), np.int32)
        self._shorter = np.array(fallback_ids, np.int32)
        self._compatible = is_compatible
        self._moves, self._matches = _build_automaton(vocab)
        self._verdicts = np.zeros((2, 2**_PAIR_CACHE_BITS), int)

    def split(self, word_bytes: np.ndarray) -> np.ndarray:
        """Return the id of the token starting at each byte offset, or 0 where none starts."""
        longest_match = self._longest(word_bytes)
        word_ends = np.flatnonzero(word_bytes == WORD_END[0])
        token_by_start, token_by_end = np.zeros((2, len(word_bytes)), np.int32)
        failed = np.zeros(len(word_bytes), bool)
        pos = word_starts = np.append(0, word_ends + 1)[:-1]
        token = longest_match[pos]
        while len(pos) >= _MIN_VECTORIZED_WORDS:
            end = pos + self.sizes.take(token)
            accepted = ~failed[end] & self._are_compatible(token_by_end[pos], token)
            token_by_start[pos], token_by_end[end[accepted]] = token, token[accepted]
            pos = np.where(accepted, end, pos)
            token = np.where(accepted, longest_match[end], self._shorter.take(token))
            to_backtrack = np.flatnonzero(token == 0)
            while len(to_backtrack):
                failed[pos[to_backtrack]], prev_token = (
                    True,
                    token_by_end[pos[to_backtrack]],
                )
                pos[to_backtrack] -= self.sizes[prev_token]
                token[to_backtrack] = self._shorter[prev_token]
                to_backtrack = to_backtrack[token[to_backtrack] == 0]
            active = np.flatnonzero(pos < word_ends)
            word_starts = word_starts[active]
            word_ends = word_ends[active]
            pos = pos[active]
            token = token[active]
        token_by_start[failed] = 0
        for start, end in zip(word_starts, word_ends):
            tokens = self._split_alone(longest_match[start:end].tolist())
            token_by_start[start:end] = 0
            token_by_start[
                start + np.cumsum(self.sizes[tokens]) - self.sizes[tokens]
            ] = tokens
        return token_by_start

    def _split_alone(self, longest_match: list[int]) -> list[int]:
        sizes = self.sizes.data
        fallback_ids = self._shorter.data
        failed_bitset = bytearray(len(longest_match) // 8 + 1)
        tokens, pos, token = [0], 0, longest_match[0]
        while True:
            end = pos + sizes[token]
            is_viable = not failed_bitset[end >> 3] >> (end & 7) & 1
            if is_viable and self._compatible(tokens[-1], token):
                tokens.append(token)
                if end == len(longest_match):
                    return tokens[1:]
                pos, token = end, longest_match[end]
                continue
            while not fallback_ids[token]:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos -= sizes[token]
            token = fallback_ids[token]

    def _longest(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest token starting at each byte offset.

        The input is split into lanes that are scanned backwards and overlap by the maximum token
        length.
        """
        num_lanes = len(data) // _LANE_BYTES + 1
        window_size = _LANE_BYTES + int(self.sizes.max())
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, window_size)), window_size
        )
        bytes_by_offset = windows[::_LANE_BYTES].T.copy()
        transitions = self._moves.ravel()
        state = np.zeros(num_lanes, int)
        matches = np.empty((window_size, num_lanes), np.int32)
        for offset in reversed(range(window_size)):
            state = transitions.take(state << 8 | bytes_by_offset[offset]).astype(int)
            matches[offset] = self._matches.take(state)
        return matches[:_LANE_BYTES].T.ravel()

    def _are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check token pairs for compatibility, using a two-way set-associative cache.

        Each slot holds its two most recently inserted pairs, with the result in the lowest bit.
        """
        newer, older = self._verdicts
        pair_keys = left.astype(int) * len(self.sizes) + right
        slots = (
            pair_keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _PAIR_CACHE_BITS
        ).view(int)
        entries = newer[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        entries[misses] = older[slots[misses]]
        misses = misses[entries[misses] >> 1 != pair_keys[misses]]
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            pair_ids = (ids.tolist() for ids in np.divmod(new_keys, len(self.sizes)))
            entries[misses] = (
                new_keys << 1 | np.fromiter(map(self._compatible, *pair_ids), bool)
            )[inverse]
            miss_slots = slots[misses]
            older[miss_slots], newer[miss_slots] = newer[miss_slots], entries[misses]
        return entries & 1 == 1


def _build_automaton(vocab: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build an Aho-Corasick automaton for scanning backwards.

    Returns the transition table, indexed by state and byte, and the longest match for each state.
    """
    token_ids = {token: token_id for token_id, token in enumerate(vocab)}
    suffixes = sorted(
        {token[offset:] for token in vocab for offset in range(len(token) + 1)}, key=len
    )
    states = {suffix: state for state, suffix in enumerate(suffixes)}
    matches = np.array([token_ids.get(suffix, 0) for suffix in suffixes], np.int32)
    transitions = np.zeros((len(suffixes), 256), np.min_scalar_type(len(suffixes)))
    for start, end in pairwise(np.cumsum(np.bincount(list(map(len, suffixes))))):
        parents, edge_bytes = np.array(
            [(states[suffix[1:]], suffix[0]) for suffix in suffixes[start:end]]
        ).T
        failure_links = transitions[parents, edge_bytes]
        transitions[parents, edge_bytes] = np.arange(start, end)
        transitions[start:end] = transitions[failure_links]
        matches[start:end] = np.where(
            matches[start:end], matches[start:end], matches[failure_links]
        )
    return transitions, matches
