"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

Each pattern uses one bit for its start state and one for each literal byte or `?`, and all patterns
are packed into an array of 64-bit words. A set bit means the pattern has matched up to that position.
For each input byte, a bit advances by one if the byte matches the next position, and stays set if a
star can consume the byte.

In a pattern, `?` matches one non-slash character, `*` zero or more of them, and `**` any sequence.
A backslash escapes the next character. A pattern must match the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

NO_MATCH = -1

_TOKEN = re.compile(r"\*\*|\\.|.", re.DOTALL)
_BYTES = np.arange(256)
_NOT_SLASH = _BYTES != ord("/")
_IS_UTF8_CONTINUATION = _BYTES >> 6 == 0b10
# Target number of state words per batch, summed over all texts in the batch.
_STATE_WORDS = 1 << 16
# Number of bytes between early-exit checks for texts whose result can no longer change.
_SWEEP_INTERVAL = 16


class WildcardAutomaton:
    """Finds the first of `patterns` that matches a text. Uses 64 bytes of memory per pattern byte."""

    def __init__(self, patterns: Sequence[str]):
        n_words = sum(len(pattern.encode()) + 1 for pattern in patterns) // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._start, self._accept = np.zeros((2, n_words), np.uint64)
        self._first_bits = []
        bit = 0
        for pattern in patterns:
            self._first_bits.append(bit)
            bit = self._add(pattern, bit) + 1
        self._unsettled = ~(np.bitwise_and.reduce(self._stay) & self._accept)

    def _add(self, pattern: str, bit: int) -> int:
        """Compile a pattern into the transition tables starting at `bit`, and return its accepting bit."""
        self._start[bit // 64] |= _bit_mask(bit)
        for token in _TOKEN.findall(pattern):
            if token in ("*", "**"):
                self._stay[
                    _NOT_SLASH if token == "*" else _BYTES, bit // 64
                ] |= _bit_mask(bit)
            elif token == "?":
                bit += 1
                self._advance[
                    _NOT_SLASH & ~_IS_UTF8_CONTINUATION, bit // 64
                ] |= _bit_mask(bit)
                self._stay[_IS_UTF8_CONTINUATION, bit // 64] |= _bit_mask(bit)
            else:
                for byte in token[-1].encode():
                    bit += 1
                    self._advance[byte, bit // 64] |= _bit_mask(bit)
        self._accept[bit // 64] |= _bit_mask(bit)
        return bit

    def first_match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the first matching pattern's index, or `NO_MATCH`, for each UTF-8 text delimited by `offsets`."""
        matches = np.full(len(offsets) - 1, NO_MATCH, np.int32)
        batch_size = max(1, _STATE_WORDS // len(self._start))
        for start in range(0, len(matches), batch_size):
            accepted = (
                self._run(data, offsets[start : start + batch_size + 1]) & self._accept
            )
            rows = np.flatnonzero(accepted.any(axis=1))
            word_indices = (accepted[rows] != 0).argmax(axis=1)
            bits = accepted[rows, word_indices]
            lowest_set_bits = 64 * word_indices + np.bitwise_count(
                ~bits & (bits - np.uint64(1))
            )
            matches[start + rows] = (
                np.searchsorted(self._first_bits, lowest_set_bits, "right") - 1
            )
        return matches

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the final state for each text, processing one byte position at a time across all texts."""
        final_state = np.tile(self._start, (len(offsets) - 1, 1))
        rows = np.flatnonzero(np.diff(offsets))
        state, position = final_state[rows], 0
        while len(rows):
            symbols = data[offsets[rows] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = shifted & self._advance[symbols] | state & self._stay[symbols]
            position += 1
            is_done = offsets[rows] + position == offsets[rows + 1]
            if position % _SWEEP_INTERVAL == 0:
                is_done |= ~(state & self._unsettled).any(axis=1)
            if is_done.any():
                final_state[rows[is_done]] = state[is_done]
                rows, state = rows[~is_done], state[~is_done]
        return final_state


def _bit_mask(bit: int) -> np.uint64:
    return np.uint64(1 << bit % 64)
