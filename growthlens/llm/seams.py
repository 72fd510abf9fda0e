"""Bounded-memory byte-pair encoding (BPE) for text with no safe split points.

The tokenizer library uses over 100 times its input size in memory, so text is encoded in overlapping
chunks. Chunks are joined where both produce identical tokens, well away from either chunk's boundary.
A token sequence is the BPE encoding of its text if and only if each adjacent pair is the BPE encoding
of its own text, and joining this way keeps every adjacent pair within a single chunk.
"""

from __future__ import annotations

import unicodedata

import numpy as np
from tokenizers import Tokenizer

from growthlens.llm.arrays import key_change_mask

CHUNK_CHARS = 1 << 15

# Width of the alignment window, and its minimum distance from the chunk boundaries. Far longer than any token.
_OVERLAP_CHARS = 512
# Periodic text may require trying several start tokens before a chunk aligns with the previous one.
_MAX_ATTEMPTS = 6


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunk_chars: int = CHUNK_CHARS
) -> np.ndarray:
    """Return the BPE token ids for the full `text`, expanding each chunk until the next one aligns with it."""
    parts = []
    chunk = _Chunk(tokenizer, text, 0, chunk_chars)
    token_start = 0
    while chunk.stop < len(text):
        if alignment := _find_aligned_chunk(tokenizer, text, chunk, chunk_chars):
            token_stop, next_chunk, next_token_start = alignment
            parts.append(chunk.ids[token_start:token_stop])
            chunk, token_start = next_chunk, next_token_start
            continue
        expanded = _Chunk(tokenizer, text, chunk.start, 2 * (chunk.stop - chunk.start))
        if parts and not np.array_equal(
            expanded.ids[: token_start + 1], chunk.ids[: token_start + 1]
        ):
            return encode_in_chunks(tokenizer, text, 2 * chunk_chars)
        chunk = expanded
    return np.concatenate([*parts, chunk.ids[token_start:]])


class _Chunk:
    """An independently tokenized span of `length` characters beginning at `start`."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, length: int):
        self.start, self.stop = start, start + length
        encoding = tokenizer.encode(
            text[self.start : self.stop], add_special_tokens=False
        )
        self.ids = np.array(encoding.ids, np.uint32)
        self.starts, self._ends = (
            np.array(encoding.offsets, np.int64).reshape(-1, 2).T + start
        )
        self._opens_word = key_change_mask(np.array(encoding.word_ids, float))

    def touching(self, start: int, stop: int) -> tuple[int, np.ndarray]:
        """Return the first index, and the ids, offsets and word-start flags, of tokens overlapping `start:stop`."""
        span = slice(
            int(self._ends.searchsorted(start, "right")),
            int(self.starts.searchsorted(stop)),
        )
        return span.start, np.stack(
            [
                column[span]
                for column in (self.ids, self.starts, self._ends, self._opens_word)
            ]
        )


def _find_aligned_chunk(
    tokenizer: Tokenizer, text: str, chunk: _Chunk, chunk_chars: int
) -> tuple[int, _Chunk, int] | None:
    """Find a next chunk whose tokens match those of `chunk` in the alignment window.

    Returns the first shared token's index in `chunk`, the next chunk, and that token's index in the
    next chunk, or None if no alignment is found.
    """
    window = chunk.stop - 2 * _OVERLAP_CHARS, chunk.stop - _OVERLAP_CHARS
    # Unicode normalisation can reorder an arbitrarily long run of combining marks.
    if all(map(unicodedata.combining, text[slice(*window)])):
        return None
    token_stop, tokens = chunk.touching(*window)
    max_start = window[0] - _OVERLAP_CHARS
    starts = np.unique(
        chunk.starts[
            (chunk.starts <= max_start) & (chunk.starts > max_start - _OVERLAP_CHARS)
        ]
    )
    for start in starts[-_MAX_ATTEMPTS:].tolist() or [max_start]:
        next_chunk = _Chunk(tokenizer, text, start, chunk_chars)
        next_token_start, next_tokens = next_chunk.touching(*window)
        if np.array_equal(tokens, next_tokens):
            return token_stop, next_chunk, next_token_start
    return None
