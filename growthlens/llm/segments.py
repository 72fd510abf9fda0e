"""Split texts at spaces or newlines that end a word, and cache results per distinct segment.

Common tokenizers never merge characters across these boundaries, and no word spans one, so texts of
any length can be processed in batches of similar byte size. A small set of segments makes up most
of any corpus, so caching their results also avoids most of the computation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from growthlens.llm.arrays import (
    slice_by_size,
    to_binary_array,
    flatten_bytes,
    run_bounds,
)

BATCH_BYTES = 3 << 20
WORD_DELIMITERS = b" \n"

# Non-ASCII whitespace, plus the space marker used in SentencePiece vocabularies.
_UNICODE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f▁\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_WHITESPACE_SUFFIX_TABLE = np.zeros((256, 256), bool)
_WHITESPACE_SUFFIX_TABLE[
    tuple(zip(*(space.encode()[-2:] for space in _UNICODE_SPACES)))
] = True


class SegmentBatch(NamedTuple):
    """A batch of consecutive segments, where `segments[bounds[i]:bounds[i + 1]]` belong to text `rows[i]`."""

    segments: pa.Array
    rows: np.ndarray
    bounds: np.ndarray


def segment_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES, cut_before: bytes = WORD_DELIMITERS
) -> Iterator[SegmentBatch]:
    """Yield the segments of `texts` in order, in batches of about `batch_bytes`. Null and empty texts are skipped.

    A long text can span multiple batches. If `cut_before` is empty, each text is a single segment.
    """
    all_data, all_bounds = flatten_bytes(texts)
    for row_slice in slice_by_size(all_bounds, batch_bytes):
        bounds = all_bounds[row_slice.start : row_slice.stop + 1]
        data = all_data[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        offsets = _segment_bounds(data, bounds, cut_before)
        row_ids = np.repeat(
            np.arange(row_slice.start, row_slice.stop, dtype=np.int32),
            np.diff(np.searchsorted(offsets, bounds)),
        )
        for batch in slice_by_size(offsets, batch_bytes):
            runs = run_bounds(row_ids[batch])
            yield SegmentBatch(
                to_binary_array(data, offsets[batch.start : batch.stop + 1]),
                row_ids[batch][runs[:-1]],
                runs,
            )


def _segment_bounds(
    data: np.ndarray, text_bounds: np.ndarray, cut_before: bytes
) -> np.ndarray:
    """Return segment offsets, splitting before each delimiter unless it follows whitespace or ends its text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    for delimiter in cut_before:
        is_boundary[1:-1] |= data[1:] == delimiter
    is_boundary[1:] &= data > ord(" ")
    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[
        non_ascii_ends[
            _WHITESPACE_SUFFIX_TABLE[data[non_ascii_ends - 1], data[non_ascii_ends]]
        ]
        + 1
    ] = False
    is_boundary[text_bounds[1:] - 1] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class SegmentCache:
    """Memoizes `compute` per segment, using up to roughly `capacity_bytes` of memory.

    When full, the cache evicts the newer half of its entries, since frequent segments tend to appear first.
    """

    _SEGMENTS_PER_CALL = 512

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity_bytes: int = 64 << 20
    ):
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._known = pa.array([], pa.binary())
        self._values = compute([])

    def __call__(self, segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values for the distinct segments and each input segment's index into those values."""
        if self._known.nbytes + self._values.nbytes > self._capacity_bytes:
            half = len(self._known) // 2
            self._known, self._values = self._known[:half], self._values[:half]
        encoded = segments.dictionary_encode()
        matches = pc.index_in(self._known, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        return self._values.take(cache_indices), encoded.indices.to_numpy()

    def _learn(self, segments: pa.Array) -> None:
        values = [self._values]
        for start in range(0, len(segments), self._SEGMENTS_PER_CALL):
            batch = segments[start : start + self._SEGMENTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            values.append(
                self._compute([segment.decode(errors="replace") for segment in batch])
            )
        self._known, self._values = pa.concat_arrays(
            [self._known, segments]
        ), pa.concat_arrays(values)
