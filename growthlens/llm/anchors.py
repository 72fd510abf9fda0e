"""Content-defined anchors (minimizers): a fingerprint for each window of a text, equal for identical windows.

A window's anchor is the minimum hash of its byte n-grams. Adjacent windows usually share an
anchor, so a text has far fewer anchor runs than bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from growthlens.llm.arrays import key_change_mask

_BLOCK_BYTES = 1 << 16
# Odd multipliers of the SplitMix64 generator.
_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


class AnchorRuns(NamedTuple):
    """Runs of `n_windows` consecutive windows that share an `anchor`, beginning at offset `start` of text `row`.

    `n_grams` counts occurrences of the anchor's n-gram in the run. It exceeds 1 only in periodic text.
    """

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    n_grams: np.ndarray


def find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, window: int, gram_len: int, seed: int = 0
) -> AnchorRuns:
    """Return anchor runs that cover every `window`-byte window within each text exactly once.

    Two identical windows contain their anchor's n-gram at two positions, so its `n_grams` sum to more than 1.
    """
    empty_runs = AnchorRuns(*[np.empty(0, np.int64)] * len(AnchorRuns._fields))
    return AnchorRuns(
        *map(
            np.concatenate,
            zip(empty_runs, *_runs_by_block(data, bounds, window, gram_len, seed)),
        )
    )


def _runs_by_block(
    data: np.ndarray, bounds: np.ndarray, window: int, gram_len: int, seed: int
) -> Iterator[AnchorRuns]:
    stops = np.maximum(bounds[:-1], bounds[1:] - window + 1)
    split_points = np.union1d(bounds, stops)
    for offset in range(0, len(data) - window + 1, _BLOCK_BYTES):
        hashes = _gram_hashes(
            data[offset : offset + _BLOCK_BYTES + window - 1], gram_len, seed
        )
        anchors = _sliding_minimum(hashes, window - gram_len + 1)
        is_start = key_change_mask(anchors)
        is_start[
            split_points[
                slice(*split_points.searchsorted([offset, offset + len(anchors)]))
            ]
            - offset
        ] = True
        starts = np.flatnonzero(is_start)
        rows = bounds.searchsorted(offset + starts, "right") - 1
        prev_anchor_expired = np.roll(hashes[: len(anchors)] == anchors, 1)
        n_grams = np.add.reduceat(
            is_start | prev_anchor_expired, starts, dtype=np.int64
        )
        runs = (
            rows,
            offset + starts - bounds[rows],
            np.diff(starts, append=len(anchors)),
            anchors[starts],
            n_grams,
        )
        yield AnchorRuns(*(column[offset + starts < stops[rows]] for column in runs))


def _gram_hashes(data: np.ndarray, gram_len: int, seed: int) -> np.ndarray:
    """Compute a 64-bit hash of the `gram_len` bytes at each position by combining hashes of doubling width."""
    width = 8 if gram_len >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    hashes *= _MULTIPLIERS[0] + np.uint64(2 * seed)
    while width < gram_len:
        step = min(width, gram_len - width)
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined *= _MULTIPLIERS[1]
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
