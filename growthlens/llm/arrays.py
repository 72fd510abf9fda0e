"""Conversions between Arrow batches and flat NumPy arrays within a task, in chunks of bounded size.

Variable-length items are stored as one flat array plus offsets (`bounds`): item i is `flat[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary column. Nulls are treated as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a binary column that is a zero-copy view of each item's bytes."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(flat)]
    )


def lengths_to_bounds(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the lengths of consecutive items to their bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of equal keys."""
    return np.append(np.flatnonzero(key_change_mask(*keys)), len(keys[0]))


def find_true_runs(
    mask: np.ndarray, within: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values over which `within` is constant."""
    bounds = run_bounds(mask, within)
    is_true = mask[bounds[:-1]]
    return bounds[:-1][is_true], bounds[1:][is_true]


def slice_by_size(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of items with total length at most `max_size`. An oversized item gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `column`, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(flatten_bytes(batch[column])[1], max_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by non-null `keys` so that no group is split, yielding each table and its group bounds.

    One batch and one incomplete group are buffered at a time, so the caller must limit the group size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch]).combine_chunks()
        bounds = run_bounds(*(table[key].to_numpy() for key in keys))[:-1]
        if len(bounds) > 1:
            yield table[: bounds[-1]], bounds
        pending = table[bounds[-1] :].to_batches() if len(bounds) else []
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, len(table)])
