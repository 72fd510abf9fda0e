"""Executor-side helpers to scan the quote state of a CSV byte range and read the records that start in it.

A line feed ends a record unless it is inside quotes. An even-length run of quotes never changes the
quote state. An odd-length run directly after a comma or line ending flips it. Any other odd-length run
either closes a quoted field or is a literal in an unquoted one, so it always resets the state to unquoted.
"""

from __future__ import annotations

import csv
import io
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from growthlens.sources.task_files import is_compressed, open_file, open_stream

# Longer records are treated as malformed. Otherwise, an unclosed quote would load the rest of the file into memory.
MAX_RECORD_BYTES = 1 << 28

# Called with the file path, a block of records and whether that block starts with the header.
BlockReader = Callable[[str, bytes, bool], Iterable[pa.RecordBatch]]

_PROBE_BYTES = 1 << 14
_BLOCK_BYTES = 1 << 22
_PRECEDES_FIELD = np.isin(np.arange(256), list(b",\r\n"))


def scan_quote_state(path: str, start: int, stop: int) -> dict:
    """Scan the lines that start within `start:stop` for quote state changes.

    `is_settled` indicates whether the state is reset, and `flips` counts the flips after the last reset, if any.
    The range is scanned backward, so only a few kilobytes are read when quoted fields are common.
    """
    with blaming(path), open_file(path) as file:
        if stop == file.size():
            return {"is_settled": True, "flips": 0}
        flips, chunk_size, chunk_end = 0, _PROBE_BYTES, _find_line_start(file, stop)
        while stop > start:
            stop, chunk_size = max(start, stop - chunk_size), min(
                2 * chunk_size, _BLOCK_BYTES
            )
            chunk_start = _find_line_start(file, stop)
            _, is_flip = _find_odd_quote_runs(
                file.read_at(chunk_end - chunk_start, chunk_start)
            )
            if not is_flip.all():
                return {
                    "is_settled": True,
                    "flips": flips + int(is_flip[::-1].argmin()),
                }
            flips, chunk_end = flips + len(is_flip), chunk_start
    return {"is_settled": False, "flips": flips}


def resolve_boundary_quote_states(path: str, start: int, stop: int) -> dict:
    """Compute a range's `starts_quoted` and `ends_quoted` independently. May scan back to the start of the file."""
    bounds = {"starts_quoted": start, "ends_quoted": stop}
    return {
        name: offset > 0 and scan_quote_state(path, 0, offset)["flips"] % 2 == 1
        for name, offset in bounds.items()
    }


def read_header(path: str) -> list[str]:
    """Return the fields of a file's first record."""
    with blaming(path), open_stream(path) as stream:
        first_block = next(_iter_record_blocks(stream, _PROBE_BYTES), b"").decode(
            "utf-8-sig"
        )
    return next(filter(None, csv.reader(io.StringIO(first_block, newline=""))), [])


def read_range(
    parser: BlockReader,
    path: str,
    start: int,
    stop: int,
    starts_quoted: bool,
    ends_quoted: bool,
    strict: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Apply `parser` to the records that start within `start:stop` and yield the resulting batches.

    `starts_quoted` and `ends_quoted` indicate whether the first line at or after each boundary starts inside quotes.
    """
    for block_index, block in enumerate(
        read_blocks(path, start, stop, starts_quoted, ends_quoted, strict)
    ):
        yield from parser(path, block, not (start or block_index))


def read_blocks(
    path: str,
    start: int,
    stop: int,
    starts_quoted: bool = False,
    ends_quoted: bool = False,
    strict: bool = True,
) -> Iterator[bytes]:
    """Yield the raw records for `read_range` in blocks of a few megabytes that can be parsed independently.

    An unclosed quote at EOF raises an error if `strict` is set; otherwise it is included in the last record.
    """
    with blaming(path), _record_stream(
        path, start, stop, starts_quoted, ends_quoted
    ) as stream:
        yield from _iter_record_blocks(stream, _BLOCK_BYTES, strict)


@contextmanager
def blaming(path: str) -> Iterator[None]:
    """Re-raise any `ValueError` from the context with the file path added to its message."""
    try:
        yield
    except ValueError as error:
        raise ValueError(f"{path} is not well-formed CSV: {error}") from error


def _check_record_bytes(num_bytes: int) -> None:
    if num_bytes > MAX_RECORD_BYTES:
        raise ValueError(
            f"a record runs on for over {MAX_RECORD_BYTES:,} bytes, as after a quote that is never closed"
        )


@contextmanager
def _record_stream(
    path: str, start: int, stop: int, starts_quoted: bool, ends_quoted: bool
) -> Iterator[pa.NativeFile]:
    if is_compressed(path):
        with open_stream(path) as stream:
            yield stream
        return
    with open_file(path) as file:
        begin = _find_record_start(file, start, starts_quoted)
        end = _find_record_start(file, stop, ends_quoted)
        yield file.get_stream(begin, end - begin)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after `offset`, or the file size if there is none."""
    if not offset:
        return len(BOM_UTF8) * (file.read_at(len(BOM_UTF8), 0) == BOM_UTF8)
    for chunk_start in range(offset - 1, file.size(), _PROBE_BYTES):
        if (newline_index := file.read_at(_PROBE_BYTES, chunk_start).find(b"\n")) >= 0:
            return chunk_start + newline_index + 1
        _check_record_bytes(chunk_start - offset)
    return file.size()


def _find_record_start(file: pa.NativeFile, offset: int, is_quoted: bool) -> int:
    scan_start = offset = _find_line_start(file, offset)
    while is_quoted and offset < file.size():
        _check_record_bytes(offset - scan_start)
        chunk_end = _find_line_start(file, offset + _PROBE_BYTES)
        if len(
            record_ends := find_record_ends(
                file.read_at(chunk_end - offset, offset), is_quoted
            )
        ):
            return offset + int(record_ends[0])
        offset = chunk_end
    return offset


def _find_odd_quote_runs(lines: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each odd-length quote run and whether it flips (rather than resets) the state."""
    data = np.frombuffer(lines, np.uint8)
    quote_offsets = np.flatnonzero(data == ord('"'))
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    return odd_run_offsets, _PRECEDES_FIELD[data[odd_run_offsets - 1]] | (
        odd_run_offsets == 0
    )


def find_record_ends(lines: bytes, is_quoted: bool = False) -> np.ndarray:
    """Return the offset just past each unquoted line feed."""
    odd_run_offsets, is_flip = _find_odd_quote_runs(lines)
    running_flips = np.cumsum(is_flip) + is_quoted
    quote_states = (
        np.append(
            is_quoted,
            running_flips - np.maximum.accumulate(np.where(is_flip, 0, running_flips)),
        )
        % 2
    )
    newline_offsets = np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n"))
    return (
        newline_offsets[
            quote_states[np.searchsorted(odd_run_offsets, newline_offsets)] == 0
        ]
        + 1
    )


def _iter_record_blocks(
    stream: pa.NativeFile, block_bytes: int, strict: bool = True
) -> Iterator[bytes]:
    """Yield the bytes of `stream` in blocks aligned to record boundaries."""
    buffer = b""
    while chunk := stream.read(max(block_bytes, len(buffer))):
        buffer += chunk
        if len(record_ends := find_record_ends(buffer)):
            yield buffer[: record_ends[-1]]
            buffer = buffer[record_ends[-1] :]
        _check_record_bytes(len(buffer) + 1)
    if buffer:
        if strict and not len(find_record_ends(buffer + b"\n")):
            raise ValueError("a quoted field is never closed")
        yield buffer
