"""Splittable reader for concatenated gzip members, so multiple tasks can read byte ranges of one file."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa

# The two gzip magic bytes, followed by the deflate compression method code.
_MAGIC = b"\x1f\x8b\x08"
# Maximum size of a stored (uncompressed) deflate block, after which a new block header is required.
_MAX_STORED_BLOCK_BYTES = 65_535
_INITIAL_READ_BYTES = 8 << 10
_MAX_READ_BYTES = 1 << 20


class InvalidMemberError(ValueError):
    """Raised when there is no complete, valid gzip member at a file offset."""


class GzipMember(NamedTuple):
    """The decompressed `content` of the bytes from `start` to `end`."""

    start: int
    end: int
    content: bytes


def read_members_in_range(
    source: pa.NativeFile, start: int, end: int, is_record: Callable[[bytes], bool]
) -> Iterator[GzipMember]:
    """Yield the members that begin in `[start, end)`. Ranges that partition a file yield each member exactly once.

    Magic bytes can also occur by chance, or inside a member that contains a nested gzip file of records.
    A candidate is accepted only if it decodes to a record and valid members continue to the end of the
    file or beyond the maximum size of a stored block. Each range also validates that far past its own
    end, so corrupt data raises `InvalidMemberError` and is never silently skipped.
    """
    file = _ReadAheadBuffer(source)
    end = min(end, file.size())
    candidates = (
        pos
        for pos in _find_magic_offsets(file, start, end)
        if _starts_member_chain(file, pos, is_record)
    )
    offset = 0 if start == 0 else next(candidates, end)
    if offset >= end:
        return
    while offset < end:
        member = _read_member(file, offset, is_record)
        offset = member.end
        yield member
    if not _starts_member_chain(file, offset, is_record):
        raise InvalidMemberError(f"The members after offset {offset} are damaged.")


class _ReadAheadBuffer:
    """Coalesces small forward reads into a few large ones to reduce object store requests."""

    def __init__(self, file: pa.NativeFile, block_bytes: int = 4 << 20):
        self._file = file
        self._size = file.size()
        self._block_bytes = block_bytes
        self._block, self._block_start = b"", 0

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._size

    def read_at(self, size: int, offset: int) -> bytes:
        """Read up to `size` bytes starting at `offset`."""
        pos = offset - self._block_start
        if pos < 0 or pos + min(size, self._size - offset) > len(self._block):
            self._block, self._block_start, pos = (
                self._file.read_at(max(size, self._block_bytes), offset),
                offset,
                0,
            )
        return self._block[pos : pos + size]


def _find_magic_offsets(file: _ReadAheadBuffer, start: int, end: int) -> Iterator[int]:
    for block_start in range(start, end, _MAX_READ_BYTES):
        block = file.read_at(
            min(_MAX_READ_BYTES, end - block_start) + len(_MAGIC) - 1, block_start
        )
        pos = block.find(_MAGIC)
        while pos >= 0:
            yield block_start + pos
            pos = block.find(_MAGIC, pos + 1)


def _starts_member_chain(
    file: _ReadAheadBuffer, start: int, is_record: Callable[[bytes], bool]
) -> bool:
    offset = start
    try:
        while offset < file.size() and offset - start <= _MAX_STORED_BLOCK_BYTES:
            offset = _read_member(file, offset, is_record).end
    except InvalidMemberError:
        return False
    return True


def _read_member(
    file: _ReadAheadBuffer, start: int, is_record: Callable[[bytes], bool]
) -> GzipMember:
    """Fully decompress the member at `start`, which also verifies its length and CRC."""
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    offset = start
    size = _INITIAL_READ_BYTES
    while not decompressor.eof:
        block = file.read_at(size, offset)
        if not block:
            raise InvalidMemberError(f"The member at offset {start} is cut off.")
        try:
            chunks.append(decompressor.decompress(block))
        except zlib.error as error:
            raise InvalidMemberError(
                f"The member at offset {start} cannot be decompressed: {error}"
            ) from error
        offset = offset + len(block)
        size = min(2 * size, _MAX_READ_BYTES)
    content = b"".join(chunks)
    if not is_record(content):
        raise InvalidMemberError(f"The member at offset {start} holds no record.")
    return GzipMember(start, offset - len(decompressor.unused_data), content)
