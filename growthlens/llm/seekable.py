"""Read and write the Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from growthlens.llm.arrays import lengths_to_bounds

# Format constants. A checksum is the low 32 bits of the XXH64 of a frame's uncompressed content.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_METADATA_MAGIC = 0x184D2A50
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")]
)


class CorruptFileError(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


class SeekableWriter:
    """Writes frames to a stream. Call `finish` to complete the file."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add_frame(self, content: bytes) -> int:
        """Append `content` as an independent compressed frame and return its index."""
        self._append(self._compressor.compress(content), content)
        return len(self._entries) - 1

    def finish(self, metadata: bytes) -> None:
        """Append `metadata` as a skippable frame, followed by the seek table."""
        self._append(
            _build_skippable_frame(
                _METADATA_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Provides random access to a file's frames. Only the seek table is read on open."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0:
            raise CorruptFileError("The file is too short to hold a seek table.")
        n_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        table_offset = footer_offset - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or table_offset < 0:
            raise CorruptFileError("The file does not end in a seek table.")
        self._entries = np.frombuffer(
            file.read_at(footer_offset - table_offset, table_offset), _SEEK_ENTRY_DTYPE
        )
        self._bounds = lengths_to_bounds(self._entries["compressed"]).tolist()
        if self._bounds[-1] + _SKIPPABLE_HEADER.size != table_offset:
            raise CorruptFileError(
                "The seek table does not add up to the size of the file."
            )

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content after validating its size and checksum."""
        content = _decompress(self._raw(index))
        if (len(content), _checksum(content)) != self._entries[index].item()[1:]:
            raise CorruptFileError(f"Frame {index} does not match its checksum.")
        return content

    def metadata(self) -> bytes:
        """Return the metadata passed to `SeekableWriter.finish`."""
        return _decompress(self._raw(len(self._entries) - 1)[_SKIPPABLE_HEADER.size :])

    def _raw(self, index: int) -> bytes:
        return self._file.read_at(
            self._bounds[index + 1] - self._bounds[index], self._bounds[index]
        )


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _decompress(frame: bytes) -> bytes:
    try:
        return zstandard.decompress(frame)
    except zstandard.ZstdError as error:
        raise CorruptFileError(f"A frame cannot be decompressed: {error}") from error
