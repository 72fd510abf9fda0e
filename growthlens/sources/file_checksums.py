"""Compute whole-file CRC-32 checksums, compatible with zlib and gzip, with each file split across tasks.

A CRC is the remainder of a polynomial division, so it is linear: a byte range contributes its own CRC
multiplied by x^n, where n is the number of bits that follow it in the file. Each task computes its
partial CRCs independently, and the results are combined with XOR in any order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, format_string, lit

from growthlens.sources.file_sets import FileSet, split_into_ranges
from growthlens.sources.task_files import open_file

# The CRC-32 generator polynomial and x^8, both in reflected form (constant term in bit 31).
_CRC32_POLYNOMIAL = 0xEDB88320
_BYTE_SHIFT_POLYNOMIAL = 1 << 23

_READ_BYTES = 8 << 20


def file_checksums(files: FileSet) -> DataFrame:
    """Return the `path`, `size` and `crc32` (eight hex digits) of each file's raw bytes, including empty files."""

    def checksum_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_crcs = pa.array(
                [compute_partial_crc(**byte_range) for byte_range in batch.to_pylist()],
                pa.int64(),
            )
            yield batch.select(["path", "size"]).append_column("share", partial_crcs)

    ranges_df = split_into_ranges(
        files.rows.select("path", "size"), lit(files.task_bytes)
    )
    partial_crcs_df = files.deal_ranges(ranges_df).mapInArrow(
        checksum_ranges, "path string, size long, share long"
    )
    crc32 = format_string("%08x", bit_xor("share")).alias("crc32")
    defaults_df = files.listed.withColumns({"size": lit(0), "share": lit(0)})
    return (
        partial_crcs_df.unionByName(defaults_df)
        .groupBy("path")
        .agg(F.max("size").alias("size"), crc32)
    )


def compute_partial_crc(path: str, size: int, start: int, stop: int) -> int:
    """Return the contribution of bytes `start:stop` to the file's CRC. The file must still have its listed `size`."""
    crc = 0
    with open_file(path) as file:
        if file.size() != size:
            raise OSError(
                f"{path} is still being written: it had {size:,} bytes and now has {file.size():,}."
            )
        for offset in range(start, stop, _READ_BYTES):
            crc = zlib.crc32(file.read_at(min(_READ_BYTES, stop - offset), offset), crc)
    power = _BYTE_SHIFT_POLYNOMIAL
    exponent = size - stop
    while exponent:
        crc = _multiply_polynomials(crc, power) if exponent % 2 else crc
        power = _multiply_polynomials(power, power)
        exponent = exponent // 2
    return crc


def _multiply_polynomials(left: int, right: int) -> int:
    """Multiply two polynomials modulo `_CRC32_POLYNOMIAL` using Horner's rule."""
    product = 0
    for bit in range(32):
        product = (
            (product >> 1)
            ^ (_CRC32_POLYNOMIAL * (product & 1))
            ^ (right * (left >> bit & 1))
        )
    return product
