"""Vectorized feature hashing of word n-grams over a batch of texts.

The texts are concatenated with a sentinel after each, and a single regular expression finds all words
and sentinels. A binary search over the sentinel positions maps each word to its document, and n-grams
that would span two documents are masked out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa

from growthlens.llm.arrays import (
    slice_by_size,
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
)

# After A-Z are lowercased, this byte cannot appear in any text or word.
_SENTINEL = b"X"
_TOKEN_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+|" + _SENTINEL)
_SEPARATOR_PATTERN = re.compile(rb"[^0-9a-z\x80-\xff]|\Z")
# Number of bytes to tokenize at a time, which bounds memory use.
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes space-joined n-grams of 1 to `max_words` words into `n_buckets` buckets using CRC-32.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= 1 << 24:
            raise ValueError(
                "max_words must be at least 1, and n_buckets from 1 to 2**24."
            )

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the feature count per bucket across all `texts`."""
        counts = np.zeros(self.n_buckets, np.int64)
        for _, buckets in self.occurrences(texts):
            counts += np.bincount(buckets, minlength=self.n_buckets)
        return counts

    def totals(
        self, texts: pa.Array, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's feature count and the sum of its features' integer bucket `weights`."""
        n_features, sums = np.zeros((2, len(texts)), np.int64)
        for rows, buckets in self.occurrences(texts):
            n_features += np.bincount(rows, minlength=len(texts))
            sums += np.bincount(rows, weights[buckets], len(texts)).astype(np.int64)
        return n_features, sums

    @property
    def bucket_type(self) -> np.dtype:
        """The smallest little-endian integer dtype that can hold a bucket index."""
        return np.min_scalar_type(self.n_buckets - 1).newbyteorder("<")

    def pack(self, texts: pa.Array) -> pa.Array:
        """Serialize each text's bucket indices into one binary value for `PackedNgrams` to read."""
        packed = [pa.array([], pa.binary())]
        for chunk in slice_by_size(flatten_bytes(texts)[1], _CHUNK_BYTES):
            rows, buckets = map(np.concatenate, zip(*self.occurrences(texts[chunk])))
            buckets_by_row = buckets[np.argsort(rows, kind="stable")].astype(
                self.bucket_type
            )
            packed.append(
                to_binary_array(
                    buckets_by_row,
                    lengths_to_bounds(
                        np.bincount(rows, minlength=chunk.stop - chunk.start)
                    ),
                )
            )
        return pa.concat_arrays(packed)

    def of_words(self, n_words: int) -> int:
        """Return the number of features in a text of `n_words` words."""
        return sum(
            max(0, n_words - extra_words) for extra_words in range(self.max_words)
        )

    def occurrences(
        self, texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row and bucket indices of all features, in chunks. Null texts have no features."""
        first_row, overlap = 0, []
        for chunk_tokens in _tokenize_in_chunks(texts, chunk_bytes):
            tokens = overlap + chunk_tokens
            hashes = np.fromiter(map(crc32, tokens), np.uint32, len(tokens))
            sentinel_idx = [
                i
                for i in np.flatnonzero(hashes == crc32(_SENTINEL)).tolist()
                if tokens[i] == _SENTINEL
            ]
            rows = first_row + np.searchsorted(
                np.array(sentinel_idx, np.int64), np.arange(len(tokens) + 1)
            )
            for length in range(1, min(self.max_words, len(tokens)) + 1):
                if length > 1:
                    # CRC-32 is incremental, so each n-gram's hash extends the hash of its (n-1)-word prefix.
                    prefix_hashes = map(crc32, repeat(b" "), hashes.tolist())
                    hashes = np.fromiter(
                        map(crc32, tokens[length - 1 :], prefix_hashes), np.uint32
                    )
                is_counted = rows[:-length] == rows[length:]
                is_counted[: max(0, len(overlap) - length + 1)] = False
                yield rows[:-length][is_counted], hashes[is_counted] % self.n_buckets
            # Carry over the trailing words, which start n-grams that end in the next chunk.
            overlap_start = max(0, len(tokens) - self.max_words + 1)
            first_row = rows[overlap_start]
            overlap = tokens[overlap_start:]


class PackedNgrams(HashedNgrams):
    """Reads the same features from the serialized output of `pack` instead of raw text."""

    def occurrences(
        self, texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data, bounds = flatten_bytes(texts)
        n_features = np.diff(bounds) // self.bucket_type.itemsize
        for chunk in slice_by_size(bounds, chunk_bytes):
            rows = np.repeat(np.arange(chunk.start, chunk.stop), n_features[chunk])
            yield rows, data[bounds[chunk.start] : bounds[chunk.stop]].view(
                self.bucket_type
            )


def _tokenize_in_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Yield the words of `texts` in chunks of about `chunk_bytes`, with a sentinel after each text."""
    data, bounds = flatten_bytes(texts)
    for chunk in slice_by_size(bounds, chunk_bytes):
        lowercased = np.frombuffer(
            data[bounds[chunk.start] : bounds[chunk.stop]].tobytes().lower(), np.uint8
        )
        text_ends = bounds[chunk.start + 1 : chunk.stop + 1] - bounds[chunk.start]
        joined = np.insert(lowercased, text_ends, ord(_SENTINEL)).tobytes()
        start = 0
        while start < len(joined):
            stop = _SEPARATOR_PATTERN.search(
                joined, start + chunk_bytes + len(text_ends)
            ).start()
            yield _TOKEN_PATTERN.findall(joined, start, stop)
            start = stop
