"""Tokenize Arrow text columns with the `tokenizers` and `sentencepiece` libraries."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from growthlens.llm.arrays import to_binary_array, lengths_to_bounds, flatten_bytes
from growthlens.llm.frames import get_or_build_cached
from growthlens.llm.seams import CHUNK_CHARS, encode_in_chunks
from growthlens.llm.segments import (
    BATCH_BYTES,
    WORD_DELIMITERS,
    SegmentCache,
    segment_batches,
)

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

# Splitting is enabled for a tokenizer only if it leaves the token ids of these texts unchanged.
_SPLIT_PROBE_TEXTS = (
    "One of the words, and in the end it's 12 345 !",
    "  a  b \n c\n\nd \t e\u00a0 f . . . ",
    "é \u0301x 東京 の 空 <s> 'll ▁ y",
    "end.\nNext;\n\n}\n  x\n",
    " a",
    "a ",
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with each task so that executors need no local copy.

    Texts are encoded without truncation and without BOS, EOS or padding tokens. Null is treated as
    an empty string, and invalid UTF-8 is decoded as U+FFFD.
    """

    content: bytes = field(repr=False)
    is_sentencepiece: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece `.model` file or a `tokenizers` JSON file."""
        return cls(Path(path).read_bytes(), path.endswith(".model"))

    def count(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the token count of each text without retaining the token ids."""
        encoder = _get_encoder(self)
        counts = np.zeros(len(texts), np.int64)
        for batch in segment_batches(
            encoder.prepare(texts), batch_bytes, encoder.cut_before
        ):
            lengths, positions = encoder.lengths(batch.segments)
            counts[batch.rows] += np.add.reduceat(
                lengths.to_numpy()[positions], batch.bounds[:-1], dtype=np.int64
            )
        return counts

    def encode(
        self, texts: pa.Array, end_id: int, batch_bytes: int = BATCH_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets that delimit the texts."""
        encoder = _get_encoder(self)
        counts = np.zeros(len(texts), np.int64)
        parts = [np.empty(0, TOKEN_ID)]
        for batch in segment_batches(
            encoder.prepare(texts), batch_bytes, encoder.cut_before
        ):
            ids, positions = encoder.ids(batch.segments)
            data, bounds = flatten_bytes(ids.take(positions))
            parts.append(data.view(TOKEN_ID))
            counts[batch.rows] += np.diff(bounds[batch.bounds]) // TOKEN_ID.itemsize
        return np.insert(
            np.concatenate(parts), np.cumsum(counts), end_id
        ), lengths_to_bounds(counts + 1)


def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return get_or_build_cached(
        _SentencePieceEncoder if vocabulary.is_sentencepiece else _HuggingFaceEncoder,
        vocabulary.content,
    )


class _Encoder(ABC):
    """A loaded tokenizer with the delimiter bytes it can safely split before and caches of encoded segments."""

    def __init__(self, has_phrases: bool):
        delimiter_sets = () if has_phrases else (WORD_DELIMITERS, b" ")
        self.cut_before = next(filter(self._survives_cutting, delimiter_sets), b"")
        self.lengths = SegmentCache(self._lengths)
        self.ids = SegmentCache(self._ids)

    @abstractmethod
    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each complete text."""

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Preprocess texts before they are split into segments."""
        return texts

    def encode_segments(self, segments: list[str]) -> list[Sequence[int]]:
        """Return the token ids that each segment would have within its full text."""
        return self.encode_texts(segments)

    def _lengths(self, segments: list[str]) -> pa.Array:
        return pa.array(
            [len(ids) for ids in self.encode_segments(segments)], pa.int32()
        )

    def _ids(self, segments: list[str]) -> pa.Array:
        id_lists = pa.array(self.encode_segments(segments), pa.list_(pa.uint32()))
        return to_binary_array(
            id_lists.values.to_numpy().astype(TOKEN_ID), id_lists.offsets.to_numpy()
        )

    def _survives_cutting(self, delimiters: bytes) -> bool:
        (batch,) = segment_batches(
            self.prepare(pa.array(_SPLIT_PROBE_TEXTS)), cut_before=delimiters
        )
        encoded_segments = self.encode_segments(
            batch.segments.cast(pa.string()).to_pylist()
        )
        return sum(encoded_segments, []) == sum(
            self.encode_texts(list(_SPLIT_PROBE_TEXTS)), []
        )


class _HuggingFaceEncoder(_Encoder):
    # The library allocates a lot of memory per text and is fastest when that memory fits in the CPU cache.
    _TEXTS_PER_CALL = 16

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        super().__init__(
            has_phrases=any(
                re.search(r"\s", token.content) or token.rstrip
                for token in added_tokens
            )
        )

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for batch in batched(texts, self._TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def encode_segments(self, segments: list[str]) -> list[Sequence[int]]:
        if max(map(len, segments), default=0) <= CHUNK_CHARS or not isinstance(
            self._tokenizer.model, BPE
        ):
            return self.encode_texts(segments)
        return [encode_in_chunks(self._tokenizer, segment) for segment in segments]


class _SentencePieceEncoder(_Encoder):
    """SentencePiece encoder. The library's dummy prefix space either replaces a segment's leading space or is dropped."""

    _LONG_SEGMENT = 1 << 14

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self._joinable = {
            first + second for piece in pieces for first, second in pairwise(piece)
        }
        super().__init__(
            has_phrases=any(
                re.fullmatch("[^▁]▁|[^\n]\n", pair) for pair in self._joinable
            )
        )

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1) if texts else []

    def prepare(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        return pc.if_else(
            pc.greater(pc.binary_length(texts), 0),
            pc.binary_replace_slice(texts, 0, 0, " "),
            texts,
        )

    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        segment_chunks = [self._cut_further(segment) for segment in segments]
        encoded_segments = self.encode_texts(
            [head.removeprefix(" ") for head, *_ in segment_chunks]
        )
        for ids, (head, *tails) in zip(encoded_segments, segment_chunks):
            if not head.startswith(" "):
                del ids[0]
            for tail in tails:
                # A newline stops the dummy prefix from merging with the tail. Prefix and newline are one token each.
                ids += self._processor.encode(f"\n{tail}")[2:]
        return encoded_segments

    def _cut_further(self, segment: str) -> list[str]:
        """Split a long segment (e.g. in a script without spaces) between characters never adjacent in any token."""
        if len(segment) <= self._LONG_SEGMENT or self.cut_before != WORD_DELIMITERS:
            return [segment]
        escaped = segment.replace(" ", "▁")
        split_points = [0]
        while split_points[-1] < len(segment):
            candidates = range(split_points[-1] + self._LONG_SEGMENT, len(segment))
            split_points.append(
                next(
                    (
                        pos
                        for pos in candidates
                        if escaped[pos - 1 : pos + 1] not in self._joinable
                    ),
                    len(segment),
                )
            )
        return [segment[start:stop] for start, stop in pairwise(split_points)]
