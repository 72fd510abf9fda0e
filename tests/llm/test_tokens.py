"""Tests for token counts, token files and packing, using the tokenizer libraries on unsplit text as the reference."""

from __future__ import annotations

import io
import math
import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from growthlens.llm import queries
from growthlens.llm.packing import (
    SequenceCapacity,
    OpenSequences,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from growthlens.llm.seams import encode_in_chunks
from growthlens.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from growthlens.llm.segments import SegmentCache, segment_batches
from growthlens.llm.token_counts import count_tokens
from growthlens.llm.token_files import (
    read_documents,
    read_token_files,
    write_token_files,
)
from growthlens.llm.vocabulary import TOKEN_ID, Vocabulary, tokenizer_file
from growthlens.runtime import session_override
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_table,
    with_conflicting_columns,
)

PIECES, BYTES, WORDS = map(
    tokenizer_file, ("piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json")
)
FRAGMENTS = [
    *" \n\t'.sa1É\u00a0\u2581\u0301\u3000東",
    "  ",
    " ",
    " ",
    "'ll",
    "<s>",
    "<|endoftext|>",
    "the",
]


def library_encoder(path: str):
    """Return a reference encoder that tokenizes a whole text without splitting or caching."""
    if path == PIECES:
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, TOKEN_ID).tolist()


@pytest.mark.parametrize(
    "path", [PIECES, BYTES, WORDS], ids=["pieces", "bytes", "words"]
)
def test_segmentation_preserves_token_ids(path):
    vocabulary = Vocabulary.load(path)
    encode = library_encoder(path)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        strategies.lists(
            strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=25).map(
                "".join
            )
        )
    )
    def assert_matches_reference(generated_texts):
        texts = [*generated_texts, *EDGE_CASE_TEXTS]
        expected = [encode(text) for text in texts]
        ids, offsets = vocabulary.encode(pa.array(texts), end_id=7, batch_bytes=24)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            [*text_ids, 7] for text_ids in expected
        ]
        assert vocabulary.count(pa.array(texts), batch_bytes=24).tolist() == list(
            map(len, expected)
        )

    assert_matches_reference()


@pytest.mark.parametrize("letters", ["the1é.", "東京の空は青い", "a", "ab\u2581\t"])
def test_encodes_long_text_without_spaces(letters):
    text = "".join(random.Random(0).choices(letters, k=60_000))
    ids, _ = Vocabulary.load(PIECES).encode(pa.array([text]), end_id=7)
    assert ids.tolist() == [*library_encoder(PIECES)(text), 7]


@pytest.mark.parametrize("path", [BYTES, WORDS], ids=["bytes", "words"])
def test_chunked_encoding_matches_whole_text_encoding(path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(path)
    max_chunk_lengths = []

    class TokenizerSpy:
        def encode(self, text: str, **kwargs):
            max_chunk_lengths[-1] = max(max_chunk_lengths[-1], len(text))
            return tokenizer.encode(text, **kwargs)

    alphabets = [
        "東京の空は青い。、",
        "thequickbrown",
        "0123456789",
        "!'s.-=",
        "İΣße\u0301",
        FRAGMENTS,
    ]
    texts = ["".join(rng.choices(letters, k=20_000)) for letters in alphabets]
    units = ["a", "=", "ab", "の", "🙂", " ", "\n", "0", "<|endoftext|>"]
    texts += ["x" + unit * (20_000 // len(unit)) for unit in units]
    texts.append(
        "".join(rng.choice(FRAGMENTS) * rng.randint(1, 900) for _ in range(60))
    )
    # This text has no safe split point: normalisation moves its last combining mark to the front.
    texts.append("e" + "\u0301" * 9_000 + "\u0327")
    for text in texts:
        max_chunk_lengths.append(0)
        assert (
            encode_in_chunks(TokenizerSpy(), text, 3_000).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert max(max_chunk_lengths[:-1]) <= 12_000


@pytest.mark.parametrize("path", [BYTES, WORDS], ids=["bytes", "words"])
def test_encoding_10_mb_without_spaces_uses_under_500_mb(path):
    sentence = "東京の空は青く、大阪の海は広い。"
    script = f"""
import re, pyarrow
from growthlens.llm.vocabulary import Vocabulary
ids, _ = Vocabulary.load({path!r}).encode(pyarrow.array([{sentence!r} * 210_000]), end_id=0)
print(len(ids), re.search(r"VmHWM:\\s*(\\d+)", open("/proc/self/status").read())[1])
"""
    output = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2]
    )
    n_ids, peak_kilobytes = map(int, output.split())
    assert (
        n_ids == 210_000 * len(library_encoder(path)(sentence)) + 1
        and peak_kilobytes < 500_000
    )


def test_skips_segmentation_for_incompatible_tokenizer():
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.normalizer = normalizers.Prepend("> ")
    ids, _ = Vocabulary(tokenizer.to_str().encode(), False).encode(
        pa.array(["one two three"]), end_id=0
    )
    assert ids.tolist() == [*tokenizer.encode("one two three").ids, 0]


def test_splits_long_text_into_evenly_sized_batches():
    texts = ["short", random_text(random.Random(0), 5_000), None, "end"]
    batches = list(segment_batches(pa.array(texts), 1_000))
    parts = [b"".join(batch.segments.to_pylist()) for batch in batches]
    assert b"".join(parts) == "".join(filter(None, texts)).encode()
    assert max(map(len, parts)) <= 1_000 and sum(len(part) < 950 for part in parts) <= 3


def test_segment_cache_is_correct_after_eviction():
    cache = SegmentCache(
        lambda segments: pa.array(map(len, segments), pa.int32(), size=len(segments)),
        200,
    )
    for seed in range(20):
        words = random_text(random.Random(seed), 40, "ab").split()
        values, indices = cache(pa.array(words, pa.binary()))
        assert values.take(indices).to_pylist() == list(map(len, words))


def test_count_tokens_handles_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "a"),
        (3, "a"),
        (4, random_text(random.Random(1), 60_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_tokens", "other")
    encode = library_encoder(PIECES)
    counts_df = count_tokens(docs_df, Vocabulary.load(PIECES), batch_bytes=50_000)
    assert counts_df.collect() == [
        (doc_id, text, len(encode(text)), "mine") for doc_id, text in rows
    ]
    assert count_tokens(documents(spark, []), Vocabulary.load(PIECES)).collect() == []


def test_token_files_round_trip_in_order(spark, tmp_path):
    rng = random.Random(2)
    encode = library_encoder(WORDS)
    target = str(tmp_path / "with space")
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        *((doc_id, random_text(rng, doc_id)) for doc_id in range(100, 200)),
    ]
    rows += [
        (500, random_text(rng, 30_000)),
        (600, "twice"),
        (600, "twice"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "variant", "start", "ids"
    )
    with session_override(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_token_files(
            docs_df,
            target,
            Vocabulary.load(WORDS),
            end_id=1,
            frame_tokens=900,
            file_tokens=4_000,
        )

    stored_rows = read_token_files(spark, target).orderBy("start").collect()
    expected = [[*encode(text), 1] for _, text in rows]
    assert [(row.doc_id, token_ids(row)) for row in stored_rows] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected))
    )
    filtered_rows = (
        read_token_files(spark, target, [0, 150, 600, 9_999]).orderBy("start").collect()
    )
    assert filtered_rows == [row for row in stored_rows if row.doc_id in (0, 150, 600)]

    (tmp_path / "with space" / "tokens-000000-0000-lostattempt.zst").write_bytes(
        b"half a file"
    )
    assert read_token_files(spark, target).count() == len(rows)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, target, Vocabulary.load(WORDS), end_id=1)


def test_decompresses_only_frames_of_requested_documents(spark, tmp_path):
    docs_df = documents(
        spark,
        [(doc_id, random_text(random.Random(doc_id), 200)) for doc_id in range(6)],
    )
    write_token_files(
        docs_df, str(tmp_path), Vocabulary.load(WORDS), end_id=1, frame_tokens=1
    )
    (file,) = tmp_path.glob("*.zst")
    # Deliberately corrupt the first frame.
    corrupted = bytearray(file.read_bytes())
    corrupted[40] ^= 0xFF
    reader = SeekableReader(pa.BufferReader(corrupted))
    assert [
        batch["doc_id"].to_pylist()
        for batch in read_documents(reader, wanted=np.array([2, 5]))
    ] == [[2, 5]]
    with pytest.raises(CorruptFileError):
        list(read_documents(reader, wanted=np.array([0])))
    with pytest.raises(CorruptFileError):
        SeekableReader(pa.BufferReader(corrupted[:-1]))


def test_seekable_file_is_valid_zstandard():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, level=1)
    assert [writer.add_frame(content) for content in (b"first ", b"second")] == [0, 1]
    writer.finish(b"index")
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        stream.getvalue(), read_across_frames=True
    )
    assert zstd_reader.read() == b"first second"
    reader = SeekableReader(pa.BufferReader(stream.getvalue()))
    assert (reader.frame(1), reader.metadata()) == (b"second", b"index")


def test_empty_input_produces_no_files_or_sequences(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), Vocabulary.load(WORDS), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), Vocabulary.load(BYTES), end_id=0)
        ).collect()
        == []
    )


def test_places_piece_in_best_fit_sequence():
    sequences = OpenSequences(SequenceCapacity(tokens=10))
    assert list(map(sequences.place, (8, 6, 5, 4, 2, 1))) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (1, 6),
        (0, 8),
        (2, 5),
    ]


@pytest.mark.parametrize(("weights", "chosen"), [((1, 0, 0), 1), ((0, 0, 1), 0)])
def test_weights_determine_sequence_selection(weights, chosen):
    sequences = OpenSequences(SequenceCapacity(tokens=20, weights=weights))
    assert [sequences.place(length)[0] for length in (15, 9, 8, 2)] == [0, 1, 1, chosen]


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(64), SequenceCapacity(64, 4, 1_024, (1, 0.5, 2))]
)
def test_packing_matches_brute_force_best_fit(spark, capacity):
    rng = random.Random(4)
    pieces = [
        (doc_id, 0, min(64, 1 + int(rng.expovariate(1 / 14)))) for doc_id in range(400)
    ]

    def get_residual_capacity(lengths: list[int]) -> list[Fraction]:
        used = (
            sum(lengths),
            len(lengths),
            sum(min(length**2, capacity.limits[2]) for length in lengths),
        )
        return [
            1 - Fraction(amount, limit) for amount, limit in zip(used, capacity.limits)
        ]

    sequences, expected = [], {}
    for doc_id, _, length in sorted(pieces, key=lambda piece: -piece[2]):
        residuals = {
            i: get_residual_capacity([*lengths, length])
            for i, lengths in enumerate(sequences)
        }
        norms = {
            i: np.dot(capacity.weights, np.square(residual))
            for i, residual in residuals.items()
            if min(residual) >= 0
        }
        best_id = min(norms, key=norms.get, default=len(sequences))
        sequences += [[]] * (best_id == len(sequences))
        expected[doc_id] = best_id, sum(sequences[best_id])
        sequences[best_id].append(length)
    packed_df = pack_pieces(
        spark.createDataFrame(pieces, "doc_id long, piece int, length long"), capacity
    )
    assert {
        row.doc_id: (row.sequence_id, row.offset) for row in packed_df.collect()
    } == expected


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(64),
        SequenceCapacity(64, documents=3),
        SequenceCapacity(64, attention=900),
    ],
)
def test_packing_respects_capacity_and_preserves_tokens(spark, capacity):
    rng = random.Random(3)
    encode = library_encoder(BYTES)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(rng, rng.randint(0, 40)) for _ in range(300)),
                random_text(rng, 5_000),
            ]
        )
    ]
    rows += [
        (None, "no id"),
        (1_000, "twice"),
        (1_000, "twice"),
        (1_001, " a" * 63),
        (1_002, " a" * 127),
    ]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, rows), "piece"),
        Vocabulary.load(BYTES),
        end_id=0,
        max_tokens=64,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "shard"),
        capacity,
        pieces_per_shard=400,
    ).cache()

    expected = []
    for doc_id, text in rows:
        ids = [*encode(text), 0]
        starts = [0, *range((len(ids) - 1) % 64 + 1, len(ids), 64)]
        expected += [
            (doc_id, i, start, ids[start:end])
            for i, (start, end) in enumerate(zip(starts, [*starts[1:], None]))
        ]
    actual = [
        (row.doc_id, row.piece, row.start, token_ids(row))
        for row in packed_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    pieces_by_sequence = defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        pieces_by_sequence[row.sequence_id].append(row)
    for sequence in assemble_sequences(packed_df).collect():
        pieces = pieces_by_sequence[sequence.sequence_id]
        assert [row.offset for row in pieces] == [0, *accumulate(sequence.lengths)][:-1]
        assert token_ids(sequence) == [
            token for row in pieces for token in token_ids(row)
        ]
        assert sum(sequence.lengths) <= 64 and len(pieces) <= capacity.documents
        assert (
            len(pieces) == 1
            or sum(length**2 for length in sequence.lengths) <= capacity.limits[2]
        )
    if capacity == SequenceCapacity(64):
        assert (
            len(pieces_by_sequence)
            <= 1.03 * sum(len(piece[3]) for piece in expected) / 64
        )
    packed_df.unpersist()


def test_duplicate_pieces_are_distributed_across_shards(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 1_500)] * 1_000, "doc_id long, piece int, length long"
    )
    shard_counts = Counter(
        row.sequence_id >> 36
        for row in pack_pieces(pieces_df, pieces_per_shard=100).collect()
    )
    assert len(shard_counts) == 10 and max(shard_counts.values()) < 150


def test_token_queries_on_sample_data(spark, small_source):
    docs = sample_table(spark, "documents").orderBy("doc_id").collect()
    encode_pieces, encode_words, encode_bytes = map(
        library_encoder, (PIECES, WORDS, BYTES)
    )
    counts = [
        (doc.doc_id, len(doc.text.encode()), len(encode_pieces(doc.text)))
        for doc in docs
    ]
    assert sorted(queries.token_counts(spark, small_source).collect()) == [
        (*row, row[2] > 4096) for row in counts
    ]
    checksums = [
        zlib.crc32(np.array([*encode_words(doc.text), 1], TOKEN_ID)) for doc in docs
    ]
    stored_df = queries.token_file_contents(spark, small_source).orderBy("start")
    assert [row.ids_crc32 for row in stored_df.collect()] == checksums
    packed_rows = queries.packed_pieces(spark, small_source).collect()
    n_tokens = sum(len(encode_bytes(doc.text)) + 1 for doc in docs)
    assert sum(row.length for row in packed_rows) == n_tokens
    assert (
        len({row.sequence_id for row in packed_rows}) <= math.ceil(n_tokens / 2048) + 2
    )
