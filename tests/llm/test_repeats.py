"""Tests for suffix arrays and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from growthlens.llm import queries, repeats, window_sieve
from growthlens.llm.anchors import find_anchor_runs
from growthlens.llm.arrays import lengths_to_bounds
from growthlens.llm.repeats import cut_repeats, remove_repeats
from growthlens.llm.suffix_array import permuted_common_prefixes, suffix_array
from growthlens.runtime import session_override
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_table,
    with_conflicting_columns,
)


def reference_deduplication(rows, window: int) -> dict:
    """Return each document's removed spans and retained bytes, checking every window against all earlier ones."""
    seen, results = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                removal_mask[offset : offset + window] = b"\1" * window
            seen.add(data[offset : offset + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def collect_results(df) -> dict:
    return {
        row.doc_id: (list(map(tuple, row.removed_spans)), row.kept)
        for row in df.collect()
    }


def assert_sorts_suffixes(data: bytes) -> None:
    text = np.frombuffer(data, np.uint8)
    suffixes = suffix_array(text)
    assert suffixes.tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffixes, [len(data), *suffixes])
    ]
    assert permuted_common_prefixes(text, suffixes)[suffixes].tolist() == expected_lcp


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(strategies.sampled_from(b"\0ab\xff"), max_size=60),
    strategies.integers(1, 4),
)
def test_suffix_array_on_short_texts(symbols, n_repeats):
    assert_sorts_suffixes(bytes(symbols) * n_repeats)


def test_suffix_array_with_deep_recursion():
    shorter, longer = b"a", b"ab"
    while len(longer) < 2_000:
        shorter, longer = longer, longer + shorter
    for data in (longer, b"z" * 1_500, random_text(random.Random(0), 500).encode() * 2):
        assert_sorts_suffixes(data)


def test_suffix_array_with_alphabet_wider_than_16_bits():
    text = np.random.default_rng(0).integers(0, 70_000, 200_000)
    padded = np.append(text, [-1] * 3)
    assert (
        suffix_array(text)
        == np.lexsort([padded[i : i + len(text)] for i in (3, 2, 1, 0)])
    ).all()


@pytest.mark.parametrize(("window", "gram"), [(12, 3), (20, 9), (20, 20)])
def test_identical_windows_share_an_anchor(window, gram):
    rng = random.Random(window)
    texts = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, 5, window, 70_000, 300)
    ] + [b"a" * 90, b"abc" * 40]
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = lengths_to_bounds(list(map(len, texts)))
    anchors, covered = {}, []
    for row, start, n_windows, anchor, n_grams in zip(
        *find_anchor_runs(data, bounds, window, gram)
    ):
        windows = {texts[row][i : i + window] for i in range(start, start + n_windows)}
        assert len(windows) == n_windows or n_grams > 1
        assert all(
            anchors.setdefault(window_bytes, anchor) == anchor
            for window_bytes in windows
        )
        covered += [(row, i) for i in range(start, start + n_windows)]
    assert covered == [
        (row, i)
        for row, text in enumerate(texts)
        for i in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 1_500], ids=["whole owners", "split owners"]
)
def test_repeats_match_brute_force(spark, shard_bytes):
    rng = random.Random(1)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "é" * 400,
        "abc" * 90,
        long_text,
        long_text[20_000:45_000] + passage,
    ]
    for _ in range(120):
        start = rng.randrange(200)
        texts.append(
            random_text(rng, rng.randrange(3), "ab")
            + passage[start : start + rng.randint(60, 200)]
            + random_text(rng, 9)
        )
    rows = list(enumerate(rng.sample(texts, len(texts)), -5))
    result_df = cut_repeats(
        documents(spark, rng.sample(rows, len(rows))), shard_bytes=shard_bytes
    )
    assert collect_results(result_df) == reference_deduplication(rows, 100)


def test_heavy_duplication_is_resolved_in_rounds_with_decreasing_chunk_counts(
    spark, monkeypatch
):
    passage = random_text(random.Random(6), 40, "abcdefgh")[:130]
    original_compare = repeats._compare_pieces
    chunk_counts = []

    def compare_spy(chunks, *args):
        chunk_counts.append(chunks.count())
        return original_compare(chunks, *args)

    monkeypatch.setattr(repeats, "_compare_pieces", compare_spy)
    docs = spark.range(6_000).select(
        col("id").alias("doc_id"), lit(passage).alias("text")
    )
    assert remove_repeats(docs, shard_bytes=4_096).collect() == [(0, passage)]
    assert len(chunk_counts) >= 3 and all(
        curr < prev / 2 for prev, curr in zip(chunk_counts, chunk_counts[1:])
    )


def test_sieve_emits_each_duplicate_window_once_across_buckets_and_batches(
    spark, monkeypatch
):
    rng = random.Random(7)
    positions_by_window = defaultdict(list)
    chunks = [
        b"a" * 40,
        *(bytes(rng.choices(b"ab", k=rng.randint(12, 40))) for _ in range(150)),
    ]
    for chunk_id, data in enumerate(chunks):
        for offset in range(len(data) - 11):
            positions_by_window[data[offset : offset + 12]].append((chunk_id, offset))
    monkeypatch.setattr(window_sieve, "_WINDOWS_PER_BUCKET", 200)
    df = spark.createDataFrame(list(enumerate(chunks)), "piece long, bytes binary")
    with session_override(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        results = window_sieve.find_duplicate_runs(
            df, window=12, block=16, seed=1
        ).collect()
    runs = [(row.piece, run) for row in results for run in row.runs]
    owners = [
        ((chunk_id, run.start + i), run.owner)
        for chunk_id, run in runs
        for i in range(run.n_windows)
    ]
    duplicate_groups = [
        group for group in positions_by_window.values() if len(group) > 1
    ]
    assert sorted(pos for pos, _ in owners) == sorted(
        pos for group in duplicate_groups for pos in group
    )
    assert {len(set(map(dict(owners).get, group))) for group in duplicate_groups} == {1}


def test_deduplicates_megabyte_scale_periodic_text(spark):
    result_df = cut_repeats(
        documents(
            spark, [(1, "a" * 1_500_000), (2, "ab" * 300_000), (3, "b" + "a" * 100)]
        )
    )
    assert collect_results(result_df) == {
        1: ([(1, 1_500_000)], b"a"),
        2: ([(2, 600_000)], b"ab"),
        3: ([(1, 101)], b"b"),
    }


def test_short_windows_on_binary_alphabet_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    assert collect_results(
        cut_repeats(documents(spark, rows), min_bytes=14, shard_bytes=300)
    ) == reference_deduplication(rows, 14)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = random_text(random.Random(3), 40)
    other_text = random_text(random.Random(4), 40)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, f"{other_text} a"),
        (2, f"{other_text} b"),
        (3, None),
    ]
    results = cut_repeats(
        with_conflicting_columns(
            documents(spark, rows), "doc", "variant", "start", "spans", "kept"
        )
    ).collect()
    expected_sizes = [
        (None, 0),
        *[(1, len(text.encode()))] * 2,
        (2, 1),
        (2, len(other_text.encode()) + 2),
        (3, 0),
    ]
    assert sorted(((row.doc_id, len(row.kept)) for row in results), key=repr) == sorted(
        expected_sizes, key=repr
    )
    assert {(row.doc, row.variant, row.start, row.spans) for row in results} == {
        ("mine",) * 4
    }
    assert cut_repeats(documents(spark, [])).collect() == []


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = random_text(random.Random(5), 40)
    # "é" and "è" share a UTF-8 lead byte, so the duplicate span ends mid-character.
    rows = [
        (1, f"{passage}é"),
        (2, f"Start {passage}è end"),
        (3, f"{passage} "),
        (4, None),
        (5, ""),
    ]
    results = (
        remove_repeats(
            with_conflicting_columns(documents(spark, rows), "kept", "removed_spans")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert results == [
        (*row, "mine", "mine") for row in [rows[0], (2, "Start  end"), *rows[3:]]
    ]


def test_report_matches_reference_on_sample_data(spark, small_source):
    rows = (
        sample_table(spark, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (doc_id, text), (spans, retained) in zip(
            rows, reference_deduplication(rows, 100).values()
        )
    ]
    assert sorted(queries.repeated_bytes(spark, small_source).collect()) == expected
