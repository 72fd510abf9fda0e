"""Tests for benchmark decontamination against a brute-force n-gram matching reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, size, spark_partition_id, xxhash64

from growthlens.llm import queries
from growthlens.llm.decontamination import (
    apply_bloom_filter,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows, items, window: int) -> list[tuple]:
    """Return each document's ID, word count, matched word positions and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            for stop in range(start + 1, min(start + window, len(words)) + 1):
                if words[start:stop] in item_ids_by_ngram:
                    hit_positions.update(range(start, stop))
                    matched_ids |= item_ids_by_ngram[words[start:stop]]
        results.append(
            (doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None}))
        )
    return results


@pytest.mark.parametrize(
    "max_broadcast_windows",
    [10_000, 12, 0],
    ids=["hash set", "Bloom filter", "full filter"],
)
def test_hits_match_brute_force(spark, no_broadcast, max_broadcast_windows):
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é", "É", "7", "ab"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [
        *((item_id, make_text(rng.randint(3, 8))) for item_id in range(25)),
        (None, "no id"),
        (30, None),
        (31, "..."),
    ]
    items += [
        items[0],
        (32, items[1][1]),
        (33, "straße"),
        (34, "istanbul"),
        (35, "οδος"),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_text(rng.randint(1, 50)) for _ in range(80)),
                make_text(30_000),
                "NO-ID",
            ]
        )
    ]
    rows += [
        (None, items[2][1]),
        (200, items[3][1]),
        (200, items[3][1]),
        (200, "clean"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "doc", "variant", "words", "at", "items", "n_words"
    )
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA), "length", "window", "doc_id"
    )
    actual = find_contamination(
        docs, benchmark, window_words=4, max_broadcast_windows=max_broadcast_windows
    )
    actual = map(
        tuple, actual.select("doc_id", "n_words", "hit_words", "items").collect()
    )
    assert sorted(actual, key=repr) == sorted(
        reference_contamination(rows, items, 4), key=repr
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcast
):
    df = spark.range(200_000, numPartitions=5).select(
        "id", xxhash64("id").alias("hash")
    )
    filtered = apply_bloom_filter(df, df.filter(col("id") < 5_000), n_words=1_000)
    rows = filtered.select("id", spark_partition_id().alias("task")).collect()
    assert {row.id for row in rows} >= set(range(5_000)) and len(
        rows
    ) < 5_000 + 0.02 * 200_000
    assert all(row.task == row.id // 40_000 for row in rows)


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, "- Keep this. What IS, the answer? Keep that."),
        (2, "What is the question?"),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "hit_words")
    benchmark = spark.createDataFrame([(1, "what is the answer")], ITEMS_SCHEMA)
    assert (
        drop_contaminated(docs, benchmark).orderBy("doc_id").collect()
        == docs.collect()[1:]
    )
    cleaned = remove_contaminated_spans(docs, benchmark).orderBy("doc_id").collect()
    assert cleaned == [(1, "- Keep this. Keep that.", "mine"), *docs.collect()[1:]]


def test_item_ids_of_common_phrase_are_not_materialized_per_document(
    spark, scratch_home
):
    phrase = "'answer the following question with one of the given letters '"
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat({phrase}, 'page', id) AS text"
    )
    benchmark = spark.range(5_000).selectExpr(
        "id AS item_id", f"concat({phrase}, 'item', id) AS text"
    )
    contamination = find_contamination(
        docs, benchmark, describe=lambda items: {"n_items": size(items)}
    )
    assert contamination.groupBy("n_items", size("hit_words")).count().collect() == [
        (5_000, 10, 20_000)
    ]
    assert drop_contaminated(docs, benchmark).isEmpty()
    scratch_tables = [pq.read_table(file) for file in scratch_home.rglob("*.parquet")]
    assert sum(table.nbytes for table in scratch_tables) < 10_000_000


def test_empty_tables(spark):
    docs = documents(spark, [(1, random_text(random.Random(1), 30))])
    benchmark = spark.createDataFrame([(1, "x")], ITEMS_SCHEMA)
    assert [
        row[2:] for row in find_contamination(docs, benchmark.limit(0)).collect()
    ] == [(30, [], [])]
    assert find_contamination(documents(spark, []), benchmark).collect() == []


def test_benchmark_overlap_matches_reference_on_sample_data(spark, small_source):
    rows = sample_table(spark, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(joined_ids.encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in reference_contamination(
            rows, sample_table(spark, "benchmark").collect(), 10
        )
        for joined_ids in [",".join(sorted(map(str, item_ids)))]
    ]
    assert any(row[-1] for row in expected)
    assert sorted(queries.benchmark_overlap(spark, small_source).collect()) == sorted(
        expected
    )
