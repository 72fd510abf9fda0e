"""Tests for importance resampling against a per-document reference implementation."""

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthlens.llm.hashed_ngrams import HashedNgrams, PackedNgrams
from growthlens.llm.queries import benchmark_like_documents
from growthlens.llm.resampling import (
    ImportanceModel,
    kl_divergence,
    sample_documents,
    fit_and_sample,
    fit_importance,
    resample,
    add_importance_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_table,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def feature_buckets(text: str | None, features: HashedNgrams) -> list[int]:
    words = split_words(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, features.max_words + 1)
        for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % features.n_buckets for ngram in ngrams]


def reference_sample(
    docs: list,
    targets: list,
    features: HashedNgrams,
    percent: int,
    min_words: int,
    seed: int,
) -> Counter:
    doc_buckets = [feature_buckets(text, features) for _, text in docs]
    raw_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in feature_buckets(text, features)
    )
    n_raw = raw_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    log_ratios = {
        i: math.floor(
            1000
            * math.log(
                (target_counts[i] + 1) * n_raw / ((raw_counts[i] + 1) * n_target)
            )
        )
        for i in raw_counts
    }
    rows = []
    for (doc_id, _), buckets in zip(docs, doc_buckets):
        weight = sum(map(log_ratios.get, buckets)) // max(1, len(buckets))
        id_hash = int(
            sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
                :8
            ],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
    eligible = [
        row for row, (_, text) in zip(rows, docs) if len(split_words(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.text("aX1é \x00.", max_size=20), max_size=8),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_ngrams_are_emitted_exactly_once_and_never_span_documents(
    texts, max_words, chunk_bytes
):
    features = HashedNgrams(max_words, 1_000)
    chunks = features.occurrences(
        pa.array(["skipped", *texts], pa.string())[1:], chunk_bytes
    )
    actual = Counter(
        pair
        for rows, buckets in chunks
        for pair in zip(rows.tolist(), buckets.tolist())
    )
    assert actual == Counter(
        (row, bucket)
        for row, text in enumerate(texts)
        for bucket in feature_buckets(text, features)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.none() | st.text("aX1é \x00.", max_size=20), max_size=8),
    st.integers(1, 3),
    st.sampled_from([1, 256, 257, 65_536, 65_537]),
)
def test_packed_features_round_trip(texts, max_words, n_buckets):
    features = HashedNgrams(max_words, n_buckets)
    packed = features.pack(pa.array(["skipped", *texts], pa.string()))[1:]
    chunks = PackedNgrams(max_words, n_buckets).occurrences(packed, 16)
    actual = Counter(
        pair
        for rows, buckets in chunks
        for pair in zip(rows.tolist(), buckets.tolist())
    )
    assert actual == Counter(
        (row, bucket)
        for row, text in enumerate(texts)
        for bucket in feature_buckets(text, features)
    )


@pytest.mark.parametrize(("max_words", "percent"), [(1, 100), (3, 60), (2, 0)])
def test_sampling_matches_reference_on_edge_cases_and_ties(spark, max_words, percent):
    rng = random.Random(0)
    features = HashedNgrams(max_words, 97)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(rng, 100_000),
                *(random_text(rng, n % 9) for n in range(150)),
            ]
        )
    ]
    rows += [(None, "one two three four"), *[(500, "a row with many copies")] * 80]
    targets = [None, "", random_text(rng, 300, "abc"), "Two spaces"]
    docs = with_conflicting_columns(
        documents(spark, rows),
        "score",
        "rank",
        "weight",
        "position",
        "doc",
        "side",
        "shortfall",
    )
    target_df = documents(spark, enumerate(targets))
    sample_kwargs = {"percent": percent, "min_words": 3, "seed": 5}
    expected = reference_sample(rows, targets, features, **sample_kwargs)
    two_step_df = sample_documents(
        docs, fit_importance(docs, target_df, features), **sample_kwargs
    )
    for sampled_df in (
        two_step_df,
        fit_and_sample(docs, target_df, features, **sample_kwargs),
    ):
        assert Counter(map(tuple, sampled_df.select(*COLUMNS).collect())) == expected


def test_fit_and_sample_reads_each_document_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, [(doc_id, f"word {doc_id}") for doc_id in range(50)])
    sampled_df = fit_and_sample(
        docs.mapInArrow(count_rows, docs.schema), docs, percent=10, min_words=1
    )
    assert (
        sum(row.rank is not None for row in sampled_df.collect()) == 5
        and rows_read.value == 50
    )


def test_resample_favours_target_distribution_and_preserves_row_contents(spark):
    rng = random.Random(1)
    alphabets = ["abc" if doc_id % 5 == 0 else "xyz" for doc_id in range(500)]
    vocabulary = {
        alphabet: random_text(rng, 50, alphabet).split() for alphabet in ("abc", "xyz")
    }
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary[alphabet], k=30)))
        for doc_id, alphabet in enumerate(alphabets)
    ]
    target_df = documents(
        spark, [(0, " ".join(rng.choices(vocabulary["abc"], k=20_000)))]
    )
    sample = resample(
        with_conflicting_columns(documents(spark, rows + rows[:200]), "is_wanted"),
        target_df,
        percent=10,
    ).collect()
    assert 40 <= len(sample) == len(set(sample)) <= 70 and set(sample) <= {
        (*row, "mine") for row in rows
    }
    assert sum(alphabets[row.doc_id] == "abc" for row in sample) >= 0.85 * len(sample)


def test_handles_empty_inputs_and_conflicting_columns(spark):
    empty_df = documents(spark, [])
    single_df = documents(spark, [(1, "word")])
    assert sample_documents(
        empty_df, fit_importance(empty_df, single_df), percent=10
    ).isEmpty()
    assert fit_and_sample(empty_df, single_df, percent=10).isEmpty()
    weighted_df = add_importance_weights(
        with_conflicting_columns(single_df, "weight", "weighed"),
        fit_importance(empty_df, empty_df),
    )
    assert weighted_df.first().asDict() == {
        "doc_id": 1,
        "text": "word",
        "weight": 0,
        "weighed": "mine",
        "n_features": 1,
    }


def test_report_matches_reference_on_sample_data(spark):
    docs = sample_table(spark, "documents", "sf0.01").select("doc_id", "text").collect()
    targets = [row.text for row in sample_table(spark, "benchmark", "sf0.01").collect()]
    report = benchmark_like_documents(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    )
    assert report.dtypes == [(name, "bigint") for name in COLUMNS]
    assert Counter(map(tuple, report.collect())) == reference_sample(
        docs, targets, HashedNgrams(1, 10_000), 10, 20, 2024
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    new_docs = documents(spark, enumerate(["word two", "three", None]))
    model = fit_importance(
        docs, documents(spark, [(0, "word two word")]), HashedNgrams(3, 500)
    )
    model.save(spark, str(tmp_path))
    loaded = ImportanceModel.load(spark, str(tmp_path))
    assert (
        loaded.features == model.features
        and loaded.gains.tolist() == model.gains.tolist()
    )
    assert (
        add_importance_weights(new_docs, loaded).collect()
        == add_importance_weights(new_docs, model).collect()
    )
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_kl_divergence_matches_reference_and_is_lower_for_similar_texts(spark):
    rng = random.Random(0)
    features = HashedNgrams(2, 300)
    targets, similar, dissimilar = (
        [random_text(rng, 200, alphabet) for _ in range(10)]
        for alphabet in ("ab", "ab", "xy")
    )

    def compute_distribution(texts: list) -> list[float]:
        counts = Counter(
            bucket for text in texts for bucket in feature_buckets(text, features)
        )
        return [(counts[bucket] + 1) / (counts.total() + 300) for bucket in range(300)]

    def compute_kl(texts: list, target_texts: list) -> float:
        return kl_divergence(
            documents(spark, enumerate(texts)),
            documents(spark, enumerate(target_texts)),
            features,
        )

    corpus = [*similar, *dissimilar * 3, *EDGE_CASE_TEXTS]
    expected = sum(
        p * math.log(p / q)
        for p, q in zip(compute_distribution(targets), compute_distribution(corpus))
    )
    assert (
        compute_kl(corpus, targets) == pytest.approx(expected)
        and compute_kl(similar, targets) < expected / 2
    )
    assert compute_kl([], []) == 0
