"""Tests for language identification, using held-out documents and a model small enough to verify by hand."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest
import regex
from pyspark.sql.functions import col, translate, when

from growthlens.llm import queries
from growthlens.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    # Two synthetic languages. "kikiki" is a word in aa, though all its n-grams are far more common in bb.
    rows = [
        (1, "Mamo moma, mamo kikiki both " + "moma " * 20, "aa"),
        (2, "kiki kikikiki kiku kiki both " + "kikikiki " * 20, "bb"),
        (3, "zzz", None),
        (None, None, "aa"),
    ]
    return train_language_model(
        with_conflicting_columns(
            spark.createDataFrame(rows, LABELLED_SCHEMA), "feature", "count", "order"
        )
    )


def predict_languages(spark, model, texts) -> list:
    return (
        identify_language(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_known_words_take_precedence_over_ngrams(spark, model):
    predictions = predict_languages(
        spark, model, ["KIKIKI", "kikikikiki", "amomam", "xux", "xox"]
    )
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "aa", "bb", "aa"]


def test_ties_and_texts_without_letters(spark, model):
    predictions = predict_languages(
        spark, model, ["both", "東京", None, "", "12 ... \u0301 🙂"]
    )
    assert [row[2:] for row in predictions] == [
        ("aa", 0.5),
        ("aa", 0.0),
        *[("und", 0.0)] * 3,
    ]
    assert filter_by_language_score(
        documents(spark, enumerate(["both", "東京", "mamo"])), model
    ).collect() == [(2, "mamo")]


def test_long_text_is_not_truncated(spark, model):
    (prediction,) = predict_languages(
        spark, model, ["moma " * 1_300_000 + "kikikiki " * 1_400_000]
    )
    assert prediction[2:] == ("bb", 1.0)


def test_edge_case_rows_are_preserved(spark, model):
    rows = [(None, "mamo"), (1, "kiki"), (1, "kiki"), (2, None), (3, "both")]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "verdict", "accepted"
    )
    assert [row.lang_pred for row in identify_language(docs, model).collect()] == [
        "aa",
        "bb",
        "bb",
        "und",
        "aa",
    ]
    assert (
        filter_by_language_score(docs, model, min_score=0.6).collect()
        == docs.collect()[:3]
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_empty_model_rejects_only_texts_without_letters(spark):
    model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "é"), (2, "1")])
    assert [row[2:] for row in identify_language(docs, model).collect()] == [
        ("und", 0.0)
    ] * 2
    assert filter_by_language_score(docs, model).collect() == [(1, "é")]


def reference_predictions(labelled: list, texts: list) -> tuple[int, list]:
    """Return the reference model's entry count and its `(language, score)` for each text, scored word by word."""

    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())

    def extract_features(word: str, order: int) -> list[str]:
        ngrams = (
            [
                f" {word} "[start : start + order]
                for start in range(len(word) + 3 - order)
            ]
            if order
            else [word]
        )
        return [ngram for ngram in ngrams if ngram != " "]

    counts = defaultdict(Counter)
    for text, lang in set(labelled):
        for order in range(5):
            counts[lang, order].update(
                feature
                for word in tokenize(text)
                for feature in extract_features(word, order)
            )
    totals = {key: counter.total() for key, counter in counts.items()}
    log_probs = {
        key: {feature: math.log(n / totals[key]) for feature, n in counter.items()}
        for key, counter in counts.items()
    }
    floor = min(min(table.values()) for table in log_probs.values()) - 1
    languages = sorted({lang for lang, _ in log_probs})

    def score_word(word: str, lang: str) -> float:
        for order in (0, 4, 3, 2, 1):
            tables = [log_probs[language, order] for language in languages]
            if known_features := [
                feature
                for feature in extract_features(word, order)
                if any(feature in table for table in tables)
            ]:
                return fmean(
                    log_probs[lang, order].get(feature, floor) - floor
                    for feature in known_features
                )
        return 0

    def predict(words: list[str]) -> tuple:
        scores = [
            sum(score_word(word, lang) for word in words) / math.sqrt(len(words))
            for lang in languages
        ]
        return languages[scores.index(max(scores))], any(scores) / sum(
            math.exp(score - max(scores)) for score in scores
        )

    return sum(map(len, log_probs.values())), [
        predict(words) if words else ("und", 0) for words in map(tokenize, texts)
    ]


def test_retains_all_features_and_matches_reference_predictions(spark):
    rng = random.Random(0)
    alphabets = {"aa": "abcdefghij", "bb": "fghijklmné", "cc": "ajnopqrstu"}
    labelled = [
        (random_text(rng, 900, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for _ in range(3)
    ]
    labelled += [
        labelled[0],
        ("f" * 70, "cc"),
        (random_text(rng, 70_000, "vwxyzабвгд"), "dd"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "f" * 70,
        *(random_text(rng, rng.randint(2, 5), "abfgjnoé東") for _ in range(200)),
    ]
    model = train_language_model(
        spark.createDataFrame(labelled, "text string, lang string")
    )
    n_entries, expected = reference_predictions(labelled, texts)
    assert len(model.features) == n_entries
    assert [row[2:] for row in predict_languages(spark, model, texts)] == [
        (lang, pytest.approx(score, abs=1e-4)) for lang, score in expected
    ]


def test_training_sample_is_capped_per_language_and_halved_for_oversized_model(spark):
    word = translate(col("id").cast("string"), "0123456789", "abcdefghij").alias("text")
    docs = spark.range(1_000, 9_000).select(
        word, when(col("id") < 1_003, "rare").otherwise("common").alias("lang")
    )

    def count_words_by_language(**limits: int) -> list[int]:
        features = train_language_model(
            docs, max_order=1, **limits
        ).features.to_pylist()
        return [
            sum(
                entry["order"] == 0 and entry["language"] == lang_index
                for entry in features
            )
            for lang_index in (0, 1)
        ]

    assert count_words_by_language(max_rows=400) == [200, 3]
    assert count_words_by_language(max_rows=400, max_model_bytes=3_000) == [100, 3]
    with pytest.raises(ValueError, match="Even one text"):
        count_words_by_language(max_rows=1, max_model_bytes=10)


def test_held_out_accuracy(spark):
    predictions = queries.document_languages(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    )
    rows = predictions.join(
        sample_table(spark, "documents", "sf0.01").select("doc_id", "lang"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = sample_table(spark, "documents")
    relabelled = docs.withColumn(
        "lang", when(queries.is_held_out(), "xx").otherwise(col("lang"))
    )
    assert "xx" not in queries.train_corpus_language_model(relabelled).languages
