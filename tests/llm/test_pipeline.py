"""Pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from growthlens.llm.vocabulary import TOKEN_ID, tokenizer_file
from tests.llm.corpora import random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_rng = random.Random(0)
CLEAN_TEXTS = {
    doc_id: random_text(_rng, 300, "abcde" if doc_id % 2 else "uvwxé")
    for doc_id in range(20)
}
LONG, PASSAGE, QUESTION, OWN = (
    random_text(_rng, n_words, "abcde") for n_words in (20_000, 60, 12, 50)
)
TEXTS = CLEAN_TEXTS | {
    20: LONG,
    21: f"{PASSAGE}!",
    30: None,
    31: "",
    32: "123 456 ...",
    40: CLEAN_TEXTS[0],
    41: f"{LONG} ab",
    50: f"{OWN}.{PASSAGE}",
    60: f"{random_text(_rng, 40, 'abcde')} {QUESTION.upper()}",
}
EXPECTED_TEXTS = {doc_id: text for doc_id, text in TEXTS.items() if doc_id < 30} | {
    50: f"{OWN}."
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (i, text, ("uu", "aa")[i % 2] if i < 20 else None, None, len(text or ""))
        for i, text in TEXTS.items()
    ]
    docs = spark.createDataFrame(
        [*rows, rows[1], (None, CLEAN_TEXTS[2], None, None, None)], DOCUMENTS_SCHEMA
    )
    conflicting_df = with_conflicting_columns(
        docs,
        "doc",
        "variant",
        "score",
        "fingerprint",
        "kept",
        "items",
        "length",
        "offset",
    )
    conflicting_df.coalesce(2).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, source, tmp_path):
    docs = source_df = spark.read.parquet(f"{source}/documents.parquet")
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{30, 31, 32}, {40, 41, None}, set(), {60}]
    ):
        stage(spark, docs, source).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == source_df.dtypes
        assert {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs.collect()
        } == dropped_ids
    rows = docs.orderBy("doc_id").collect()
    assert [row[:2] for row in rows] == list(EXPECTED_TEXTS.items()) and all(
        row.n_chars == len(row.text) for row in rows
    )
    assert {value for row in rows for value in row[5:]} == {"mine"}


def test_pipeline_packs_only_retained_text_and_cleans_up_intermediate_tables(
    spark, source, scratch_home
):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    token_ids = {}
    for chunk in (
        corpus_pipeline.run(spark, source).orderBy("doc_id", "piece").collect()
    ):
        token_ids.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, TOKEN_ID).tolist()
        )
    assert token_ids == {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in EXPECTED_TEXTS.items()
    }
    assert [path.name.split("-")[0] for path in scratch_home.iterdir()] == [
        "best_fit_packing"
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_and_all_null_rows(spark, source, name, stage):
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), source).collect()
        == []
    )
    expected_count = {"language_id": 0, "simhash_near_dedup": 1}.get(name, 2)
    assert (
        stage(
            spark, spark.createDataFrame([(None,) * 5] * 2, DOCUMENTS_SCHEMA), source
        ).count()
        == expected_count
    )
