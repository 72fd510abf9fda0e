"""Tests for uniform shuffling into exactly sized shards."""

import math
import os
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from growthlens.llm import sharding
from growthlens.llm.arrays import lengths_to_bounds
from growthlens.llm.hypergeometric import (
    CommunicationMatrix,
    sample_multivariate_hypergeometric,
)
from growthlens.llm.queries import shuffled_shards
from growthlens.llm.sharding import read_shards, write_shards
from growthlens.runtime import session_override
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sample_table,
    with_conflicting_columns,
)
from tests.measures import physical_plan


def chi_square(observed: Counter, probabilities: dict) -> float:
    total = sum(observed.values())
    assert observed.keys() <= probabilities.keys()
    return sum(
        (observed[outcome] - total * p) ** 2 / (total * p)
        for outcome, p in probabilities.items()
    )


def assert_exact_shards(rows: list, n_shards: int) -> None:
    sizes = [
        len(rows) // n_shards + (shard < len(rows) % n_shards)
        for shard in range(n_shards)
    ]
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    group_sizes = np.array([2, 3, 4])
    observed = Counter(
        tuple(sample_multivariate_hypergeometric(rng, group_sizes, 4))
        for _ in range(20_000)
    )
    outcomes = [(a, b, 4 - a - b) for a in range(3) for b in range(4) if a + b <= 4]
    probabilities = {
        outcome: math.prod(map(math.comb, group_sizes, outcome)) / math.comb(9, 4)
        for outcome in outcomes
    }
    assert chi_square(observed, probabilities) < 30


def test_separately_sampled_matrix_rows_have_exact_marginals_at_trillion_scale():
    sizes = np.array([0, 3 * 10**12, 5, 0, 10**12 - 5, 7, 0])
    block_sizes = np.array([10**12 + 7, 0, *[10**12] * 3])
    matrix = np.array(
        [
            CommunicationMatrix(lengths_to_bounds(sizes), block_sizes, 1).row(row)
            for row in range(len(sizes))
        ]
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == sizes).all()
        and (matrix.sum(axis=0) == block_sizes).all()
    )
    assert 0 < abs(matrix[1, 2] - 75 * 10**10) < 10**7


def test_block_assignments_are_uniformly_distributed():
    matrices = (
        CommunicationMatrix(lengths_to_bounds([2, 0, 1, 2]), np.array([2, 2, 1]), seed)
        for seed in range(3_000)
    )
    observed = Counter(
        tuple(np.concatenate([matrix.destinations(row) for row in range(4)]))
        for matrix in matrices
    )
    assert (
        len(observed) == 30
        and chi_square(observed, dict.fromkeys(observed, 1 / 30)) < 60
    )


def test_sorted_input_is_shuffled_into_files_with_bounded_slot_ranges(spark, tmp_path):
    skewed_df = spark.range(0, 7_000, 1, 1).union(spark.range(7_000, 20_003, 1, 6))
    with session_override(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "500"):
        rows = write_shards(
            skewed_df, str(tmp_path / "out"), n_shards=3, block_rows=1_000
        ).collect()
    assert_exact_shards(rows, 3)
    order = np.array(
        [row.id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    )
    assert (np.sort(order) == np.arange(20_003)).all()
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.03
    assert (
        abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.03
        and abs((np.diff(order) > 0).mean() - 0.5) < 0.01
    )
    file_slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in sorted(tmp_path.glob("out/shard=2/*.parquet"))
    ]
    assert (
        sum(file_slots, []) == list(range(6_667)) and max(map(len, file_slots)) <= 1_000
    )


def test_seed_determines_order_with_or_without_staging_copy(spark, tmp_path):
    def shuffle_rows(name: str, **kwargs) -> list:
        return sorted(
            write_shards(
                spark.range(0, 200, 1, 3), str(tmp_path / name), n_shards=2, **kwargs
            ).collect()
        )

    assert (
        shuffle_rows("copied", seed=1)
        == shuffle_rows("direct", seed=1, is_scan=True)
        != shuffle_rows("other", seed=-2, is_scan=True)
    )


def test_plan_has_one_exchange_and_passes_no_text_to_python_udf(
    spark, tmp_path, monkeypatch, capsys
):
    original = sharding.stored
    monkeypatch.setattr(
        sharding,
        "stored",
        lambda df, *args, **kwargs: df.explain() or original(df, *args, **kwargs),
    )
    write_shards(
        sample_table(spark, "documents"),
        str(tmp_path / "out"),
        n_shards=2,
        is_scan=True,
    )
    plan = capsys.readouterr().out
    (udf_node,) = (line for line in plan.splitlines() if "ArrowEvalPython" in line)
    assert plan.count("Exchange") == 1 and "text" not in udf_node


@pytest.mark.parametrize("counted", [[4, 6], [5, 5, 1], [5]])
def test_job_fails_if_partitions_change_after_counting(
    spark, tmp_path, monkeypatch, counted
):
    monkeypatch.setattr(
        sharding, "_partition_bounds", lambda *_: lengths_to_bounds(counted)
    )
    with pytest.raises(Exception, match="no plain scan"):
        write_shards(
            spark.range(0, 10, 1, 2), str(tmp_path / "out"), n_shards=2, is_scan=True
        )
    with pytest.raises(FileNotFoundError, match="no finished shards"):
        read_shards(spark, str(tmp_path / "out"))


def test_edge_case_and_duplicate_rows_are_preserved_and_evenly_sharded(spark, tmp_path):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (50, "long " * 500_000),
        *[(7, "copy")] * 90,
    ]
    docs = with_conflicting_columns(
        documents(spark, input_rows), "shard", "slot", "origin", "block", "a.b"
    ).withColumn("no", lit(1))
    rows = write_shards(docs, str(tmp_path / "out"), n_shards=4).collect()
    assert_exact_shards(rows, 4)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert {(row.origin, row.block, row["a.b"]) for row in rows} == {("mine",) * 3}


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    rows = write_shards(
        documents(spark, enumerate("abc"[:n_rows])), str(tmp_path / "out"), n_shards=8
    ).collect()
    assert len(rows) == n_rows and sorted(
        read_shards(spark, str(tmp_path / "out")).collect()
    ) == sorted(rows)
    assert_exact_shards(rows, 8)


def test_report_includes_size_and_checksum_for_every_document(spark):
    rows = shuffled_shards(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ).collect()
    assert_exact_shards(rows, 8)
    texts = {
        row.doc_id: (row.text or "").encode()
        for row in sample_table(spark, "documents").collect()
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == expected


def test_long_texts_get_smaller_blocks(spark, tmp_path):
    rng = np.random.default_rng(0)
    docs = documents(
        spark, [(doc_id, rng.bytes(20_000).hex()) for doc_id in range(100)]
    )
    assert_exact_shards(
        write_shards(
            docs, str(tmp_path / "out"), n_shards=1, block_bytes=110_000
        ).collect(),
        1,
    )
    assert (
        3
        <= max(
            pq.read_metadata(file).num_rows for file in tmp_path.glob("out/*/*.parquet")
        )
        <= 5
    )


def test_read_resumes_with_different_reader_count_and_detects_missing_block(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    written = write_shards(
        spark.range(0, 1_003, 1, 3), output_dir, n_shards=6, is_scan=True
    ).collect()
    remaining = [
        read_shards(spark, output_dir, reader=reader, n_readers=3, consumed=700)
        for reader in range(3)
    ]
    assert "GreaterThanOrEqual(slot,116)" in physical_plan(
        remaining[0]
    ) and "PartitionFilters: [" in physical_plan(remaining[0])
    remaining = [df.collect() for df in remaining]
    assert sorted(sum(remaining, [])) == sorted(
        sorted(written, key=lambda row: (row.slot, row.shard))[700:]
    )
    assert list(map(len, remaining)) == [101] * 3

    missing_file = min(tmp_path.glob("out/shard=4/*.parquet")).name
    incomplete_dir = shutil.copytree(
        output_dir, str(tmp_path / "copy"), ignore=shutil.ignore_patterns(missing_file)
    )
    assert read_shards(spark, incomplete_dir, reader=1, n_readers=2).count() == 501
    with pytest.raises(ValueError, match="rows instead of 502"):
        read_shards(spark, incomplete_dir, reader=0, n_readers=2)
