"""Tests for nearest neighbour search against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from growthlens.llm import queries
from growthlens.llm.neighbours import (
    build_index,
    measure_recall,
    nearest_neighbours,
    plan_probes,
)
from growthlens.llm.router import partition_graph, build_knn_graph
from tests.llm.corpora import sample_table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.standard_normal((40, 16))[
        np.arange(n_rows) % 40
    ] + 0.3 * rng.standard_normal((n_rows, 16))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def compute_recall(results, vectors: np.ndarray, k: int) -> float:
    """Return recall@k for `results` and assert that their scores are exact. IDs are row indices into `vectors`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for row in results:
        scores = unit_vectors @ unit_vectors[row.query_id]
        assert row.vec_id != row.query_id and row.score == pytest.approx(
            scores[row.vec_id], abs=1e-12
        )
        hits += scores[row.vec_id] >= np.sort(scores)[-k - 1]
    return hits / len(results)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    unit_vectors = make_clustered_vectors(2_000).astype(np.float32)
    graph = build_knn_graph(unit_vectors)
    partition_ids = partition_graph(unit_vectors, graph, 10, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 210
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_clustered_vectors_need_few_probes(spark):
    vectors = make_clustered_vectors(3_000)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = build_index(df, sample_rows=1_000, block_rows=50)
    query_df = df.filter(col("vec_id") % 7 == 0)
    recall_curve = measure_recall(index, query_df, k=5)
    leaf_sizes = [leaf.size for leaf in index.leaves.collect()]
    assert (
        sum(leaf_sizes) == 3_000
        and len(leaf_sizes) > 20
        and recall_curve[:3][-1] > 0.95
        and recall_curve[-1] == 1
    )
    results = nearest_neighbours(index, query_df, k=5, probes=3).collect()
    assert (
        len(results) == 5 * query_df.count()
        and compute_recall(results, vectors, 5) > 0.95
    )


def test_10x_rows_increases_tree_depth_with_stable_candidate_count(spark):
    def measure_search(n_rows: int) -> tuple[int, float]:
        rng = np.random.default_rng(1)
        ids = np.arange(n_rows)
        vectors = rng.standard_normal((n_rows // 10, 4))[
            ids // 10
        ] + 0.005 * rng.standard_normal((n_rows, 4))
        df = spark.createDataFrame(
            pa.table({"vec_id": ids, "embedding": vectors.tolist()})
        )
        index = build_index(df, leaf_rows=100, fan_out=16)
        query_df = df.filter(col("vec_id") % 101 == 0)
        probes = int(np.searchsorted(measure_recall(index, query_df, k=5), 0.93)) + 1
        assert (
            compute_recall(
                nearest_neighbours(index, query_df, k=5, probes=probes).collect(),
                vectors,
                5,
            )
            >= 0.9
        )
        probe_plan = plan_probes(index, query_df, k=5, probes=probes)
        return (
            len(index.levels),
            probe_plan.agg(F.sum("size") / count_distinct("vec_id")).first()[0],
        )

    (small_depth, small_candidates), (large_depth, large_candidates) = measure_search(
        1_500
    ), measure_search(15_000)
    assert small_depth < large_depth and large_candidates < 1.5 * small_candidates


def test_embeddings_only_match_within_the_same_dimension(spark):
    rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, [2.0, 0.0, 0.0]),
        (5, [1.0]),
    ]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    results = nearest_neighbours(build_index(df), df, k=1, probes=1).collect()
    assert {row.query_id: row.vec_id for row in results} == {
        0: 4,
        1: 3,
        2: 3,
        3: 1,
        4: 0,
    }


def test_heavily_duplicated_vector_breaks_ties_by_id(spark):
    vectors = make_clustered_vectors(900)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result_df = nearest_neighbours(
        build_index(df, block_rows=40), df.filter(col("vec_id").isin(3, 600)), k=3
    )
    assert [row.vec_id for row in result_df.orderBy("query_id", "rank").collect()] == [
        0,
        6,
        9,
        0,
        3,
        6,
    ]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (1, [3e-300, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    )
    df = with_conflicting_columns(df, "partition", "score", "rank", "block")
    results = (
        nearest_neighbours(build_index(df), df, k=5)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert len(results) == 12
    assert results[:3] == [
        (0, 1, 1, 1.0),
        (0, 2, 2, pytest.approx(math.sqrt(0.5))),
        (0, 3, 3, -1.0),
    ]


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    single_df = spark.createDataFrame([(0, [1.0])], VECTORS_SCHEMA)
    for df, query_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert nearest_neighbours(build_index(df), query_df, k=5).collect() == []


def test_recall_on_sample_data(spark, large_source):
    rows = sample_table(spark, "embeddings", "sf0.1").orderBy("vec_id").collect()
    results = queries.similar_embeddings(spark, large_source).collect()
    assert sorted(row[:2] for row in results) == [
        (row.vec_id, rank) for row in rows[::50] for rank in range(1, 6)
    ]
    assert compute_recall(results, np.array([row.embedding for row in rows]), 5) >= 0.9
