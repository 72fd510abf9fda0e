"""Approximate nearest neighbour search by cosine similarity over a tree of learned partitions.

A router, fitted on a bounded sample, assigns each row to its most probable partition. Large partitions
are split recursively with their own routers, so leaf size stays bounded regardless of row count. A
query follows its most probable paths to several leaves, whose rows are reranked by exact cosine
similarity. The number of probes needed depends on the data, so it is calibrated against brute force.

Input rows have an integer `vec_id` and an `embedding`. Each embedding dimension has its own tree, and
a query only matches rows of the same dimension. Rows are skipped if the id is null or the embedding is
null, all zeros or has a null or non-finite component. Rows are deduplicated, and an id with several
embeddings is ranked by its best score. Other columns are ignored. Empty input produces no neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from growthlens.llm.cosines import to_scaled_matrix, l2_normalize, top_k_cosine
from growthlens.llm.frames import stored, id_as_long
from growthlens.llm.router import Router, fit_router
from growthlens.runtime import released_scratch, scratch_folder, ship_package_to_workers

_SAMPLE_ROWS_PER_PARTITION = 16
# A partition with more than this fraction of its parent's distinct vectors is treated as an unsplittable leaf.
_STALLED_SPLIT_RATIO = 0.8
_PROBES_SCHEMA = "query long, node string, cost double, size long, turn int"
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, leaf string"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized index tables: `rows` with their leaf `node`, `leaves` with their `size`, and routers per level.

    A node id is its path in the tree, such as `64/3/17`, where the first component is the embedding dimension.
    """

    rows: DataFrame
    leaves: DataFrame
    levels: list[DataFrame]
    block_rows: int


def build_index(
    vectors: DataFrame,
    *,
    sample_rows: int = 16_384,
    leaf_rows: int = 512,
    fan_out: int = 256,
    block_rows: int = 16_384,
) -> VectorIndex:
    """Build an index that partitions the rows into leaves of up to roughly `leaf_rows` distinct vectors.

    Each router is fitted in one task on a hash-based sample of at most `sample_rows` vectors from its node,
    and has at most `fan_out` partitions. A task processes about `block_rows` rows of a node at a time.
    """
    spark = vectors.sparkSession
    ship_package_to_workers(spark)
    rows = _materialize(
        _filter_valid_vectors(vectors).distinct().withColumn("node", _root_node_id())
    )
    nodes_to_split = _materialize(_compute_node_stats(rows))
    leaves, levels = nodes_to_split.limit(0), []
    while not nodes_to_split.isEmpty():
        folder = scratch_folder(spark, "vector-index")
        with released_scratch(spark):
            routers = _materialize(
                _fit_routers(rows, nodes_to_split, sample_rows, leaf_rows, fan_out)
            )
            routed_rows = _apply_to_block_pairs(
                rows, routers, block_rows, _assign_child_nodes, rows.schema
            )
            rows = stored(
                _exclude_nodes(rows, routers).unionByName(routed_rows), f"{folder}/rows"
            )
            parents = nodes_to_split.select(
                col("node").alias("parent"), col("n_distinct").alias("n_in_parent")
            )
            nodes = (
                _compute_node_stats(rows)
                .withColumn("parent", regexp_extract("node", "^(.*)/", 1))
                .join(parents, "parent")
            )
            nodes = stored(nodes, f"{folder}/nodes")
            children = collect_list(struct("node", "size")).alias("children")
            children_by_parent = (
                nodes.groupBy("parent")
                .agg(children)
                .withColumnRenamed("parent", "node")
            )
            levels.append(
                stored(routers.join(children_by_parent, "node"), f"{folder}/routers")
            )
        is_leaf = ~col("n_distinct").between(
            2 * leaf_rows, _STALLED_SPLIT_RATIO * col("n_in_parent")
        )
        leaves = leaves.union(nodes.filter(is_leaf).select(*leaves.columns))
        nodes_to_split = nodes.filter(~is_leaf).select(*leaves.columns)
    return VectorIndex(rows, leaves.drop("n_distinct"), levels, block_rows)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    *,
    k: int,
    probes: int | None = None,
    recall: float = 0.96,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and exact `score`.

    Self-matches are excluded, and ties go to the smaller id. Each query searches `probes` leaves, or more if they
    hold too few rows. The default is the fewest probes that reach `recall`, as estimated by `measure_recall`.
    """
    if probes is None:
        probes = int(np.searchsorted(measure_recall(index, queries, k=k), recall)) + 1
    probe_plan = plan_probes(index, queries, k=k, probes=probes).drop("size")
    return _rerank(probe_plan, _get_candidates(index, k), k, index.block_rows).select(
        "query_id", "rank", "vec_id", "score"
    )


def plan_probes(
    index: VectorIndex, queries: DataFrame, *, k: int, probes: int
) -> DataFrame:
    """Return one row per query and probed leaf: the query's `vec_id` and `embedding`, the leaf's `node` and `size`."""
    numbered = _assign_query_ids(_filter_valid_vectors(queries).distinct())
    return (
        _beam_search(index, numbered, k, probes)
        .join(numbered, "query")
        .select("vec_id", "embedding", "node", "size")
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, *, k: int, sample_queries: int = 256
) -> np.ndarray:
    """Return a lower bound on recall@k for 1, 2, ... probes, up to the probe count that reaches full recall.

    Ground truth comes from a blockwise brute-force search for at most `sample_queries` of the queries.
    """
    valid_queries = _filter_valid_vectors(queries)
    sample_key = _hash_to_unit_interval("vec_id")
    n_ids = valid_queries.agg(approx_count_distinct("vec_id")).first()[0]
    # Prefilter so that each task does not have to send a full sample of its own.
    candidates = valid_queries.filter(
        sample_key < (2 * sample_queries + 64) / max(1, n_ids)
    ).distinct()
    with released_scratch(queries.sparkSession):
        sample = _assign_query_ids(
            candidates.orderBy(sample_key, "embedding").limit(sample_queries)
        )
        brute_force_inputs = (
            df.withColumn("node", _root_node_id())
            for df in (sample, _get_candidates(index, k))
        )
        ground_truth = _rerank(*brute_force_inputs, k, index.block_rows)
        beam_widths = _beam_search(index, sample, k, 2**31 - 1).join(sample, "query")
        beam_widths = beam_widths.select(
            col("vec_id").alias("query_id"), col("node").alias("leaf"), "turn"
        )
        min_probes = (
            ground_truth.join(beam_widths, ["query_id", "leaf"])
            .groupBy("query_id", "vec_id")
            .min("turn")
            .toArrow()[2]
        )
    return (
        np.cumsum(np.bincount(min_probes.to_numpy())[1:]) / len(min_probes)
        if len(min_probes)
        else np.ones(1)
    )


def _materialize(rows: DataFrame) -> DataFrame:
    return stored(rows, scratch_folder(rows.sparkSession, "vector-search"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(id_as_long(vectors, "vec_id"), "embedding")


def _assign_query_ids(queries: DataFrame) -> DataFrame:
    return _materialize(queries.withColumn("query", monotonically_increasing_id()))


def _root_node_id() -> Column:
    return size("embedding").cast("string")


def _hash_to_unit_interval(column: str) -> Column:
    """Hash `column` to a deterministic value in [0, 1)."""
    return pmod(xxhash64(column), lit(1 << 52)) / (1 << 52)


def _compute_node_stats(rows: DataFrame) -> DataFrame:
    n_distinct = approx_count_distinct(xxhash64("embedding")).alias("n_distinct")
    return rows.groupBy("node").agg(F.count("*").alias("size"), n_distinct)


def _exclude_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    return rows.join(nodes.select("node"), "node", "left_anti")


def _fit_routers(
    rows: DataFrame, nodes: DataFrame, sample_rows: int, leaf_rows: int, fan_out: int
) -> DataFrame:
    """Fit a `router` for each of `nodes`, prefiltering so that each task receives little more than its sample."""

    def fit(group: pa.Table) -> pa.Table:
        sample = group.sort_by("draw")[:sample_rows]
        n_distinct = group["n_distinct"][0].as_py()
        target_partitions = max(
            math.ceil(n_distinct / leaf_rows), math.isqrt(n_distinct) // 2
        )
        n_partitions = max(
            1,
            min(target_partitions, fan_out, len(sample) // _SAMPLE_ROWS_PER_PARTITION),
        )
        router = fit_router(
            l2_normalize(to_scaled_matrix(sample["embedding"])), n_partitions
        )
        return pa.table({"node": group["node"][:1], "router": [router.to_bytes()]})

    hashed = (
        rows.drop("vec_id")
        .join(nodes.drop("size"), "node")
        .withColumn("draw", _hash_to_unit_interval("embedding"))
    )
    candidates = hashed.filter(
        col("draw") < (1.25 * sample_rows + 64) / col("n_distinct")
    ).distinct()
    return candidates.groupBy("node").applyInArrow(fit, "node string, router binary")


def _apply_to_block_pairs(
    left: DataFrame,
    right: DataFrame,
    block_rows: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema,
) -> DataFrame:
    """Split `left` and `right` into bounded-size blocks and apply `func` to every block pair within each `node`."""
    sides = left.select("node", lit(True).alias("is_left")).union(
        right.select("node", lit(False))
    )
    counts = {"n_wave": count_if("is_left"), "n_block": count_if(~col("is_left"))}
    n_blocks = sides.groupBy("node").agg(
        *(ceil(count / block_rows).alias(name) for name, count in counts.items())
    )
    n_blocks = _materialize(n_blocks.filter(least(*counts) > 0))

    def group_by_block_pair(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> GroupedData:
        """Hash each row into one block on its own side and replicate it for every block on the other side."""
        row_hash = xxhash64(*({"vec_id"} & set(df.columns) or {"node"}))
        # Re-alias the columns for each side, or Spark would treat both sides' columns as the same attributes.
        salted = df.join(n_blocks.toDF(*n_blocks.columns), "node").withColumn(
            salt_col, pmod(row_hash, f"n_{salt_col}")
        )
        replicated = salted.withColumn(
            other_salt_col, explode(sequence(lit(0), col(f"n_{other_salt_col}") - 1))
        )
        return replicated.drop(*counts).groupBy("node", "wave", "block")

    def apply_if_nonempty(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            func(left_block, right_block)
            if len(left_block) and len(right_block)
            else pa.table({})
        )

    return (
        group_by_block_pair(left, "wave", "block")
        .cogroup(group_by_block_pair(right, "block", "wave"))
        .applyInArrow(apply_if_nonempty, schema)
    )


def _predict_log_probs(rows: pa.Table, routers: pa.Table) -> np.ndarray:
    return Router.from_bytes(routers["router"][0].as_py()).log_chances(
        l2_normalize(to_scaled_matrix(rows["embedding"]))
    )


def _assign_child_nodes(rows: pa.Table, routers: pa.Table) -> pa.Table:
    log_probs = _predict_log_probs(rows, routers)
    children = pa.array(
        [
            f"{routers['node'][0]}/{partition_id}"
            for partition_id in range(log_probs.shape[1])
        ]
    )
    return rows.select(["vec_id", "embedding"]).append_column(
        "node", children.take(log_probs.argmax(axis=1))
    )


def _beam_search(
    index: VectorIndex, queries: DataFrame, k: int, probes: int
) -> DataFrame:
    """Run a beam search keeping each query's `probes` most probable nodes per level. Returns `_PROBES_SCHEMA` rows.

    `cost` is the negative log probability of a node's path, and `turn` is the minimum beam width that retains it.
    """

    def expand(frontier: pa.Table, routers: pa.Table) -> pa.Table:
        node_ids, sizes = routers["children"][0].values.sort(by="node").flatten()
        partition_ids = [
            int(node_id.rpartition("/")[2]) for node_id in node_ids.to_pylist()
        ]
        costs = (
            frontier["cost"].to_numpy()[:, None]
            - _predict_log_probs(frontier, routers)[:, partition_ids]
        )
        top_children = np.argsort(costs, axis=1, kind="stable")[:, : max(probes, k + 1)]
        row_idx = np.repeat(np.arange(len(frontier)), top_children.shape[1])
        child_idx = top_children.ravel()
        columns = {
            "node": node_ids.take(child_idx),
            "cost": costs[row_idx, child_idx],
            "size": sizes.take(child_idx),
        }
        return pa.table(
            {
                "query": frontier["query"].take(row_idx),
                **columns,
                "turn": frontier["turn"].take(row_idx),
            }
        )

    initial_cols = {
        "node": _root_node_id(),
        "cost": lit(0.0),
        "size": lit(0).cast("long"),
        "turn": lit(1),
    }
    beam = queries.withColumns(initial_cols).drop("vec_id", "embedding")
    cost_window = Window.partitionBy("query").orderBy("cost", "node")
    for routers in index.levels:
        children = _apply_to_block_pairs(
            beam.join(queries, "query"),
            routers,
            index.block_rows,
            expand,
            _PROBES_SCHEMA,
        )
        ranked = children.unionByName(_exclude_nodes(beam, routers)).withColumns(
            {
                "rank": row_number().over(cost_window),
                "rows_before": F.sum("size").over(cost_window) - col("size"),
            }
        )
        top_nodes = ranked.filter((col("rank") <= probes) | (col("rows_before") <= k))
        beam = _materialize(
            top_nodes.withColumn("turn", greatest("turn", "rank")).drop(
                "rank", "rows_before"
            )
        )
    return beam


def _get_candidates(index: VectorIndex, k: int) -> DataFrame:
    """Return the indexed rows with their `leaf`.

    Oversized leaves keep only the k + 1 smallest ids per embedding, since no other duplicate can reach a top k.
    """
    rows = index.rows.withColumn("leaf", col("node"))
    oversized = index.leaves.filter(col("size") > index.block_rows)
    if oversized.isEmpty():
        return rows
    row_num = row_number().over(
        Window.partitionBy("node", "embedding").orderBy("vec_id")
    )
    capped = (
        rows.join(oversized, "node", "left_semi")
        .withColumn("place", row_num)
        .filter(col("place") <= k + 1)
    )
    return _exclude_nodes(rows, oversized).unionByName(capped.drop("place"))


def _rerank(
    probe_plan: DataFrame, rows: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return the top `k` rows by exact cosine similarity in each query's probed nodes, with `rank` and `leaf`."""

    def find_block_top_k(queries: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = queries["vec_id"].to_numpy()
        ids = block["vec_id"].to_numpy()
        top_k = top_k_cosine(
            query_ids,
            to_scaled_matrix(queries["embedding"]),
            ids,
            to_scaled_matrix(block["embedding"]),
            k,
        )
        query_idx, row_idx, scores = map(np.concatenate, zip(*top_k))
        columns = [
            query_ids[query_idx],
            ids[row_idx],
            scores,
            block["leaf"].take(row_idx),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score", "leaf"])

    candidates = _apply_to_block_pairs(
        probe_plan, rows, block_rows, find_block_top_k, _CANDIDATES_SCHEMA
    )
    pairs = candidates.groupBy("query_id", "vec_id")
    best_scores = pairs.agg(
        F.max("score").alias("score"), max_by("leaf", "score").alias("leaf")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.withColumn("rank", rank).filter(col("rank") <= k)
