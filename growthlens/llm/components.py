"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from growthlens.llm.frames import map_batches, stored

LINKS_SCHEMA = "node long, parent long"


def connected_components(
    edges: DataFrame, checkpoint_dir: str, *, links_per_task: int = 250_000
) -> DataFrame:
    """Return each non-root `node` with the root (smallest node) of its component as `parent`.

    `edges` connect a `node` to a smaller `parent`. Each iteration contracts the edges of each task
    into stars, then applies pointer jumping: every edge moves to its parent's smallest parent. This
    avoids skew from high-degree nodes and at least halves the depth of each tree. Iterations are
    materialized under `checkpoint_dir`, which must remain available while the result is in use.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )
        return contract_edges(pairs, 2 * links_per_task)

    for iteration in itertools.count():
        edges = stored(edges, f"{checkpoint_dir}/links-{iteration}")
        grandparents = find_grandparents(
            edges, f"{checkpoint_dir}/grandparents-{iteration}"
        )
        next_edges = edges.join(grandparents, "parent", "left")
        non_root_parents = next_edges.filter(col("grandparent").isNotNull()).select(
            "parent"
        )
        if not non_root_parents.union(
            grandparents.filter(col("rival") > col("grandparent")).select("parent")
        ).count():
            return grandparents.select(
                col("parent").alias("node"), col("grandparent").alias("parent")
            )
        next_edges = next_edges.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        n_tasks = math.ceil(edges.count() / links_per_task)
        edges = map_batches(
            next_edges.repartition(n_tasks, "node").sortWithinPartitions("node"),
            contract_partition,
            LINKS_SCHEMA,
        )


def find_grandparents(edges: DataFrame, path: str) -> DataFrame:
    """Return each node as `parent`, with the minimum (`grandparent`) and maximum (`rival`) of its own parents.

    The result is materialized at `path` because Spark cannot split a skewed join key when the other
    side of the join is an unmaterialized aggregate.
    """
    by_node = edges.groupBy(col("node").alias("parent"))
    return stored(
        by_node.agg(
            F.min("parent").alias("grandparent"), F.max("parent").alias("rival")
        ),
        path,
    )


def contract_edges(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Contract `pairs` into stars with the same connectivity, yielding `LINKS_SCHEMA` batches.

    About `batch_size` pairs are buffered at a time.
    """
    pending, n_pending = [], 0
    for left, right in pairs:
        pending.append(np.stack([left, right]))
        n_pending += len(left)
        if n_pending >= batch_size:
            yield _contract_to_stars(np.hstack(pending))
            pending, n_pending = [], 0
    if n_pending:
        yield _contract_to_stars(np.hstack(pending))


def _contract_to_stars(pairs: np.ndarray) -> pa.RecordBatch:
    """Attach each root to its smallest adjacent root and compress paths, until no edge spans two trees."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "parent": nodes[root[non_roots]]})
