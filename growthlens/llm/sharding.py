"""Shuffle a table uniformly into shards of exact sizes, with one exchange and no global sort.

Each shard is split into blocks of consecutive slots, one per task, so shards can be arbitrarily large.

1. Count the rows in each input partition, without reading any columns.
2. Each partition samples its row of the hypergeometric matrix and randomly assigns rows to blocks to match.
3. A single exchange sends each row to its block.
4. Each block permutes its rows and numbers them.

Every permutation is equally likely. Assignment depends on row position rather than content, so
duplicates and hot sources do not cause skew.
"""

from __future__ import annotations

import json
import math
from contextlib import ExitStack
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from growthlens.functions.numeric import integer_divide
from growthlens.llm.arrays import lengths_to_bounds, run_bounds
from growthlens.llm.frames import temp_column_name, stored, with_arrow_column
from growthlens.llm.hypergeometric import CommunicationMatrix
from growthlens.runtime import estimated_bytes, session_default, temporary_folder
from growthlens.sources.folders import Folder

# `monotonically_increasing_id` stores the row index in this many low bits, and the partition id above them.
_SERIAL_BITS = 33

# Spark's size estimate exceeds this threshold when a table's size is unknown.
_UNKNOWN_BYTES = 1 << 55

# Written last as a commit marker: output without this file is incomplete.
_SUMMARY = "_shards.json"

_UNSTABLE = (
    "The partitions changed between two reads of the rows, so they are no plain scan."
)


def write_shards(
    rows: DataFrame,
    target: str,
    *,
    n_shards: int,
    seed: int = 0,
    block_rows: int = 250_000,
    block_bytes: int = 256 << 20,
    is_scan: bool = False,
) -> DataFrame:
    """Write `rows` in uniformly random order to new `<target>/shard=<n>` folders and return the written data.

    Adds `shard` and `slot`, a contiguous 0-based index within the shard. Shard row counts differ by
    at most one, with larger shards first. Reading a shard's files in name order yields its rows in
    slot order. Each task is limited to `block_rows` rows and to `block_bytes` based on the average
    stored row size, so long texts get smaller blocks. The result is deterministic given the same
    `seed`, input partitions and shuffle settings.

    Retried tasks must see the same rows in the same positions as when they were counted, so the input
    is first materialized to shared storage. Set `is_scan` to skip this copy when the input is a plain
    file scan with no shuffle or nondeterministic step.

    All rows are written, including nulls, empty or very long texts, and duplicates. Existing `shard`
    and `slot` columns are overwritten; all other columns are preserved. Empty input returns no rows.
    If there are fewer rows than shards, the trailing shards are empty.
    """
    if min(n_shards, block_rows, block_bytes) < 1:
        raise ValueError("n_shards, block_rows and block_bytes must be at least 1.")
    spark = rows.sparkSession
    origin = temp_column_name("origin")
    block = temp_column_name("block")
    indexed = rows.drop("shard", "slot").withColumn(
        origin, monotonically_increasing_id()
    )
    with ExitStack() as stack:
        # Pin the partition count, or Spark would re-split the files if an executor is lost between the two reads.
        parallelism = (
            spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
            or spark.sparkContext.defaultParallelism
        )
        stack.enter_context(
            session_default(spark, "spark.sql.files.minPartitionNum", str(parallelism))
        )
        if not is_scan:
            indexed = stored(
                indexed,
                f"{stack.enter_context(temporary_folder(spark, 'unshuffled'))}/rows",
            )
        bounds = _partition_bounds(indexed, origin)
        n_rows = int(bounds[-1])
        n_bytes = estimated_bytes(indexed)
        if 0 < n_bytes < _UNKNOWN_BYTES:
            block_rows = min(block_rows, max(1, block_bytes * n_rows // n_bytes))
        layout = _BlockLayout(
            n_rows,
            n_shards,
            block_rows,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        partitioner = partial(
            _assign_blocks,
            matrix=CommunicationMatrix(bounds, layout.sizes(), seed),
            latest={},
        )
        repartitioned = with_arrow_column(
            indexed, block, partitioner, origin, "int"
        ).repartitionById(len(layout), block)
        shuffle_window = Window.partitionBy("shard", block).orderBy(
            xxhash64(lit(seed), origin), origin
        )
        assigned = repartitioned.withColumn("shard", layout.shard(col(block)))
        assigned = assigned.withColumn(
            "slot",
            layout.first_slot(col(block)) + row_number().over(shuffle_window) - 1,
        )
        shards = stored(assigned.drop(origin, block), target, partition_by="shard")
    if shards.count() != n_rows:
        raise ValueError(_UNSTABLE)
    summary = {
        "n_rows": n_rows,
        "n_shards": n_shards,
        "seed": seed,
        "schema": shards.schema.jsonValue(),
    }
    Folder(spark, target).create_text(_SUMMARY, json.dumps(summary))
    return shards


def read_shards(
    spark: SparkSession,
    folder: str,
    *,
    reader: int = 0,
    n_readers: int = 1,
    consumed: int = 0,
) -> DataFrame:
    """Read the remaining rows in `folder` for `reader`, given the total number `consumed` by all readers.

    The global order is round-robin: slot 0 of every shard, then slot 1, and so on. Shard sizes are
    exact, so this one offset is enough to resume a run with any number of readers. Each reader opens
    only every `n_readers`-th shard and uses Parquet statistics to skip consumed blocks.

    Raises an error if the write is incomplete or the row count has changed since it was written.
    """
    if not 0 <= reader < n_readers or consumed < 0:
        raise ValueError(
            "reader must be from 0 to n_readers - 1, and consumed at least 0."
        )
    if not Folder(spark, folder).exists(_SUMMARY):
        raise FileNotFoundError(f"{folder} holds no finished shards.")
    summary = json.loads(Folder(spark, folder).read_text(_SUMMARY))
    n_rows = summary["n_rows"]
    n_shards = summary["n_shards"]
    shard = col("shard")
    slot = col("slot")
    reader_rows = (
        spark.read.schema(StructType.fromJson(summary["schema"]))
        .parquet(folder)
        .filter(shard % n_readers == reader)
    )
    n_expected = sum(
        len(range(shard_id, n_rows, n_shards))
        for shard_id in range(reader, n_shards, n_readers)
    )
    if (n_actual := reader_rows.count()) != n_expected:
        raise ValueError(
            f"The shards of reader {reader} in {folder} hold {n_actual:,} rows instead of {n_expected:,}."
        )
    return reader_rows.filter(
        (slot >= consumed // n_shards) & (slot * n_shards + shard >= consumed)
    )


class _BlockLayout:
    """Splits rows evenly into shards with the same number of blocks. Earlier shards and blocks get the remainder."""

    def __init__(self, n_rows: int, n_shards: int, block_rows: int, n_tasks: int):
        self._n_rows, self._n_shards = n_rows, n_shards
        max_shard_rows = math.ceil(n_rows / n_shards)
        self._per_shard = max(
            1,
            math.ceil(max_shard_rows / block_rows),
            min(max_shard_rows, math.ceil(n_tasks / n_shards)),
        )

    def __len__(self) -> int:
        return self._n_shards * self._per_shard

    def sizes(self) -> np.ndarray:
        """Return the row count of each block."""
        shard, block_index = np.divmod(np.arange(len(self)), self._per_shard)
        shard_rows = self._n_rows // self._n_shards + (
            shard < self._n_rows % self._n_shards
        )
        return shard_rows // self._per_shard + (
            block_index < shard_rows % self._per_shard
        )

    def shard(self, block: Column) -> Column:
        """Return the id of the shard containing `block`."""
        return integer_divide(block, self._per_shard).cast("int")

    def first_slot(self, block: Column) -> Column:
        """Return the starting row offset of `block` within its shard."""
        has_extra_row = self.shard(block) < self._n_rows % self._n_shards
        shard_rows = has_extra_row.cast("long") + self._n_rows // self._n_shards
        block_index = block % self._per_shard
        return block_index * integer_divide(shard_rows, self._per_shard) + least(
            block_index, shard_rows % self._per_shard
        )


def _partition_bounds(indexed: DataFrame, origin: str) -> np.ndarray:
    """Return cumulative partition row counts. Only one count per partition is collected to the driver."""
    partition_counts = (
        indexed.groupBy(shiftright(origin, _SERIAL_BITS)).count().toArrow()
    )
    partitions, counts = (column.to_numpy() for column in partition_counts.columns)
    sizes = np.zeros(partitions.max(initial=0) + 1, np.int64)
    sizes[partitions] = counts
    return lengths_to_bounds(sizes)


def _assign_blocks(
    origins: pa.Array, matrix: CommunicationMatrix, latest: dict[int, np.ndarray]
) -> pa.Array:
    """Return each row's block id. `latest` caches the current partition's assignments across batches."""
    partitions, row_indices = np.divmod(origins.to_numpy(), 1 << _SERIAL_BITS)
    blocks = np.empty(len(origins), np.int32)
    for start, stop in pairwise(run_bounds(partitions)):
        partition = int(partitions[start])
        if (
            row_indices[start:stop].max()
            >= np.diff(matrix.partition_bounds[partition : partition + 2]).sum()
        ):
            raise ValueError(_UNSTABLE)
        if partition not in latest:
            latest.clear()
            latest[partition] = matrix.destinations(partition)
        blocks[start:stop] = latest[partition][row_indices[start:stop]]
    return pa.array(blocks)
