"""Atomic publishing of job output.

Overwriting a directory in place destroys the old output before the new one exists. Instead, jobs write
to a new subdirectory of their target and then add a small commit file that points to it. Readers see
the previous output until the commit, and a failed run changes nothing. Nothing is deleted;
superseded directories are left to the storage retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substr, substring_index
from pyspark.sql.types import StructType

from growthlens.runtime import run_concurrently, session_default
from growthlens.sources.folders import Folder

# Write directories use Hive-style partition names so that one scan can span several of them.
WRITE_COLUMN = "write"

COMMITS_DIR = "_commits"

# Periodic checkpoints allow finding the latest version without listing every commit.
_CHECKPOINTS_DIR = "_milestones"
COMMITS_PER_MILESTONE = 1_000

# List up to a year of daily partitions on the driver instead of launching a listing job.
DRIVER_LISTING_CONF = ("spark.sql.sources.parallelPartitionDiscovery.threshold", "366")

# Maps a partition column to the sort column within it, enabling data skipping for the most common filter.
_PARTITION_SORT_COLUMNS = {"event_date": "event_name"}


class CommitLog:
    """The versioned commit files of a target. Supports one writer at a time; a stale writer fails to commit."""

    def __init__(self, spark: SparkSession, target: str):
        self.folder = Folder(spark, target)
        self.version = self._latest_version()
        self.latest: dict = (
            json.loads(
                self.folder.read_text(_version_file_path(COMMITS_DIR, self.version))
            )
            if self.version
            else {}
        )

    def new_write(self) -> str:
        """Return a unique subdirectory name for the next version's files."""
        return f"{WRITE_COLUMN}=v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def commit(self, record: dict) -> None:
        """Commit `record` as the next version."""
        self.folder.create_text(
            _version_file_path(COMMITS_DIR, self.version + 1), json.dumps(record)
        )
        self.version += 1
        self.latest = record
        if self.version % COMMITS_PER_MILESTONE == 0:
            self.folder.create_text(
                _version_file_path(_CHECKPOINTS_DIR, self.version), "{}"
            )

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, allowing exponential search from the last checkpoint."""
        if not (checkpoint := self.folder.last_name(f"{_CHECKPOINTS_DIR}/*.json")):
            return int(
                (self.folder.last_name(f"{COMMITS_DIR}/*.json") or "0").removesuffix(
                    ".json"
                )
            )
        version = int(checkpoint.removesuffix(".json"))
        step = 1
        while self.folder.exists(_version_file_path(COMMITS_DIR, version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self.folder.exists(
                _version_file_path(COMMITS_DIR, version + step)
            )
        return version


def _version_file_path(folder: str, version: int) -> str:
    return f"{folder}/{version:012d}.json"


def write_version() -> Column:
    """Return the commit version that wrote each row. The scan must include `WRITE_COLUMN`."""
    return substring_index(substr(WRITE_COLUMN, lit(2)), "-", 1).cast("long")


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a new directory path and commit it as the output of `target` if the block succeeds."""
    log = CommitLog(spark, target)
    write_dir = log.new_write()
    yield f"{log.folder.path}/{write_dir}"
    log.commit({"folder": write_dir})


def is_published(spark: SparkSession, target: str) -> bool:
    """Return whether `target` has any committed output."""
    return bool(CommitLog(spark, target).latest)


def resolve_published_path(spark: SparkSession, target: str) -> str:
    """Return the current output directory of `target`, or `target` itself if it has no commits."""
    log = CommitLog(spark, target)
    return f"{log.folder.path}/{log.latest['folder']}" if log.latest else target


def table_path(folder: str, name: str) -> str:
    """Return the path of the table `name` within `folder`."""
    return f"{folder}/{name}.parquet"


def parallel_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Parallelize even small writes within the block, since their cost depends on file count as much as on size."""
    return session_default(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1KB"
    )


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write `df` to a new directory as Parquet.

    A partitioned write is rebalanced first, which limits the number of files per partition and
    splits skewed partitions across several tasks.
    """
    if not partition_by:
        df.write.parquet(path)
        return
    sort_cols = [
        name
        for name in (partition_by, _PARTITION_SORT_COLUMNS.get(partition_by))
        if name in df.columns
    ]
    with parallel_writes(df.sparkSession):
        df.hint("rebalance", partition_by).sortWithinPartitions(
            *sort_cols
        ).write.partitionBy(partition_by).parquet(path)


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet directories with an explicit schema."""
    with session_default(spark, *DRIVER_LISTING_CONF):
        return spark.read.schema(schema.toNullable()).options(**options).parquet(*paths)


def materialize(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a new directory and read it back, truncating its lineage."""
    write_parquet(df, path, partition_by)
    return read_parquet(df.sparkSession, df.schema, path).select(*df.columns)


def publish_tables(
    spark: SparkSession, target: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically replace the output of `target` with `tables`, and return the materialized DataFrames."""
    with publishing(spark, target) as folder:
        stored_dfs = run_concurrently(
            spark,
            lambda name: materialize(tables[name], table_path(folder, name)),
            tables,
        )
    return dict(zip(tables, stored_dfs, strict=True))


def publish_table(
    df: DataFrame, target: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Atomically replace the output of `target` with one table, and return the materialized DataFrame."""
    with publishing(df.sparkSession, target) as folder:
        return materialize(df, table_path(folder, name), partition_by)


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read the table `name` from the current output of `target`."""
    return spark.read.parquet(table_path(resolve_published_path(spark, target), name))
