"""A Parquet table with atomic commits for incremental jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from growthlens.operators.skew import repartition_by_key
from growthlens.runtime import estimated_bytes
from growthlens.sources.publishing import (
    WRITE_COLUMN,
    CommitLog,
    read_parquet,
    write_parquet,
    write_version,
)

# Name of the single partition of an unpartitioned table.
_UNPARTITIONED = ""

# Compaction fully rewrites a keyed table's partitions only once their deltas reach this fraction of the base size.
_REWRITE_FRACTION = 0.25

# Bucketed tables: the partition column, the initial bucket count, and the bucket size that triggers a split.
_BUCKET_COLUMN = "key_bucket"
INITIAL_BUCKETS = 16
BUCKET_BYTES = 128 << 20


class Table:
    """A table whose latest commit lists the data folders of each partition.

    Writes add new files and never modify existing ones, so unaffected partitions cost nothing and a
    failed write is invisible to readers. The partition column must be a non-null date or integer;
    its string value is the partition name. A commit may have a `label`, which lets a restarted job
    detect that its last step was already committed.

    In a table with a `key`, an appended row supersedes any earlier row with the same key, which
    must be in the same partition (merge-on-read). An update therefore writes only changed rows. If
    the table is `bucketed`, it is hash-partitioned by key, so an update also reads only the buckets
    containing its keys. The bucket count grows with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        *,
        key: Sequence[str] = (),
        bucketed: bool = False,
    ):
        if bucketed and (partition_by or not key):
            raise ValueError("A bucketed table has a key and no partition column.")
        self._spark = spark
        self._log = CommitLog(spark, path)
        self.partition_by = self._log.latest.get(
            "partition_by", _BUCKET_COLUMN if bucketed else partition_by
        )
        self.key = list(self._log.latest.get("key") or key)
        self.buckets = (
            self._log.latest.get("buckets", INITIAL_BUCKETS)
            if self.partition_by == _BUCKET_COLUMN
            else 0
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._log.version

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return bool(self._log.latest)

    @property
    def label(self) -> str | None:
        """The label of the latest commit."""
        return self._log.latest.get("label")

    @property
    def partitions(self) -> dict[str, list[str]]:
        """A mapping from each partition name to its data folders."""
        return self._log.latest.get("partitions", {})

    @property
    def last_partitions(self) -> list[str]:
        """The partitions that the latest commit wrote to."""
        return [
            name
            for name, write_dirs in self.partitions.items()
            if self._log.latest["folder"] in write_dirs
        ]

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        if self.buckets:
            return pmod(xxhash64(*self.key), lit(self.buckets)).cast("string")
        return (
            col(self.partition_by).cast("string")
            if self.partition_by
            else lit(_UNPARTITIONED)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of `df` belong to. Only the names are collected to the driver."""
        if not self.partition_by:
            return {_UNPARTITIONED}
        return {row[0] for row in df.select(self.partition_name()).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given `partitions`."""
        selected = self.partitions if partitions is None else partitions
        if not self.key or not self._pieces(selected, slice(1, None)):
            return self._scan(self._pieces(selected))
        base = self._scan(self._pieces(selected, slice(1)))
        changes = self._latest_changes(selected)
        return (
            base.join(changes, self.key, "left_anti")
            .unionByName(changes)
            .select(*base.columns)
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the buckets containing the keys in `keys_df`, or the whole table if it is not bucketed."""
        return self.read(self.partitions_of(keys_df) if self.buckets else None)

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._scan(self._pieces(self.last_partitions, slice(-1, None)))

    def around_last_write(self) -> DataFrame:
        """Read all partitions that the latest commit wrote to, flagging that commit's rows with `is_new`."""
        is_new = col(WRITE_COLUMN) == self._log.latest["folder"].partition("=")[2]
        return self._scan(self._pieces(self.last_partitions), is_new.alias("is_new"))

    def append(self, df: DataFrame, *, label: str | None = None) -> None:
        """Append `df`, first splitting oversized buckets and compacting fragmented partitions."""
        self._split_buckets()
        self.compact()
        self._commit(df, self.partitions, label)

    def replace(
        self,
        df: DataFrame,
        *,
        partitions: Collection[str] | None = None,
        label: str | None = None,
    ) -> None:
        """Overwrite the whole table or the given `partitions` with `df`, clearing those for which it has no rows."""
        replaced = self.partitions if partitions is None else partitions
        self._commit(
            df,
            {
                name: dirs
                for name, dirs in self.partitions.items()
                if name not in replaced
            },
            label,
        )

    def compact(self, max_writes: int = 16) -> None:
        """Compact partitions that are fragmented across more than `max_writes` folders.

        If a keyed table's deltas are small relative to its base data, only the deltas are compacted.
        """
        fragmented = [
            name
            for name, write_dirs in self.partitions.items()
            if len(write_dirs) > max_writes
        ]
        if not fragmented:
            return
        base, deltas = (
            self._scan(self._pieces(fragmented, write_slice))
            for write_slice in (slice(1), slice(1, None))
        )
        if self.key and estimated_bytes(deltas) < _REWRITE_FRACTION * estimated_bytes(
            base
        ):
            retained = self.partitions | {
                name: self.partitions[name][:1] for name in fragmented
            }
            self._commit(self._latest_changes(fragmented), retained, None)
        else:
            self.replace(self.read(fragmented), partitions=fragmented)

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders. A retention job may delete those that no run is still reading or writing."""
        referenced = {
            write_dir
            for write_dirs in self.partitions.values()
            for write_dir in write_dirs
        }
        folder = self._log.folder
        return [
            f"{folder.path}/{name}"
            for name in folder.names(f"{WRITE_COLUMN}=*")
            if name not in referenced
        ]

    def _split_buckets(self) -> None:
        """Rebucket the table once a bucket exceeds `BUCKET_BYTES`, targeting a quarter of that size per bucket.

        Keys are hash-distributed, so the size of any one bucket is representative.
        """
        if not self.buckets or not self.partitions:
            return
        n_buckets = self.buckets
        size = estimated_bytes(
            self._scan(self._pieces([min(self.partitions)], slice(1)))
        )
        if size > BUCKET_BYTES:
            df, self.buckets = self.read(), math.ceil(
                4 * n_buckets * size / BUCKET_BYTES
            )
            try:
                self.replace(df)
            finally:
                self.buckets = self._log.latest["buckets"]

    def _commit(
        self, df: DataFrame, retained: dict[str, list[str]], label: str | None
    ) -> None:
        write_dir = self._log.new_write()
        output_df = (
            df.withColumn(_BUCKET_COLUMN, self.partition_name()) if self.buckets else df
        )
        write_parquet(
            output_df, f"{self._log.folder.path}/{write_dir}", self.partition_by
        )
        written = [_UNPARTITIONED]
        if self.partition_by:
            written = [
                name.partition("=")[2]
                for name in self._log.folder.names(f"{write_dir}/{self.partition_by}=*")
            ]
        self._log.commit(
            {
                "folder": write_dir,
                "label": label,
                "schema": df.schema.toNullable().jsonValue(),
                "partition_by": self.partition_by,
                "key": self.key,
                "buckets": self.buckets,
                "partitions": retained
                | {name: [*retained.get(name, []), write_dir] for name in written},
            }
        )

    def _pieces(
        self, partitions: Collection[str], write_slice: slice = slice(None)
    ) -> list[tuple[str, str]]:
        return [
            (write_dir, name)
            for name in partitions
            for write_dir in self.partitions.get(name, [])[write_slice]
        ]

    def _latest_changes(self, partitions: Collection[str]) -> DataFrame:
        """Return the latest appended row for each key."""
        changes = self._scan(
            self._pieces(partitions, slice(1, None)), col(WRITE_COLUMN)
        )
        row = struct(*changes.drop(WRITE_COLUMN).columns)
        return (
            changes.groupBy(*self.key)
            .agg(max_by(row, write_version()).alias("latest"))
            .select("latest.*")
        )

    def _scan(
        self, segments: Sequence[tuple[str, str]], *extra_cols: Column
    ) -> DataFrame:
        root = self._log.folder.path
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {root}.")
        schema = StructType.fromJson(self._log.latest["schema"])
        paths = [
            f"{root}/{dir_}/{self.partition_by}={name}" if name else f"{root}/{dir_}"
            for dir_, name in segments
        ]
        read_schema = StructType(list(schema)).add(WRITE_COLUMN, "string")
        return read_parquet(self._spark, read_schema, *paths, basePath=root).select(
            *schema.names, *extra_cols
        )


def upsert(
    table: Table, df: DataFrame, key: Sequence[str], *, changed: DataFrame | None = None
) -> None:
    """Upsert `df` into `table` by `key`, rewriting only the affected partitions.

    A key must not move between partitions. Pass `changed`, the keys to replace along with their
    partition column, when some of those keys no longer have any rows. The operation is idempotent.
    """
    if not table.exists:
        table.replace(df)
        return
    changed = df if changed is None else changed
    affected_partitions = table.partitions_of(changed)
    if affected_partitions:
        unchanged = table.read(affected_partitions).join(
            changed.select(*key), list(key), "left_anti"
        )
        table.replace(df.unionByName(unchanged), partitions=affected_partitions)


def insert_if_absent(
    table: Table,
    df: DataFrame,
    key: Sequence[str],
    *,
    label: str,
    also_in: Callable[[Collection[str]], DataFrame | None] = lambda partitions: None,
) -> None:
    """Deduplicate `df` by `key` and insert the rows with new keys; `table.last_written()` then returns them.

    Duplicates share a partition, so only the keys of the affected partitions are read, however late
    a duplicate arrives. One shuffle by key serves both deduplication and the anti-join. `also_in` returns
    rows of those partitions that are stored elsewhere. Retrying with the latest `label` is a no-op.

    No sort precedes the shuffle, and the post-shuffle task count scales with the incoming and existing keys.
    """
    if table.label == label:
        return
    partition_counts = dict(df.groupBy(table.partition_name()).count().collect())
    existing_dfs = (
        table.read(partition_counts) if table.exists else None,
        also_in(partition_counts),
    )
    existing_keys = [
        existing_df.select(*key)
        for existing_df in existing_dfs
        if existing_df is not None
    ]
    n_keys = sum(partition_counts.values()) + sum(
        keys_df.count() for keys_df in existing_keys
    )
    new_rows = repartition_by_key(df, key, n_keys).dropDuplicates(list(key))
    for keys_df in existing_keys:
        new_rows = new_rows.join(keys_df, list(key), "left_anti")
    table.append(new_rows.select(*df.columns), label=label)
