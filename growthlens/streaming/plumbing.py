"""Helpers for streaming files from an inbox, writing micro-batches to tables and running streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from growthlens.runtime import cached, session_default, session_override
from growthlens.sources.table import Table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Approximate input size per micro-batch when processing a backlog. Each batch commits independently.
BYTES_PER_BATCH = 16 * 2**30

_start_lock = threading.Lock()


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
    max_age_days: int = 36_500,
) -> DataFrame:
    """Stream Parquet files recursively from `inbox`, in micro-batches of about `batch_bytes`.

    The source tracks the name of every file within `max_age_days` of the newest and ignores older
    files. The default is effectively unlimited; lower it when files are known to have recent timestamps.
    """
    limits = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": f"{max_age_days}d"}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **limits)
        .parquet(inbox)
    )


def for_each_batch(
    df: DataFrame, target: str, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each micro-batch and a label that is stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the query ID to keep labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"query {query_id} batch {batch_id}")

    return df.writeStream.option(
        "checkpointLocation", f"{target}/checkpoint"
    ).foreachBatch(process_batch)


def for_each_result(
    aggregated_df: DataFrame,
    target: str,
    handler: Callable[[DataFrame], None],
    mode: str = "update",
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each output of a streaming aggregation, cached for repeated reads."""

    def process_cached_batch(batch_df: DataFrame, label: str) -> None:
        spark = batch_df.sparkSession
        # This coalesce merges no partitions. It drops the sort order, which prevents caching the batch in Spark 4.1.
        unordered_df = batch_df.coalesce(
            int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        # Stateful queries disable AQE. Re-enable it: the stateful operators are already planned and the writes need it.
        with session_override(spark, "spark.sql.adaptive.enabled", "true"), cached(
            unordered_df
        ):
            handler(unordered_df)

    return for_each_batch(aggregated_df, target, process_cached_batch).outputMode(mode)


def upsert_min_max(
    df: DataFrame,
    key: str,
    target: str,
    name: str,
    *,
    greatest: Collection[str] = (),
    derived: Mapping[str, Column],
) -> DataStreamWriter:
    """Return a writer that upserts each column's per-`key` minimum (maximum if in `greatest`) into `<target>/<name>`.

    The table is the only state. Each micro-batch reads the hash buckets containing its keys and appends
    only the changed rows, with their `derived` columns. Reprocessing a batch therefore writes no rows.
    """
    value_cols = df.drop(key).columns

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table = Table(
            batch_df.sparkSession, f"{target}/{name}", key=[key], bucketed=True
        )
        updates = batch_df.groupBy(key).agg(
            *[(F.max if c in greatest else F.min)(c).alias(c) for c in value_cols]
        )
        if not table.exists:
            table.append(updates.withColumns(derived))
            return
        with cached(updates):
            # The semi-join lets Spark broadcast a small batch instead of shuffling the table.
            existing = table.read_around(updates).join(updates, key, "left_semi")
            stored = existing.select(key, struct(*value_cols).alias("stored"))
            merge_exprs = {
                c: (F.greatest if c in greatest else least)(c, f"stored.{c}")
                for c in value_cols
            }
            merged = updates.join(stored, key, "left").withColumns(merge_exprs)
            changed = merged.filter(
                ~struct(*value_cols).eqNullSafe(col("stored"))
            ).drop("stored")
            table.append(changed.withColumns(derived))

    return for_each_batch(df, target, upsert_batch)


def start(
    spark: SparkSession, writer: DataStreamWriter, *, state_stores: int | None = None
) -> StreamingQuery:
    """Start a query using RocksDB state and changelog checkpointing, unless the session configures otherwise.

    The first start permanently fixes the number of `state_stores`; the default is one per shuffle partition.
    """
    partitions_conf = "spark.sql.shuffle.partitions"
    # A query copies the session config on startup, so the overrides are only needed while it starts.
    with (
        _start_lock,
        session_override(
            spark, partitions_conf, str(state_stores or spark.conf.get(partitions_conf))
        ),
        session_default(spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB),
        session_default(
            spark,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        return writer.start()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, *, state_stores: int | None = None
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(
        spark, writer.trigger(availableNow=True), state_stores=state_stores
    ).awaitTermination()
