"""Streaming jobs that ingest events into the event table and forward them to an analytics service."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.streaming import DataStreamWriter

from growthlens.functions.dates import epoch_to_date, seconds
from growthlens.operators.batching import BATCH_SIZE, pack_envelopes
from growthlens.operators.export import event_envelopes
from growthlens.sources.event_store import EventStore
from growthlens.sources.folders import Folder
from growthlens.sources.receivers import read_envelopes
from growthlens.sources.table import Table
from growthlens.streaming.plumbing import for_each_batch

LATE_AFTER_SECONDS = 3_600


def event_table(spark: SparkSession, target: str) -> Table:
    """Return the table that `ingest_events` writes to."""
    return EventStore(spark, target).added


def ingest_events(events: DataFrame, target: str) -> DataStreamWriter:
    """Write each `event_id` exactly once to the `target` warehouse, by event date, however late duplicates arrive."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        EventStore(batch_df.sparkSession, target).add(batch_df, label=label)

    return for_each_batch(events, target, write_batch)


def ingest_summary(spark: SparkSession, target: str) -> DataFrame:
    """Count ingested events, distinct users and late arrivals per date and event name."""
    is_late = col("received_at") > col("event_timestamp") + seconds(LATE_AFTER_SECONDS)
    return (
        event_table(spark, target)
        .read()
        .groupBy("event_date", "event_name")
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
            count_if(is_late).alias("late_events"),
        )
    )


def forward_events(
    wide_events: DataFrame, target: str, *, token: str, size: int = BATCH_SIZE
) -> DataStreamWriter:
    """Write wide event rows to `<target>/outbox` as one JSON array of at most `size` envelopes per line.

    Each micro-batch is staged and then renamed to its own folder, so it is published atomically and exactly once.
    """

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        outbox = Folder(batch_df.sparkSession, f"{target}/outbox")
        batch_dir = label.replace(" ", "-")
        if not outbox.exists(batch_dir):
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            pack_envelopes(batch_df, size=size).write.text(
                f"{outbox.path}/{staging_dir}", lineSep="\n"
            )
            outbox.move(staging_dir, batch_dir)

    return for_each_batch(
        event_envelopes(wide_events, constants={"token": token}).select("envelope"),
        target,
        publish_batch,
    )


def outbox_summary(spark: SparkSession, target: str) -> DataFrame:
    """Count envelopes and distinct events in the outbox per event type and UTC date."""
    return (
        read_envelopes(spark, f"{target}/outbox")
        .groupBy("event_type", epoch_to_date(col("time")).alias("event_date"))
        .agg(
            count("*").alias("envelope_count"),
            count_distinct("insert_id").alias("distinct_events"),
        )
    )
