"""Sessionization of events into visits by idle timeout, without sorting a user's raw events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from growthlens.functions.dates import day_start, seconds, whole_seconds_between
from growthlens.functions.numeric import is_true, total, integer_divide
from growthlens.operators.reshape import union_all

IDLE_TIMEOUT_SECONDS = 1_800


def visit_fragments(
    events: DataFrame, *, idle_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Pre-aggregate deduplicated events (`user_id`, `event_timestamp`, `is_message`) by user and time slot.

    A slot is no longer than the idle timeout, so its events belong to one visit. With the default
    timeout, a user has at most 48 fragments per day regardless of event volume.
    """
    event_time = col("event_timestamp")
    slot_of_day = integer_divide(
        whole_seconds_between(day_start(event_time), event_time), idle_seconds
    )
    return (
        events.groupBy(
            "user_id", to_date(event_time).alias("day"), slot_of_day.alias("slot")
        )
        .agg(
            F.min(event_time).alias("visit_start"),
            F.max(event_time).alias("visit_end"),
            count("*").alias("event_count"),
            count_if("is_message").alias("message_count"),
        )
        .drop("day", "slot")
    )


def merge_visits(
    intervals: DataFrame, *, idle_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Merge each user's fragments and existing visits that overlap or are at most `idle_seconds` apart."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_visit = is_true(
        col("visit_start") <= max_previous_end + seconds(idle_seconds)
    )
    return (
        intervals.withColumn("opens_visit", ~continues_visit)
        .withColumn("visit_no", count_if("opens_visit").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("message_count").alias("message_count"),
        )
        .drop("visit_no")
    )


def visit_changes(
    visits: DataFrame,
    fragments: DataFrame,
    partition: Column,
    *,
    idle_seconds: int = IDLE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return the rows to upsert into `visits` for new `fragments`, keyed by `user_id`, `visit_end` and `shelf`.

    `partition` gives a visit's storage partition, returned as `shelf`. A visit that was merged into a
    later-ending one, or moved to another partition, gets a tombstone row with an `event_count` of 0.
    Only visits within `idle_seconds` of the time range of their user's new fragments are re-merged.
    """
    timeout = seconds(idle_seconds)
    affected_ranges = fragments.groupBy("user_id").agg(
        (F.min("visit_start") - timeout).alias("reach_start"),
        (F.max("visit_end") + timeout).alias("reach_end"),
    )
    overlaps_range = (col("visit_end") >= col("reach_start")) & (
        col("visit_start") <= col("reach_end")
    )
    before = (
        visits.join(affected_ranges, "user_id")
        .filter(overlaps_range)
        .select(*fragments.columns)
    )
    after = merge_visits(fragments.union(before), idle_seconds=idle_seconds).withColumn(
        "shelf", partition
    )
    before = before.select(
        "user_id",
        "visit_end",
        partition.alias("shelf"),
        col("event_count").alias("events_before"),
    )
    counts = [
        total(name).alias(name)
        for name in ("event_count", "message_count", "events_before")
    ]
    return (
        union_all([after, before])
        .groupBy("user_id", "visit_end", "shelf")
        .agg(F.min("visit_start").alias("visit_start"), *counts)
        .filter(col("event_count") != col("events_before"))
        .select(*after.columns)
    )
