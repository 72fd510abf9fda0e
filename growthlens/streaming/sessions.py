"""Streaming queries that sessionize events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from growthlens.domain import MESSAGE_SENT, SESSION_ENDED, SESSION_STARTED
from growthlens.functions.dates import seconds, week_start, whole_seconds_between
from growthlens.operators.visits import (
    IDLE_TIMEOUT_SECONDS,
    merge_visits,
    visit_changes,
    visit_fragments,
)
from growthlens.sources.table import Table, insert_if_absent
from growthlens.streaming.plumbing import for_each_batch, upsert_min_max

# Visits up to this duration are partitioned by the week they end in. Longer visits share a single partition.
_SHORT_VISIT_SECONDS = 86_400
_LONG_VISIT_PARTITION = date.max


def pair_sessions(events: DataFrame, target: str) -> DataStreamWriter:
    """Upsert one row per session with its earliest start and latest end, regardless of arrival order."""
    event_name = col("event_name")
    event_time = col("event_timestamp")
    started_at = col("started_at")
    ended_at = col("ended_at")
    status = (
        when(started_at.isNull(), "no_start")
        .when(ended_at.isNull(), "no_end")
        .otherwise("complete")
    )
    boundary_events = events.filter(
        event_name.isin(SESSION_STARTED, SESSION_ENDED) & col("session_id").isNotNull()
    ).select(
        "session_id",
        "user_id",
        when(event_name == SESSION_STARTED, event_time).alias("started_at"),
        when(event_name == SESSION_ENDED, event_time).alias("ended_at"),
    )
    derived = {
        "status": status,
        "elapsed_seconds": whole_seconds_between(started_at, ended_at),
    }
    return upsert_min_max(
        boundary_events,
        "session_id",
        target,
        "sessions",
        greatest=["ended_at"],
        derived=derived,
    )


def paired_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Read the sessions table maintained by `pair_sessions`."""
    return Table(spark, f"{target}/sessions").read()


def track_visits(
    events: DataFrame, target: str, *, idle_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataStreamWriter:
    """Incrementally sessionize each user's events into visits, splitting on gaps longer than `idle_seconds`.

    Visits are never finalized, since a late event may extend one or merge it with the next. Each micro-batch
    writes only the visits it changes. It reads only the weekly partitions around its own events, however late
    they are, plus the small partition of visits that last longer than a day.
    """
    user_events = events.filter(col("user_id").isNotNull()).select(
        "event_id",
        "user_id",
        "event_timestamp",
        (col("event_name") == MESSAGE_SENT).alias("is_message"),
        week_start(to_date("event_timestamp")).alias("week"),
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        seen_events_table = Table(
            batch.sparkSession, f"{target}/seen_events", partition_by="week"
        )
        visits_table = Table(
            batch.sparkSession,
            f"{target}/visits",
            "shelf",
            key=["user_id", "visit_end", "shelf"],
        )
        insert_if_absent(seen_events_table, batch, ["event_id"], label=label)
        if visits_table.label == label:
            return
        new_events = seen_events_table.last_written()
        fragments = visit_fragments(new_events, idle_seconds=idle_seconds)
        if visits_table.exists:
            candidates = _current_visits(
                visits_table.read(
                    visits_table.partitions_of(
                        _candidate_partitions(new_events, idle_seconds)
                    )
                )
            )
            changes = visit_changes(
                candidates, fragments, _visit_partition(), idle_seconds=idle_seconds
            )
        else:
            changes = merge_visits(fragments, idle_seconds=idle_seconds).withColumn(
                "shelf", _visit_partition()
            )
        visits_table.append(changes, label=label)

    return for_each_batch(user_events, target, process_batch)


def visits(spark: SparkSession, target: str) -> DataFrame:
    """Read the current visits from the table maintained by `track_visits`."""
    return _current_visits(Table(spark, f"{target}/visits").read())


def _current_visits(stored_visits: DataFrame) -> DataFrame:
    return stored_visits.filter(col("event_count") > 0).drop("shelf")


def _visit_partition() -> Column:
    is_short = col("visit_end") <= col("visit_start") + seconds(_SHORT_VISIT_SECONDS)
    return when(is_short, week_start(to_date("visit_end"))).otherwise(
        lit(_LONG_VISIT_PARTITION)
    )


def _candidate_partitions(events: DataFrame, idle_seconds: int) -> DataFrame:
    """Return the `shelf` partition values that may hold a visit which one of `events` falls within or extends."""
    event_time = col("event_timestamp")
    earliest_end = event_time - seconds(idle_seconds)
    latest_end = event_time + seconds(idle_seconds + _SHORT_VISIT_SECONDS)
    weeks = sequence(
        week_start(to_date(earliest_end)), to_date(latest_end), expr("INTERVAL 7 DAYS")
    )
    return events.select(
        explode(array_append(weeks, lit(_LONG_VISIT_PARTITION))).alias("shelf")
    )
