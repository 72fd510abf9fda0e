"""Per-user rollups of the session table, used by most reports.

Rollups pre-aggregate before the shuffle, and their size per user is bounded by the number of dates. This keeps
downstream joins free of skew: an account with a third of all sessions costs no more than one with a session a day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    datediff,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    to_date,
    when,
)

from growthlens.domain import ACTIVE_SESSION, AT_RISK_DAYS, CHURNED_DAYS
from growthlens.functions.dates import days_between, period_start
from growthlens.functions.numeric import safe_divide, total
from growthlens.functions.text import null_if_empty
from growthlens.operators.skew import IS_HOT_ACCOUNT, join_dimension, rollup_per_account


def active_sessions(sessions: DataFrame) -> DataFrame:
    """Return non-bounce sessions with `activity_date` and `feature_name` (null if no feature was used)."""
    return sessions.filter(col("session_type") == ACTIVE_SESSION).withColumns(
        {
            "activity_date": to_date("session_start"),
            "feature_name": null_if_empty("features_used"),
        }
    )


def distinct_active_sessions(sessions: DataFrame, *columns: str) -> DataFrame:
    """Select and deduplicate `session_id` and `columns` of active sessions, keeping the hot account flag if present."""
    return (
        active_sessions(sessions)
        .select("session_id", *columns, *({IS_HOT_ACCOUNT} & set(sessions.columns)))
        .distinct()
    )


def aggregate_per_user(
    sessions: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `aggregates` over each user's `sessions`. Loaded sessions are aggregated within their existing buckets."""
    return rollup_per_account(
        sessions, lambda df: df.groupBy("user_id", *by).agg(*aggregates)
    )


def filter_started_by(sessions: DataFrame, last_date: date) -> DataFrame:
    """Return sessions that started on or before `last_date`."""
    return sessions.filter(
        col("session_start") < date_add(lit(last_date), 1).cast("timestamp_ntz")
    )


def activity_calendar(
    sessions: DataFrame, *, by: Sequence[str] = (), grain: str = "day"
) -> DataFrame:
    """Collect each user's days or weeks with an active session into the sorted array `active_on`."""
    periods = sort_array(collect_set(period_start(col("activity_date"), grain))).alias(
        "active_on"
    )
    return aggregate_per_user(active_sessions(sessions), periods, by=by)


def active_periods(
    sessions: DataFrame, *, by: Sequence[str] = (), grain: str = "day"
) -> DataFrame:
    """Return one row per user and active `period`, with the user's `previous_period` and `next_period`."""
    return (
        activity_calendar(sessions, by=by, grain=grain)
        .select("*", posexplode("active_on").alias("position", "period"))
        .select(
            "user_id",
            *by,
            "period",
            get("active_on", col("position") - 1).alias("previous_period"),
            get("active_on", col("position") + 1).alias("next_period"),
        )
    )


def sessions_near_signup(
    users: DataFrame, sessions: DataFrame, day_filter: Column, *columns: str
) -> DataFrame:
    """Return the distinct sessions of `users` matching `day_filter`, with `user_id`, `day` since signup and `columns`.

    Most sessions fall outside the date range and are dropped before deduplication, so only the join processes them all.
    """
    facts = sessions.select(
        "session_id", "user_id", to_date("session_start").alias("started_on"), *columns
    )
    return (
        join_dimension(
            facts,
            users.select("user_id", "signup_date"),
            ["user_id"],
            spread_by="session_id",
            how="inner",
        )
        .select(
            "session_id",
            "user_id",
            datediff("started_on", "signup_date").alias("day"),
            *columns,
        )
        .filter(day_filter)
        .distinct()
    )


def session_totals() -> list[Column]:
    """Return the session sums and counts needed to compute `mean_minutes` and `mean_messages` after a join."""
    return [
        count("*").alias("sessions"),
        F.sum("duration_seconds").alias("seconds"),
        count("duration_seconds").alias("timed_sessions"),
        F.sum("message_count").alias("messages"),
        count("message_count").alias("counted_sessions"),
    ]


def mean_minutes(weight: Column | int = 1) -> Column:
    """Aggregate `session_totals` rows into mean minutes per session, ignoring null durations."""
    return (
        safe_divide(
            F.sum(col("seconds") * weight), F.sum(col("timed_sessions") * weight)
        )
        / 60
    )


def mean_messages(weight: Column | int = 1) -> Column:
    """Aggregate `session_totals` rows into mean messages per session, ignoring null message counts."""
    return safe_divide(
        F.sum(col("messages") * weight), F.sum(col("counted_sessions") * weight)
    )


USAGE_MEASURES = (
    "sessions",
    "total_messages",
    "msgs_per_session",
    "session_minutes",
    "active_days",
    "feature_sessions",
)


def usage_per_user(sessions: DataFrame, *, count_copies: bool) -> DataFrame:
    """Compute `USAGE_MEASURES` for each user with an active session.

    `sessions` and `active_days` are always distinct counts, with `active_days` based on the reported
    `session_date`. If `count_copies` is true, the other four measures include duplicate rows.
    """
    weight = col("count") if count_copies else lit(1)

    def weighted_count(column: str) -> Column:
        return total(when(col(column).isNotNull(), weight))

    def weighted_mean(column: str) -> Column:
        return safe_divide(F.sum(col(column) * weight), weighted_count(column))

    dedup_keys = [
        "session_id",
        "user_id",
        "session_date",
        "message_count",
        "duration_seconds",
        "feature_name",
    ]
    measures = [
        count("*").alias("sessions"),
        F.sum(col("message_count") * weight).alias("total_messages"),
        weighted_mean("message_count").alias("msgs_per_session"),
        (weighted_mean("duration_seconds") / 60).alias("session_minutes"),
        size(collect_set("session_date")).cast("long").alias("active_days"),
        weighted_count("feature_name").alias("feature_sessions"),
    ]
    return rollup_per_account(
        active_sessions(sessions),
        lambda df: df.groupBy(*dedup_keys).count().groupBy("user_id").agg(*measures),
    )


def churn_label(
    last_active_date: Column,
    as_of: Column | date,
    at_risk_days: int = AT_RISK_DAYS,
    churned_days: int = CHURNED_DAYS,
) -> Column:
    """Label a user `never_activated`, `churned`, `at_risk` or `active` based on days of inactivity at `as_of`."""
    idle_days = days_between(last_active_date, lit(as_of))
    return (
        when(last_active_date.isNull(), "never_activated")
        .when(idle_days >= churned_days, "churned")
        .when(idle_days >= at_risk_days, "at_risk")
        .otherwise("active")
    )
