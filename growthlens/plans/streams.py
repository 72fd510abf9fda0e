"""Streaming jobs, backfilled from the stored tables in multiple batches with a query restart after each."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from growthlens.plans.export import PLACEHOLDER_TOKEN
from growthlens.plans.sql_fragments import (
    ACTIVE_SESSIONS,
    DISTINCT_ACTIVE_SESSIONS,
    ONBOARDING_STEPS,
    REPORT_DATE,
    TIMED_EXPORT_ROWS,
    percent,
)
from growthlens.runtime import scratch_folder
from growthlens.sources.warehouse import Warehouse
from growthlens.streaming import activity, events, onboarding, sessions
from growthlens.streaming.backfill import replay


def _replay_events(
    warehouse: Warehouse,
    columns: Sequence[str],
    job: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay all events through `job`, staging only the user ID, event name, timestamps and the extra `columns`."""
    events_df = warehouse.events.select(
        "user_id", "event_name", "event_timestamp", "received_at", *columns
    )
    replay(
        events_df,
        job,
        arrival="received_at",
        state_stores=_one_store_per_core(warehouse.spark),
    )


def _one_store_per_core(spark: SparkSession) -> int:
    """Return the state store count, one per core. These replays are bounded, so they need no headroom for growth."""
    return spark.sparkContext.defaultParallelism


def stream_event_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Stream events into a date-partitioned table exactly once and return summary counts."""
    target = scratch_folder(spark, "ingest")
    events_df = Warehouse(spark, source).table("app_events")
    replay(
        events_df, lambda df: events.ingest_events(df, target), arrival="received_at"
    )
    return events.ingest_summary(spark, target)


STREAM_EVENT_INGEST_SQL = """
SELECT event_timestamp::DATE AS event_date, event_name, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (received_at > event_timestamp + INTERVAL 1 HOUR) AS late_events
FROM (SELECT DISTINCT * FROM app_events) GROUP BY 1, 2
"""


def stream_event_export(spark: SparkSession, source: str) -> DataFrame:
    """Stream wide event rows to an outbox as batches of JSON envelopes and return summary counts."""
    wide_events_df = Warehouse(spark, source).table("export_rows")
    target = scratch_folder(spark, "forward")
    replay(
        wide_events_df,
        lambda df: events.forward_events(df, target, token=PLACEHOLDER_TOKEN),
    )
    return events.outbox_summary(spark, target)


STREAM_EVENT_EXPORT_SQL = f"""
SELECT event_type, make_timestamp(epoch_seconds * 1000000)::DATE AS event_date, count(*) AS envelope_count,
       count(DISTINCT insert_id) AS distinct_events
FROM {TIMED_EXPORT_ROWS} GROUP BY 1, 2
"""


def stream_daily_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Incrementally update daily active user, session and message counts per product from the session stream."""
    warehouse = Warehouse(spark, source)
    target = scratch_folder(spark, "daily_activity")
    sessions_df = warehouse.table("app_sessions")
    replay(
        sessions_df,
        lambda df: activity.track_daily_activity(df, target),
        arrival="session_start",
    )
    return activity.daily_activity(spark, target)


STREAM_DAILY_ACTIVE_USERS_SQL = f"""
SELECT product, activity_date, count(DISTINCT user_id) AS dau, count(*) AS session_count,
       coalesce(sum(message_count), 0)::BIGINT AS total_messages
FROM {DISTINCT_ACTIVE_SESSIONS} GROUP BY 1, 2
"""


def stream_inactivity_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Maintain 14-day and 30-day user inactivity alerts, retracting any invalidated by a late-arriving session."""
    warehouse = Warehouse(spark, source)
    target = scratch_folder(spark, "alerts")
    job = partial(activity.track_inactivity, target=target)
    num_state_stores = _one_store_per_core(spark)
    replay(
        warehouse.table("app_sessions"),
        job,
        arrival="session_start",
        state_stores=num_state_stores,
    )
    return activity.active_alerts(spark, target)


STREAM_INACTIVITY_ALERTS_SQL = f"""
WITH candidates AS (
    SELECT DISTINCT user_id, activity_date AS last_active_date, unnest(['at_risk', 'churned']) AS alert,
           activity_date + unnest([14, 30]) AS alert_date
    FROM {ACTIVE_SESSIONS}
)
SELECT * FROM candidates c WHERE alert_date <= {REPORT_DATE} AND NOT EXISTS (
    FROM {ACTIVE_SESSIONS} WHERE user_id = c.user_id AND activity_date > last_active_date AND activity_date <= alert_date
)
"""


def stream_onboarding_progress(spark: SparkSession, source: str) -> DataFrame:
    """Incrementally update each user's onboarding milestones and furthest stage from the event stream."""
    warehouse = Warehouse(spark, source)
    target = scratch_folder(spark, "onboarding")
    _replay_events(
        warehouse, ["properties"], lambda df: onboarding.track_onboarding(df, target)
    )
    return onboarding.onboarding_progress(spark, target)


STREAM_ONBOARDING_PROGRESS_SQL = f"""
WITH milestones AS (
    SELECT user_id, event_timestamp AS moment,
           CASE event_name WHEN 'account_created' THEN 1 WHEN 'session_started' THEN 4 END AS n
    FROM app_events
    UNION ALL
    SELECT user_id, event_timestamp, CASE step WHEN 'profile_setup' THEN 2 WHEN 'first_message' THEN 3 END
    FROM {ONBOARDING_STEPS}
)
SELECT user_id, min(moment) FILTER (n = 1) AS created_at, min(moment) FILTER (n = 2) AS profile_at,
       min(moment) FILTER (n = 3) AS first_message_at, min(moment) FILTER (n = 4) AS first_session_at,
       ['created', 'profile_setup', 'first_message', 'first_session'][max(n)] AS stage,
       coalesce(first_message_at BETWEEN created_at AND created_at + INTERVAL 24 HOUR, false) AS activated_24h
FROM milestones WHERE user_id IS NOT NULL AND n IS NOT NULL GROUP BY user_id
"""


def stream_experiment_monitor(spark: SparkSession, source: str) -> DataFrame:
    """Track first-message conversion by experiment variant and signup date from the onboarding event stream."""
    warehouse = Warehouse(spark, source)
    target = scratch_folder(spark, "experiment")
    _replay_events(
        warehouse,
        ["properties"],
        lambda df: onboarding.monitor_experiment(df, warehouse.users, target),
    )
    return onboarding.experiment_readout(spark, target)


STREAM_EXPERIMENT_MONITOR_SQL = f"""
WITH converted AS (SELECT user_id FROM {ONBOARDING_STEPS} WHERE step = 'first_message'), days AS (
    SELECT ab_variant, signup_date, count(*) AS signups, count(*) FILTER (user_id IN (FROM converted)) AS conversions
    FROM app_users WHERE ab_variant IN ('control', 'treatment') GROUP BY 1, 2
)
SELECT *, (sum(signups) OVER so_far)::BIGINT AS cumulative_signups,
       (sum(conversions) OVER so_far)::BIGINT AS cumulative_conversions,
       {percent("cumulative_conversions", "cumulative_signups")} AS cumulative_rate_pct
FROM days WINDOW so_far AS (PARTITION BY ab_variant ORDER BY signup_date)
"""


def stream_session_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Pair session start and end events from the stream, flagging sessions that are missing either one."""
    warehouse = Warehouse(spark, source)
    target = scratch_folder(spark, "session_pairs")
    _replay_events(
        warehouse, ["session_id"], lambda df: sessions.pair_sessions(df, target)
    )
    return sessions.paired_sessions(spark, target)


STREAM_SESSION_PAIRS_SQL = """
SELECT session_id, min(user_id) AS user_id, min(event_timestamp) FILTER (event_name = 'session_started') AS started_at,
       max(event_timestamp) FILTER (event_name = 'session_ended') AS ended_at,
       CASE WHEN started_at IS NULL THEN 'no_start' WHEN ended_at IS NULL THEN 'no_end' ELSE 'complete' END AS status,
       date_sub('second', started_at, ended_at) AS elapsed_seconds
FROM app_events WHERE event_name IN ('session_started', 'session_ended') AND session_id IS NOT NULL GROUP BY session_id
"""


def stream_activity_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each user's streamed events into visits using a 30-minute inactivity gap."""
    warehouse = Warehouse(spark, source)
    target = scratch_folder(spark, "visits")
    _replay_events(
        warehouse, ["event_id"], lambda df: sessions.track_visits(df, target)
    )
    return sessions.visits(spark, target)


STREAM_ACTIVITY_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS pause
    FROM (SELECT DISTINCT * FROM app_events WHERE user_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS n
    FROM gaps
)
SELECT user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end, count(*) AS event_count,
       count(*) FILTER (event_name = 'message_sent') AS message_count
FROM numbered GROUP BY user_id, n
"""
