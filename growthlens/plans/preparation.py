"""Derived flags, enriched feeds and the backfilled event log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from growthlens import domain
from growthlens.operators import preparation
from growthlens.plans.sql_fragments import (
    ACTIVE_SESSIONS,
    DISTINCT_ACTIVE_SESSIONS,
    ONBOARDING_STEPS,
    REPORT_DATE,
)
from growthlens.runtime import scratch_folder
from growthlens.sources.publishing import publish_table
from growthlens.sources.warehouse import Warehouse


def user_lifecycle_flags(spark: SparkSession, source: str) -> DataFrame:
    """Derive activation and retention flags from user activity and mark mismatches with the stored flags."""
    warehouse = Warehouse(spark, source)
    return preparation.user_lifecycle_flags(
        warehouse.users, warehouse.sessions, warehouse.events
    )


USER_LIFECYCLE_FLAGS_SQL = f"""
WITH seen AS (
    SELECT *, (SELECT min(event_timestamp) FROM {ONBOARDING_STEPS}
               WHERE user_id = u.user_id AND step = 'first_message') AS first_message_at,
           (SELECT coalesce(list(activity_date - u.signup_date), []) FROM {ACTIVE_SESSIONS} WHERE user_id = u.user_id) AS days
    FROM app_users u
), flags AS (
    SELECT *, coalesce(first_message_at <= signup_date + INTERVAL 24 HOUR, false) AS a,
           a AND list_has_any(days, [6, 7, 8]) AS d7, d7 AND list_has_any(days, [28, 29, 30, 31]) AS d30
    FROM seen
)
SELECT user_id, first_message_at, a AS activated, d7 AS d7_retained, d30 AS d30_retained,
       [a, d7, d30] <> [f.activated IS TRUE, f.d7_retained IS TRUE, f.d30_retained IS TRUE] AS differs_from_stored
FROM flags f
"""


def enrich_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Enrich raw sessions with the date, a weekday flag, and the user's product, platform and days since signup."""
    warehouse = Warehouse(spark, source)
    return preparation.enrich_sessions(warehouse.table("session_feed"), warehouse.users)


ENRICH_SESSIONS_SQL = """
SELECT DISTINCT report_id, session_id, user_id, session_start, session_start::DATE AS session_date,
       isodow(session_start) <= 5 AS is_weekday, product, platform, session_date - signup_date AS days_since_signup
FROM session_feed LEFT JOIN app_users USING (user_id)
"""


def price_subscriptions(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Return plan changes as of the report date, joined to their plan prices."""
    warehouse = Warehouse(spark, source)
    return preparation.price_subscriptions(
        warehouse.table("plan_changes"), warehouse.table("plan_prices"), as_of=as_of
    )


PRICE_SUBSCRIPTIONS_SQL = f"""
SELECT DISTINCT change_id, subscription_id, user_id, product, from_plan, to_plan, change_date, price_usd AS revenue_usd,
       CASE WHEN churn_date <= {REPORT_DATE} THEN churn_date END AS churn_date
FROM plan_changes LEFT JOIN plan_prices ON to_plan = plan_type WHERE change_date <= {REPORT_DATE}
"""


def _json_object_sql(struct_fields: str) -> str:
    return f"json_merge_patch('{{}}', to_json(struct_pack({struct_fields})))::VARCHAR"


def signup_events(spark: SparkSession, source: str) -> DataFrame:
    """Generate one signup event per user."""
    return preparation.signup_events(Warehouse(spark, source).users)


SIGNUP_EVENTS_SQL = f"""
SELECT user_id, product, 'account_created' AS event_name, signup_date::TIMESTAMP AS event_timestamp,
       NULL::VARCHAR AS session_id, NULL::BIGINT AS turn_number,
       {_json_object_sql("signup_source, plan_type, country, platform, ab_variant")} AS properties
FROM app_users
"""


def session_events(spark: SparkSession, source: str) -> DataFrame:
    """Generate start, message, feature and end events for each active session."""
    warehouse = Warehouse(spark, source)
    return preparation.session_events(warehouse.sessions, warehouse.users)


SESSION_EVENTS_SQL = f"""
SELECT user_id, s.product, 'session_started' AS event_name, session_start AS event_timestamp, session_id,
       NULL::BIGINT AS turn_number, {_json_object_sql("days_since_signup, platform")} AS properties
FROM {DISTINCT_ACTIVE_SESSIONS} s LEFT JOIN app_users USING (user_id)
UNION ALL
SELECT user_id, product, 'message_sent', session_start + to_seconds(30 * (turn_number - 1)), session_id, turn_number,
       {_json_object_sql("turn_number, feature_used := if(turn_number = 2, features_used, '')")}
FROM (SELECT *, unnest(generate_series(1, message_count)) AS turn_number FROM {DISTINCT_ACTIVE_SESSIONS})
UNION ALL
SELECT user_id, product, 'feature_used', session_start + INTERVAL 60 SECOND, session_id, NULL, {_json_object_sql("feature_name")}
FROM {DISTINCT_ACTIVE_SESSIONS} WHERE feature_name IS NOT NULL
UNION ALL
SELECT user_id, product, 'session_ended', session_start + to_seconds(duration_seconds), session_id, NULL,
       {_json_object_sql("duration_seconds, messages_in_session := message_count")}
FROM {DISTINCT_ACTIVE_SESSIONS} WHERE duration_seconds IS NOT NULL
"""


def event_log(spark: SparkSession, source: str) -> DataFrame:
    """Union signup and session events and assign deterministic IDs, without writing the result."""
    return preparation.event_log(
        signup_events(spark, source), session_events(spark, source)
    )


EVENT_LOG_SQL = f"""
SELECT concat_ws(':', event_name, coalesce(turn_number, 0), coalesce(session_id, user_id)) AS event_id, *
FROM ({SIGNUP_EVENTS_SQL} UNION ALL {SESSION_EVENTS_SQL})
"""


def build_event_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill an event log from the user and session tables, and publish it partitioned by event date."""
    events = event_log(spark, source).withColumn(
        "event_date", to_date("event_timestamp")
    )
    published_events = publish_table(
        events, target or scratch_folder(spark, "event_log"), "event_log", "event_date"
    )
    return published_events.drop("event_date")


BUILD_EVENT_LOG_SQL = EVENT_LOG_SQL
