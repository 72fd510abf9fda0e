"""Change feed merges and incremental loads, run against fresh copies of the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from growthlens.domain import REPORT_DATE
from growthlens.jobs import refresh
from growthlens.jobs.incremental import EventLoader
from growthlens.jobs.merges import SessionStore, SubscriptionStore, UserStore
from growthlens.runtime import scratch_folder
from growthlens.sources.warehouse import Warehouse


def upsert_users(spark: SparkSession, source: str) -> DataFrame:
    """Upsert user updates in two batches, replay the first batch, and return the resulting user table."""
    warehouse = Warehouse(spark, source)
    updates = warehouse.table("user_updates")
    is_first_batch = col("update_id") <= lit(updates.agg(avg("update_id")).first()[0])
    store = UserStore(spark, scratch_folder(spark, "users"))
    store.create(warehouse.users)
    for batch_filter in (is_first_batch, ~is_first_batch, is_first_batch):
        store.merge(updates.filter(batch_filter))
    return store.read()


UPSERT_USERS_SQL = """
WITH winners AS (
    FROM user_updates QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, NULL::TIMESTAMP AS changed_at FROM app_users ANTI JOIN winners USING (user_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, is_deleted) FROM winners WHERE NOT is_deleted
"""


def merge_late_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Merge late-arriving and corrected session records into the date-partitioned session table."""
    warehouse = Warehouse(spark, source)
    store = SessionStore(spark, scratch_folder(spark, "sessions"))
    store.create(warehouse.sessions)
    store.merge(warehouse.table("session_feed"), warehouse.users)
    return store.read()


MERGE_LATE_SESSIONS_SQL = """
WITH winners AS (
    SELECT f.* EXCLUDE (received_at), product, session_start::DATE AS session_date,
           session_start::DATE - signup_date AS days_since_signup
    FROM session_feed f JOIN app_users USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY report_id DESC) = 1
)
SELECT DISTINCT *, NULL::BIGINT AS report_id FROM app_sessions ANTI JOIN winners USING (session_id)
UNION ALL BY NAME
SELECT * FROM winners
"""


def merge_plan_changes(spark: SparkSession, source: str) -> DataFrame:
    """Validate and price plan changes, then merge them into the subscription table."""
    warehouse = Warehouse(spark, source)
    store = SubscriptionStore(spark, scratch_folder(spark, "subscriptions"))
    store.create(warehouse.subscriptions)
    store.merge(warehouse.table("plan_changes"), warehouse.table("plan_prices"))
    return store.read()


MERGE_PLAN_CHANGES_SQL = """
WITH winners AS (
    SELECT c.* EXCLUDE (change_id), price_usd AS revenue_usd FROM plan_changes c JOIN plan_prices ON to_plan = plan_type
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY change_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM subscriptions ANTI JOIN winners USING (subscription_id)
UNION ALL BY NAME
SELECT *, if(subscription_id IN (SELECT subscription_id FROM subscriptions), 'updated', 'inserted') AS outcome
FROM winners
"""


def incremental_event_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load events incrementally by arrival month, recomputing totals for the event dates in each batch."""
    loader = EventLoader(spark, target or scratch_folder(spark, "event_load"))
    loader.load_by_month(Warehouse(spark, source).table("app_events"))
    return (
        loader.history()
        .select(col("delivery").try_cast("date").alias("load_month"), "*")
        .drop("delivery")
    )


INCREMENTAL_EVENT_LOAD_SQL = """
WITH arrivals AS (
    SELECT DISTINCT event_id, user_id, product, event_timestamp::DATE AS event_date,
           date_trunc('month', received_at)::DATE AS month
    FROM app_events
)
SELECT load_month, product, event_date, count(*) FILTER (month = load_month) AS new_events, count(*) AS total_events,
       count(DISTINCT user_id) AS total_users
FROM (SELECT DISTINCT month AS load_month, product, event_date FROM arrivals) JOIN arrivals USING (product, event_date)
WHERE month <= load_month GROUP BY 1, 2, 3
"""


def refresh_warehouse(
    spark: SparkSession, source: str, *, cutoff: date = REPORT_DATE.replace(day=1)
) -> DataFrame:
    """Return a new warehouse's control totals after the initial load, an incremental update and a full reload."""
    return refresh.refresh_warehouse(
        spark, source, source, scratch_folder(spark, "warehouse"), cutoff=cutoff
    )


def _control_totals_sql(
    stage: str, users: str, sessions: str, events: str, subscriptions: str
) -> str:
    return f"""
    SELECT '{stage}' AS stage, product, count(user_id) AS total_users, count(*) FILTER (d7_retained) AS d7_users,
           count(*) FILTER (session_type = 'active') AS active_sessions,
           coalesce(sum(message_count) FILTER (session_type = 'active'), 0)::BIGINT AS total_messages,
           count(event_id) AS event_count, coalesce(sum(revenue_usd), 0)::BIGINT AS mrr_usd
    FROM (
        SELECT product, user_id, d7_retained FROM ({users})
        UNION ALL BY NAME SELECT DISTINCT product, session_id, session_type, message_count FROM ({sessions})
        UNION ALL BY NAME SELECT DISTINCT product, event_id FROM ({events})
        UNION ALL BY NAME SELECT product, revenue_usd FROM ({subscriptions})
    ) GROUP BY product"""


_EARLY_EVENTS = "FROM app_events WHERE received_at < '2026-04-01'"

REFRESH_WAREHOUSE_SQL = " UNION ALL ".join(
    [
        _control_totals_sql(
            "loaded",
            "FROM app_users",
            "FROM app_sessions",
            _EARLY_EVENTS,
            "FROM subscriptions",
        ),
        _control_totals_sql(
            "updated",
            UPSERT_USERS_SQL,
            MERGE_LATE_SESSIONS_SQL,
            "FROM app_events",
            MERGE_PLAN_CHANGES_SQL,
        ),
        _control_totals_sql(
            "reloaded",
            "FROM app_users",
            "FROM app_sessions",
            "FROM app_events",
            "FROM subscriptions",
        ),
    ]
)
