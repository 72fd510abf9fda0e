"""Sanity reports and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.jobs import quality as quality_jobs
from growthlens.operators import profiling, quality
from growthlens.plans.sql_fragments import (
    ACTIVE_SESSIONS,
    DISTINCT_ACTIVE_SESSIONS,
    PARSED_EVENTS,
    rounded,
)
from growthlens.runtime import scratch_folder
from growthlens.sources.publishing import publish_table
from growthlens.sources.warehouse import Warehouse


def table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count users, active sessions and subscriptions per product."""
    warehouse = Warehouse(spark, source)
    return profiling.table_counts(
        warehouse.users, warehouse.sessions, warehouse.subscriptions
    )


TABLE_COUNTS_SQL = f"""
SELECT 'users' AS table_name, product, count(*) AS row_count FROM app_users GROUP BY product
UNION ALL SELECT 'sessions', product, count(*) FROM {ACTIVE_SESSIONS} GROUP BY product
UNION ALL SELECT 'subscriptions', product, count(*) FROM subscriptions GROUP BY product
"""


def flag_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the rate of each stored lifecycle flag per product, ignoring nulls."""
    return profiling.flag_rates(Warehouse(spark, source).users)


FLAG_RATES_SQL = f"""
SELECT product, {rounded("avg(activated::INT)", 3)} AS activated_rate,
       {rounded("avg(d7_retained::INT)", 3)} AS d7_retained_rate,
       {rounded("avg(d30_retained::INT)", 3)} AS d30_retained_rate
FROM app_users GROUP BY product
"""


def top_event_types(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most frequent event names."""
    return profiling.top_event_types(Warehouse(spark, source).events)


TOP_EVENT_TYPES_SQL = """
SELECT event_name, count(*) AS event_count FROM app_events GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def sanity_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the post-load report of row counts, flag rates and the most frequent event names."""
    warehouse = Warehouse(spark, source)
    report = profiling.sanity_report(
        warehouse.users, warehouse.sessions, warehouse.events, warehouse.subscriptions
    )
    return publish_table(
        report, target or scratch_folder(spark, "sanity_report"), "sanity_report"
    )


SANITY_REPORT_SQL = f"""
SELECT table_name || '_by_product' AS section, product AS item, row_count::DOUBLE AS value FROM ({TABLE_COUNTS_SQL})
UNION ALL
SELECT unnest(['activation', 'd7', 'd30']) || '_by_product', product,
       unnest([activated_rate, d7_retained_rate, d30_retained_rate])
FROM ({FLAG_RATES_SQL})
UNION ALL
SELECT 'activation_by_variant', ab_variant, {rounded("avg(activated::INT)", 3)}
FROM app_users WHERE ab_variant IS NOT NULL GROUP BY ab_variant
UNION ALL
SELECT 'top_event_types', * FROM ({TOP_EVENT_TYPES_SQL})
"""


def property_catalog(spark: SparkSession, source: str) -> DataFrame:
    """List observed properties per event name, with first and last seen dates and tracking plan coverage."""
    warehouse = Warehouse(spark, source)
    return profiling.property_catalog(
        warehouse.events, warehouse.table("tracking_plan")
    )


PROPERTY_CATALOG_SQL = f"""
WITH carried AS (
    SELECT event_name, event_timestamp::DATE AS day, bag, unnest(json_keys(bag)) AS property_key
    FROM (SELECT DISTINCT * FROM {PARSED_EVENTS})
)
SELECT event_name, property_key, count(*) AS event_count, min(day) AS first_seen, max(day) AS last_seen,
       count(*) FILTER ((bag ->> property_key) = '') AS empty_values, bool_or(value_type IS NOT NULL) AS is_planned
FROM carried LEFT JOIN tracking_plan USING (event_name, property_key)
WHERE (bag ->> property_key) IS NOT NULL GROUP BY 1, 2
"""


def validate_tracking_plan(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate event properties against the tracking plan, quarantine invalid events and count the findings."""
    warehouse = Warehouse(spark, source)
    target = target or scratch_folder(spark, "tracking_plan")
    return quality_jobs.validate_tracking_plan(
        warehouse.events, warehouse.table("tracking_plan"), target
    )


VALIDATE_TRACKING_PLAN_SQL = f"""
WITH checked AS (
    SELECT DISTINCT event_id, event_name, bag, event_name IN (SELECT event_name FROM tracking_plan) AS planned
    FROM {PARSED_EVENTS}
), expected AS (
    SELECT *, coalesce(bag ->> property_key, '') = '' AS absent, json_type(bag, property_key) AS kind
    FROM checked JOIN tracking_plan USING (event_name) WHERE bag IS NOT NULL
), findings AS (
    SELECT event_id, if(planned, 'malformed', 'unplanned_event') AS finding, NULL::VARCHAR AS property_key
    FROM checked WHERE bag IS NULL OR NOT planned
    UNION SELECT event_id, 'missing', property_key FROM expected WHERE absent AND is_required
    UNION SELECT event_id, 'wrong_type', property_key FROM expected
    WHERE NOT absent AND NOT if(value_type = 'text', kind = 'VARCHAR', kind IN ('BIGINT', 'UBIGINT'))
    UNION SELECT event_id, 'unplanned_key', property_key
    FROM (SELECT *, unnest(json_keys(bag)) AS property_key FROM checked WHERE planned)
    ANTI JOIN tracking_plan USING (event_name, property_key)
)
SELECT event_name, coalesce(f.finding, 'ok') AS finding, property_key, count(*) AS event_count,
       min(event_id) AS first_event_id
FROM checked LEFT JOIN findings f USING (event_id) GROUP BY 1, 2, 3
"""


def audit_table_integrity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count duplicate IDs, unknown users and inconsistent dates in the core tables, and publish the failing IDs."""
    warehouse = Warehouse(spark, source)
    target = target or scratch_folder(spark, "integrity")
    return quality_jobs.audit_table_integrity(
        warehouse.users,
        warehouse.sessions,
        warehouse.events,
        warehouse.subscriptions,
        target,
    )


def _audit_sql(table: str, date_column: str, **extra_checks: str) -> str:
    checks = {
        "unknown_user": "count(*) - count(u.user_id)",
        "other_product": "count(*) FILTER (t.product <> u.product)",
        "before_signup": f"count(*) FILTER ({date_column}::DATE < signup_date)",
        **extra_checks,
    }
    return f"""SELECT '{table}', unnest({list(checks)}), count(*), unnest([{", ".join(checks.values())}])
               FROM {table} t LEFT JOIN app_users u ON t.user_id = u.user_id"""


_FACT_AUDITS = [
    _audit_sql(
        "app_sessions",
        "session_start",
        repeated_id="count(*) - count(DISTINCT session_id)",
        date_mismatch="count(*) FILTER (session_date <> session_start::DATE)",
    ),
    _audit_sql(
        "app_events",
        "event_timestamp",
        repeated_id="count(*) - count(DISTINCT event_id)",
    ),
    _audit_sql(
        "subscriptions",
        "change_date",
        churn_before_change="count(*) FILTER (churn_date < change_date)",
    ),
]

AUDIT_TABLE_INTEGRITY_SQL = f"""
SELECT 'app_users' AS table_name, 'flag_order' AS check_name, count(*) AS checked_rows,
       count(*) FILTER ((d30_retained AND d7_retained IS NOT TRUE) OR (d7_retained AND activated IS NOT TRUE))
           AS failed_rows
FROM app_users
UNION ALL {" UNION ALL ".join(_FACT_AUDITS)}
"""


def reconcile_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the session table against the event log and return the mismatched sessions."""
    warehouse = Warehouse(spark, source)
    return quality.reconcile_sessions(warehouse.sessions, warehouse.events)


RECONCILE_SESSIONS_SQL = f"""
WITH logged AS (
    SELECT session_id, list(event_name) AS names, count(*) FILTER (event_name = 'message_sent') AS messages
    FROM (SELECT DISTINCT * FROM app_events WHERE session_id IS NOT NULL) GROUP BY 1
)
SELECT session_id,
       CASE WHEN session_type IS NULL THEN 'no_session' WHEN names IS NULL THEN 'no_events'
            WHEN NOT list_contains(names, 'session_started') THEN 'no_start'
            WHEN NOT list_contains(names, 'session_ended') THEN 'no_end'
            WHEN message_count IS DISTINCT FROM messages THEN 'message_count' END AS problem,
       message_count AS stored_messages, coalesce(messages, 0) AS logged_messages
FROM {DISTINCT_ACTIVE_SESSIONS} FULL JOIN logged USING (session_id) WHERE problem IS NOT NULL
"""
