"""Lifecycle campaign audiences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthlens import domain
from growthlens.operators import audiences
from growthlens.plans.sql_fragments import DISTINCT_ACTIVE_SESSIONS, REPORT_DATE
from growthlens.runtime import scratch_folder
from growthlens.sources.publishing import publish_table
from growthlens.sources.warehouse import Warehouse


def feature_nudge_audience(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = domain.REPORT_DATE,
) -> DataFrame:
    """Publish the audience for the day-2 code generation nudge, partitioned by campaign date."""
    warehouse = Warehouse(spark, source)
    audience = audiences.feature_nudge_audience(
        warehouse.users, warehouse.sessions, as_of=as_of
    )
    return publish_table(
        audience,
        target or scratch_folder(spark, "feature_nudge"),
        "audience",
        "nudge_date",
    )


FEATURE_NUDGE_AUDIENCE_SQL = f"""
WITH early AS (
    SELECT user_id, u.product, signup_date + 2 AS nudge_date, feature_name, count(*) AS n
    FROM app_users u JOIN {DISTINCT_ACTIVE_SESSIONS} USING (user_id)
    WHERE activity_date < nudge_date AND nudge_date <= {REPORT_DATE} GROUP BY 1, 2, 3, 4
)
SELECT user_id, product, nudge_date, sum(n)::BIGINT AS early_sessions,
       first(feature_name ORDER BY n DESC, feature_name) FILTER (feature_name IS NOT NULL) AS top_feature
FROM early GROUP BY 1, 2, 3 HAVING count(*) FILTER (feature_name = 'code_generation') = 0
"""


def reengagement_audience(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = domain.REPORT_DATE,
) -> DataFrame:
    """Publish the task triagers due a day-5 reminder, with their idle days, partitioned by campaign date."""
    warehouse = Warehouse(spark, source)
    audience = audiences.reengagement_audience(
        warehouse.users, warehouse.sessions, as_of=as_of
    )
    return publish_table(
        audience,
        target or scratch_folder(spark, "reengagement"),
        "audience",
        "contact_date",
    )


REENGAGEMENT_AUDIENCE_SQL = f"""
SELECT u.user_id, u.product, signup_date + 5 AS contact_date, count(session_id) AS session_count,
       max(activity_date) AS last_active_date, signup_date + 5 - coalesce(last_active_date, signup_date) AS idle_days
FROM app_users u LEFT JOIN {DISTINCT_ACTIVE_SESSIONS} s ON s.user_id = u.user_id AND activity_date < signup_date + 5
WHERE segment = 'task_triager' AND signup_date + 5 <= {REPORT_DATE} GROUP BY u.user_id, u.product, signup_date
"""
