"""Feature adoption and segment behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import features
from growthlens.plans.sql_fragments import (
    ACTIVE_SESSIONS,
    DISTINCT_ACTIVE_SESSIONS,
    PARSED_EVENTS,
    percent,
    percent_of_rows,
    rounded,
)
from growthlens.sources.warehouse import Warehouse


def feature_adoption(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions using each feature per product, and report their total as a percentage of active users."""
    return features.feature_adoption(Warehouse(spark, source).sessions)


FEATURE_ADOPTION_SQL = f"""
WITH usage AS (
    SELECT product, count(DISTINCT user_id) AS active_users, count(feature_name) AS n,
           histogram(feature_name)::MAP(VARCHAR, BIGINT) AS uses
    FROM {ACTIVE_SESSIONS} GROUP BY product
)
SELECT product, active_users, coalesce(uses['code_generation'], 0) AS uses_code_gen,
       coalesce(uses['image_input'], 0) AS uses_image_input, coalesce(uses['memory'], 0) AS uses_memory,
       coalesce(uses['plugins'], 0) AS uses_plugins, coalesce(uses['file_upload'], 0) AS uses_file_upload,
       n AS uses_any_feature, {percent("n", "active_users", 1)} AS feature_adoption_pct
FROM usage
"""


def feature_user_adoption(spark: SparkSession, source: str) -> DataFrame:
    """Compute the percentage of each product's active users who used each feature."""
    return features.feature_user_adoption(Warehouse(spark, source).sessions)


FEATURE_USER_ADOPTION_SQL = f"""
SELECT product, feature_name, count(DISTINCT user_id) AS feature_users, active_users,
       {percent("feature_users", "active_users")} AS adoption_pct
FROM {ACTIVE_SESSIONS} JOIN (SELECT product, count(DISTINCT user_id) AS active_users FROM {ACTIVE_SESSIONS} GROUP BY 1) USING (product)
WHERE feature_name IS NOT NULL GROUP BY product, feature_name, active_users
"""


def feature_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compare the retention of feature adopters and non-adopters per product."""
    warehouse = Warehouse(spark, source)
    return features.feature_retention(warehouse.users, warehouse.sessions)


def _retained(day: str, condition: str, decimals: int | None = 1) -> str:
    return percent(
        f"count(*) FILTER ({condition} AND {day}_retained)",
        f"count(*) FILTER ({condition})",
        decimals,
    )


FEATURE_RETENTION_SQL = f"""
SELECT product,
       {_retained("d7", "uses > 0")} AS d7_ret_with_any_feature,
       {_retained("d7", "uses = 0")} AS d7_ret_without_feature,
       {_retained("d30", "uses > 0")} AS d30_ret_with_any_feature,
       {_retained("d30", "uses = 0")} AS d30_ret_without_feature,
       {_retained("d30", "list_contains(used, 'code_generation')")} AS d30_ret_code_gen_users,
       {_retained("d30", "list_contains(used, 'memory')")} AS d30_ret_memory_users
FROM app_users
JOIN (SELECT user_id, count(feature_name) AS uses, list(feature_name) AS used FROM {ACTIVE_SESSIONS} GROUP BY 1) USING (user_id)
GROUP BY product
"""


def feature_opportunities(spark: SparkSession, source: str) -> DataFrame:
    """Classify each product's features as `table_stakes`, `hidden_gem` or `niche` by adoption and retention."""
    warehouse = Warehouse(spark, source)
    return features.feature_opportunities(warehouse.users, warehouse.sessions)


FEATURE_OPPORTUNITIES_SQL = f"""
WITH usage AS (
    SELECT user_id, list(coalesce(feature_name, '')) AS tried,
           unnest(['code_generation', 'image_input', 'memory', 'plugins', 'file_upload']) AS feature
    FROM {ACTIVE_SESSIONS} GROUP BY user_id
), rates AS (
    SELECT product, feature AS feature_name, count(*) FILTER (feature IN tried) AS feature_users,
           {percent_of_rows("feature IN tried")} AS adoption_pct,
           {_retained("d30", "feature IN tried", None)} AS d30_retention_pct,
           {_retained("d30", "feature NOT IN tried", None)} AS others_retention_pct
    FROM app_users JOIN usage USING (user_id) WHERE d30_retained IS NOT NULL GROUP BY 1, 2
)
SELECT *, d30_retention_pct / nullif(others_retention_pct, 0) AS retention_ratio,
       CASE WHEN feature_users >= avg(feature_users) OVER peers THEN 'table_stakes'
            WHEN d30_retention_pct > avg(d30_retention_pct) OVER peers + 1e-9 THEN 'hidden_gem'
            ELSE 'niche' END AS verdict
FROM rates WINDOW peers AS (PARTITION BY product)
"""


def feature_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Count feature events and distinct users by product and feature."""
    return features.feature_breakdown(Warehouse(spark, source).events)


FEATURE_BREAKDOWN_SQL = f"""
WITH counts AS (
    SELECT product, nullif(bag ->> 'feature_name', '') AS feature_name, count(DISTINCT event_id) AS event_count,
           count(DISTINCT user_id) AS user_count
    FROM {PARSED_EVENTS} WHERE event_name = 'feature_used' GROUP BY 1, 2
)
SELECT *, {percent("event_count", "sum(event_count) OVER (PARTITION BY product)")} AS pct_of_product_events FROM counts
"""

_USAGE = {
    "sessions": "count(DISTINCT session_id)",
    "total_messages": "sum(message_count)",
    "msgs_per_session": "avg(message_count)",
    "session_minutes": "avg(duration_seconds) / 60",
    "active_days": "count(DISTINCT session_date)",
    "feature_sessions": "count(feature_name)",
}
_USAGE_COLUMNS = ", ".join(
    f"({agg_expr})::DOUBLE AS {name}" for name, agg_expr in _USAGE.items()
)


def segment_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean per-user usage metrics and retention by product and segment."""
    warehouse = Warehouse(spark, source)
    return features.segment_profile(warehouse.users, warehouse.sessions)


SEGMENT_PROFILE_SQL = f"""
SELECT product, segment, count(*) AS user_count,
       {", ".join(rounded(f"avg({name})", 1) + f" AS avg_{name}" for name in _USAGE)},
       {percent_of_rows("d7_retained", 1)} AS d7_retention_pct,
       {percent_of_rows("d30_retained", 1)} AS d30_retention_pct
FROM app_users JOIN (SELECT user_id, {_USAGE_COLUMNS} FROM {ACTIVE_SESSIONS} GROUP BY 1) USING (user_id) GROUP BY 1, 2
"""


def segment_medians(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact medians of per-user usage metrics by product and segment."""
    warehouse = Warehouse(spark, source)
    return features.segment_medians(warehouse.users, warehouse.sessions)


SEGMENT_MEDIANS_SQL = f"""
SELECT product, segment, count(*) AS user_count, {", ".join(f"median({name}) AS median_{name}" for name in _USAGE)}
FROM app_users JOIN (SELECT user_id, {_USAGE_COLUMNS} FROM {DISTINCT_ACTIVE_SESSIONS} GROUP BY 1) USING (user_id) GROUP BY 1, 2
"""
