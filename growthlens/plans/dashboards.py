"""Headline KPIs, dashboard datasets and the saved analysis library."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthlens import domain
from growthlens.jobs import analyses, dashboards
from growthlens.operators import kpis
from growthlens.plans import (
    engagement,
    experiments,
    features,
    funnels,
    retention,
    revenue,
)
from growthlens.plans.sql_fragments import (
    ACTIVE_SESSIONS,
    DISTINCT_ACTIVE_SESSIONS,
    REPORT_DATE,
    churn_label,
    percent,
    percent_of_rows,
    rounded,
    subscription_active_on,
    week_start_sql,
)
from growthlens.runtime import scratch_folder
from growthlens.sources.publishing import publish_table
from growthlens.sources.warehouse import Warehouse


def executive_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return one row of headline user, engagement and revenue KPIs per product."""
    warehouse = Warehouse(spark, source)
    return kpis.executive_kpis(
        warehouse.users, warehouse.sessions, warehouse.subscriptions
    )


EXECUTIVE_KPIS_SQL = f"""
SELECT product, count(*) AS total_users, {percent_of_rows("activated", 1)} AS activation_pct,
       {percent_of_rows("d7_retained", 1)} AS d7_retention_pct,
       {percent_of_rows("d30_retained", 1)} AS d30_retention_pct,
       {percent_of_rows("segment = 'power_user'", 1)} AS power_user_pct,
       (SELECT {rounded("avg(duration_seconds) / 60", 1)} FROM {ACTIVE_SESSIONS} WHERE product = u.product) AS avg_session_mins,
       (SELECT {rounded("avg(message_count)", 1)} FROM {ACTIVE_SESSIONS} WHERE product = u.product) AS avg_msgs_per_session,
       {percent("SELECT count(DISTINCT user_id) FROM subscriptions WHERE product = u.product", "count(*)", 2)}
           AS conversion_pct,
       (SELECT coalesce(sum(revenue_usd), 0)::BIGINT FROM subscriptions WHERE product = u.product) AS mrr_usd
FROM app_users u GROUP BY product
"""


def geo_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Rank countries by user count and by retention, with activation and conversion rates."""
    warehouse = Warehouse(spark, source)
    return kpis.geo_engagement(warehouse.users, warehouse.subscriptions)


GEO_ENGAGEMENT_SQL = f"""
WITH countries AS (
    SELECT country, count(DISTINCT user_id) AS n, count(*) FILTER (activated) AS a, count(*) FILTER (d7_retained) AS d7,
           count(*) FILTER (d30_retained) AS d30, count(subscription_id) AS paid
    FROM app_users LEFT JOIN subscriptions USING (user_id) GROUP BY country
)
SELECT country, n AS total_users, {percent("a", "n", 1)} AS activation_pct, {percent("d7", "n", 1)} AS d7_retention_pct,
       {percent("d30", "n", 1)} AS d30_retention_pct, {percent("paid", "n", 2)} AS conversion_pct,
       (SELECT count(*) + 1 FROM countries WHERE n > c.n) AS rank_by_volume,
       (SELECT count(*) + 1 FROM countries WHERE d7 * c.n > c.d7 * n) AS rank_by_retention
FROM countries c
"""


def kpi_scorecards(spark: SparkSession, source: str) -> DataFrame:
    """Return total, activated, day-7 retained and day-30 retained user counts in one row."""
    return kpis.kpi_scorecards(Warehouse(spark, source).users)


KPI_SCORECARDS_SQL = """
SELECT count(*) AS total_users, count(*) FILTER (activated) AS activated,
       count(*) FILTER (d7_retained) AS d7_retained, count(*) FILTER (d30_retained) AS d30_retained
FROM app_users
"""


def users_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Count users per product."""
    return kpis.users_by_product(Warehouse(spark, source).users)


USERS_BY_PRODUCT_SQL = (
    "SELECT product, count(*) AS user_count FROM app_users GROUP BY 1"
)


def users_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Count users per country."""
    return kpis.users_by_country(Warehouse(spark, source).users)


USERS_BY_COUNTRY_SQL = (
    "SELECT country, count(*) AS user_count FROM app_users GROUP BY 1"
)


def activation_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Compute the activation rate per product."""
    return kpis.activation_by_product(Warehouse(spark, source).users)


ACTIVATION_BY_PRODUCT_SQL = f"""
SELECT product, {percent_of_rows("activated")} AS activation_pct FROM app_users GROUP BY 1
"""


def retention_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Compute the day-7 retention rate per segment."""
    return kpis.retention_by_segment(Warehouse(spark, source).users)


RETENTION_BY_SEGMENT_SQL = f"""
SELECT segment, {percent_of_rows("d7_retained")} AS d7_retention_pct FROM app_users GROUP BY 1
"""


def signups_over_time(spark: SparkSession, source: str) -> DataFrame:
    """Count new and cumulative users per product by day, week and month."""
    return kpis.signups_over_time(Warehouse(spark, source).users)


SIGNUPS_OVER_TIME_SQL = f"""
WITH periods AS (
    SELECT unnest(['day', 'week', 'month']) AS grain, product,
           unnest([signup_date, {week_start_sql("signup_date")}, date_trunc('month', signup_date)::DATE]) AS period_start
    FROM app_users
)
SELECT *, count(*) AS new_users,
       (sum(count(*)) OVER (PARTITION BY grain, product ORDER BY period_start))::BIGINT AS cumulative_users
FROM periods GROUP BY 1, 2, 3
"""


def user_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = domain.REPORT_DATE,
) -> DataFrame:
    """Publish one row per user with usage, churn status and active MRR."""
    warehouse = Warehouse(spark, source)
    summary = kpis.user_summary(
        warehouse.users,
        warehouse.sessions,
        warehouse.events,
        warehouse.subscriptions,
        as_of=as_of,
    )
    return publish_table(
        summary, target or scratch_folder(spark, "user_summary"), "user_summary"
    )


USER_SUMMARY_SQL = f"""
SELECT u.user_id, u.product, segment, count(session_id) AS session_count, count(DISTINCT activity_date) AS active_days,
       coalesce(sum(message_count), 0)::BIGINT AS total_messages, count(DISTINCT feature_name) AS feature_count,
       min(activity_date) AS first_active_date, max(activity_date) AS last_active_date,
       {churn_label("max(activity_date)")} AS churn_status,
       (SELECT count(DISTINCT event_id) FROM app_events WHERE user_id = u.user_id) AS event_count,
       (SELECT max(event_timestamp) FROM app_events WHERE user_id = u.user_id) AS last_event_at,
       (SELECT coalesce(sum(revenue_usd), 0)::BIGINT FROM subscriptions
        WHERE user_id = u.user_id AND {subscription_active_on(REPORT_DATE)}) AS active_mrr_usd
FROM app_users u LEFT JOIN {DISTINCT_ACTIVE_SESSIONS} s ON s.user_id = u.user_id GROUP BY 1, 2, 3
"""


def executive_dashboard_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the six datasets behind the executive dashboard."""
    target = target or scratch_folder(spark, "executive_dashboard")
    return dashboards.refresh_executive_dashboard(
        Warehouse(spark, source).users, target
    )


EXECUTIVE_DASHBOARD_REFRESH_SQL = f"""
SELECT 'kpi_scorecards' AS chart, name AS label, value::DOUBLE AS value FROM (UNPIVOT ({KPI_SCORECARDS_SQL}) ON *)
UNION ALL SELECT 'users_by_product', * FROM ({USERS_BY_PRODUCT_SQL})
UNION ALL SELECT 'activation_by_product', * FROM ({ACTIVATION_BY_PRODUCT_SQL})
UNION ALL SELECT 'signups_over_time', signup_date::VARCHAR, count(*) FROM app_users GROUP BY signup_date
UNION ALL SELECT 'retention_by_segment', * FROM ({RETENTION_BY_SEGMENT_SQL})
UNION ALL SELECT 'users_by_country', * FROM ({USERS_BY_COUNTRY_SQL})
"""


def product_dashboard_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the three event-based datasets behind the product dashboard."""
    target = target or scratch_folder(spark, "product_dashboard")
    return dashboards.refresh_product_dashboard(Warehouse(spark, source).events, target)


PRODUCT_DASHBOARD_REFRESH_SQL = f"""
SELECT * FROM (
    SELECT 'feature_adoption_funnel' AS chart, product AS series, step_name AS label, user_count
    FROM ({funnels.FEATURE_ADOPTION_FUNNEL_SQL})
    UNION ALL SELECT 'weekly_retention_curve', 'all', week_no::VARCHAR, returned_users
    FROM ({retention.WEEKLY_RETENTION_CURVE_SQL})
    UNION ALL SELECT 'feature_breakdown', product, feature_name, user_count FROM ({features.FEATURE_BREAKDOWN_SQL})
) WHERE user_count > 0
"""


def backfill_weekly_kpis(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill executive KPIs for every Monday of the reporting period, in two runs that overlap by a month."""
    target = target or scratch_folder(spark, "weekly_kpis")
    dashboards.backfill_weekly_kpis(
        spark, source, target, domain.PERIOD_START, date(2026, 2, 28)
    )
    return dashboards.backfill_weekly_kpis(
        spark, source, target, date(2026, 2, 1), domain.REPORT_DATE
    )


BACKFILL_WEEKLY_KPIS_SQL = f"""
WITH accounts AS (
    SELECT monday::DATE AS report_date, user_id, product
    FROM range(DATE '2025-11-03', {REPORT_DATE}, INTERVAL 7 DAY) mondays(monday)
    JOIN app_users ON signup_date <= monday
), standing AS (
    SELECT *, report_date - (
               SELECT max(activity_date) FROM {ACTIVE_SESSIONS} WHERE user_id = a.user_id AND activity_date <= report_date
           ) AS gap, (
               SELECT sum(coalesce(revenue_usd, 0)) FROM subscriptions
               WHERE user_id = a.user_id AND {subscription_active_on("report_date")}
           ) AS mrr
    FROM accounts a
)
SELECT report_date, product, count(*) AS total_users, count(*) FILTER (gap < 14) AS active_users,
       count(*) FILTER (gap BETWEEN 14 AND 29) AS at_risk_users, count(*) FILTER (gap >= 30) AS churned_users,
       count(*) FILTER (gap IS NULL) AS never_activated_users, count(mrr) AS paying_users,
       coalesce(sum(mrr), 0)::BIGINT AS active_mrr_usd
FROM standing GROUP BY 1, 2
"""


def run_analysis_library(spark: SparkSession, source: str) -> DataFrame:
    """Save the eighteen standard analyses in two steps: run the first nine, then resume with the rest."""
    target = scratch_folder(spark, "analyses")
    names = list(analyses.ANALYSES)
    analyses.run_analyses(
        spark, source, target, names[: len(names) // 2], run_id="library"
    )
    return analyses.run_analyses(spark, source, target, run_id="library")


_LIBRARY = {
    "onboarding_funnel": funnels.ONBOARDING_FUNNEL_SQL,
    "funnel_by_variant": funnels.FUNNEL_BY_VARIANT_SQL,
    "time_to_activate": funnels.TIME_TO_ACTIVATE_SQL,
    "n_day_retention": retention.N_DAY_RETENTION_SQL,
    "weekly_cohort_activity": retention.WEEKLY_COHORT_ACTIVITY_SQL,
    "churn_status": retention.CHURN_STATUS_SQL,
    "dau_mau_ratio": engagement.DAU_MAU_RATIO_SQL,
    "ab_z_test": experiments.AB_Z_TEST_SQL,
    "ab_secondary_metrics": experiments.AB_SECONDARY_METRICS_SQL,
    "ab_sample_size_check": experiments.AB_SAMPLE_SIZE_CHECK_SQL,
    "feature_adoption": features.FEATURE_ADOPTION_SQL,
    "feature_retention": features.FEATURE_RETENTION_SQL,
    "segment_profile": features.SEGMENT_PROFILE_SQL,
    "upgrade_timing": revenue.UPGRADE_TIMING_SQL,
    "mrr_impact": revenue.MRR_IMPACT_SQL,
    "lifetime_value": revenue.LIFETIME_VALUE_SQL,
    "geo_engagement": GEO_ENGAGEMENT_SQL,
    "executive_kpis": EXECUTIVE_KPIS_SQL,
}

RUN_ANALYSIS_LIBRARY_SQL = " UNION ALL ".join(
    f"""SELECT {number}::BIGINT AS query_no, '{name}' AS analysis, (SELECT count(*) FROM ({sql})) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {sql})) AS column_count"""
    for number, (name, sql) in enumerate(_LIBRARY.items(), start=1)
)
