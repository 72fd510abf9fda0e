"""Upgrades, recurring revenue and lifetime value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthlens import domain
from growthlens.operators import acquisition, revenue
from growthlens.plans.sql_fragments import (
    DISTINCT_ACTIVE_SESSIONS,
    REPORT_DATE,
    percent,
    rounded,
    subscription_active_on,
)
from growthlens.sources.warehouse import Warehouse

_TENURES = f"""(
    SELECT *, coalesce(churn_date <= {REPORT_DATE}, false) AS cancelled,
           greatest(if(cancelled, churn_date, {REPORT_DATE}) - change_date, 0) AS tenure_days
    FROM subscriptions WHERE change_date <= {REPORT_DATE}
)"""


def upgrade_timing(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate free-to-paid upgrades and their revenue by product and days-since-signup bucket."""
    warehouse = Warehouse(spark, source)
    return revenue.upgrade_timing(warehouse.users, warehouse.subscriptions)


UPGRADE_TIMING_SQL = f"""
WITH windows(upgrade_window, last_day) AS (
    VALUES ('0-3 days', 3), ('4-7 days', 7), ('8-14 days', 14), ('15+ days', 9223372036854775807)
), delays AS (
    SELECT s.product, revenue_usd, change_date - signup_date AS delay
    FROM subscriptions s JOIN app_users USING (user_id) WHERE from_plan = 'free'
)
SELECT product, upgrade_window, count(*) AS upgrades, {rounded("avg(delay)", 1)} AS avg_days_to_upgrade,
       {rounded("avg(revenue_usd)", 2)} AS avg_revenue_usd, sum(revenue_usd)::BIGINT AS total_revenue_usd
FROM delays ASOF JOIN windows ON delay <= last_day GROUP BY 1, 2
"""


def mrr_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compute booked MRR and churn per product, and estimate the gain from a 5 pp lift in day-7 retention."""
    warehouse = Warehouse(spark, source)
    return revenue.mrr_impact(warehouse.users, warehouse.subscriptions)


MRR_IMPACT_SQL = f"""
WITH accounts AS (
    SELECT product, count(*) AS total_users,
           {percent("count(*) FILTER (activated AND d7_retained)", "count(*) FILTER (activated)", 1)} AS d7
    FROM app_users GROUP BY product HAVING bool_or(activated)
)
SELECT product, total_users, count(DISTINCT user_id) AS paying_subscribers,
       {percent("paying_subscribers", "total_users", 2)} AS conversion_rate_pct, sum(revenue_usd)::BIGINT AS mrr_usd,
       {rounded("avg(revenue_usd)", 2)} AS arpu_usd,
       {percent("count(churn_date)", "count(*)", 1)} AS subscription_churn_pct, d7 AS current_d7_ret_pct,
       {rounded("(paying_subscribers + 0.015::DOUBLE * total_users) * arpu_usd - mrr_usd", 0)}
           AS incremental_mrr_from_5pp_d7_lift
FROM accounts JOIN subscriptions USING (product) GROUP BY product, total_users, d7
"""


def active_mrr(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Compute monthly recurring revenue (MRR) per product from subscriptions active on the report date."""
    return revenue.active_mrr(Warehouse(spark, source).subscriptions, as_of=as_of)


ACTIVE_MRR_SQL = f"""
SELECT product, count(*) FILTER (running) AS active_subscriptions,
       count(DISTINCT user_id) FILTER (running) AS paying_users,
       coalesce(sum(revenue_usd) FILTER (running), 0)::BIGINT AS active_mrr_usd,
       active_mrr_usd / nullif(paying_users, 0) AS arpu_usd
FROM (SELECT *, {subscription_active_on(REPORT_DATE)} AS running FROM subscriptions) GROUP BY product
"""


def mrr_movements(
    spark: SparkSession,
    source: str,
    *,
    first_month: date = domain.PERIOD_START,
    as_of: date = domain.REPORT_DATE,
) -> DataFrame:
    """Break down each product's monthly MRR change into new, expansion, contraction and churned MRR."""
    return revenue.mrr_movements(
        Warehouse(spark, source).subscriptions,
        first_month=first_month,
        last_month=as_of,
    )


MRR_MOVEMENTS_SQL = f"""
WITH months AS (
    SELECT *, unnest(generate_series(DATE '2025-11-01', DATE '2026-04-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM subscriptions
), balances AS (
    SELECT product, month_start, coalesce(sum(revenue_usd) FILTER ({subscription_active_on("month_start - 1")}), 0) AS a,
           coalesce(sum(revenue_usd) FILTER ({subscription_active_on("last_day(month_start)")}), 0) AS b
    FROM months GROUP BY product, month_start, user_id
)
SELECT product, month_start, sum(a)::BIGINT AS opening_usd, sum(if(a = 0, b, 0))::BIGINT AS new_usd,
       sum(if(a * b <> 0, greatest(b - a, 0), 0))::BIGINT AS expansion_usd,
       sum(if(a * b <> 0, greatest(a - b, 0), 0))::BIGINT AS contraction_usd,
       sum(if(b = 0, a, 0))::BIGINT AS churned_usd, sum(b)::BIGINT AS closing_usd
FROM balances GROUP BY 1, 2
"""


def lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Estimate subscriber lifetime value per product and segment as mean revenue divided by all-time churn rate."""
    warehouse = Warehouse(spark, source)
    return revenue.lifetime_value(warehouse.users, warehouse.subscriptions)


LIFETIME_VALUE_SQL = f"""
WITH payers AS (
    SELECT u.product, segment, count(DISTINCT user_id) AS n, avg(revenue_usd) AS r, count(churn_date) / count(*) AS c
    FROM app_users u JOIN subscriptions USING (user_id) GROUP BY 1, 2 HAVING c > 0
)
SELECT product, segment, n AS subscribers, {rounded("r", 2)} AS arpu_usd, {rounded("c * 100", 1)} AS monthly_churn_pct,
       {rounded("r / c", 0)} AS estimated_ltv_usd
FROM payers
"""


def monthly_churn_ltv(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Estimate lifetime value per product and segment from monthly churn (cancellations per 30 paid days)."""
    warehouse = Warehouse(spark, source)
    return revenue.monthly_churn_ltv(
        warehouse.users, warehouse.subscriptions, as_of=as_of
    )


MONTHLY_CHURN_LTV_SQL = f"""
SELECT u.product, segment, count(*) AS subscription_count, count(*) FILTER (cancelled) AS churned_count,
       sum(tenure_days)::BIGINT AS exposure_days, avg(revenue_usd) AS arpu_usd,
       30 * churned_count / nullif(exposure_days, 0) AS monthly_churn_rate,
       arpu_usd / nullif(monthly_churn_rate, 0) AS estimated_ltv_usd
FROM app_users u JOIN {_TENURES} USING (user_id) GROUP BY 1, 2
"""


def subscription_survival(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve by subscription tenure, per product and plan."""
    return revenue.subscription_survival(
        Warehouse(spark, source).subscriptions, as_of=as_of
    )


SUBSCRIPTION_SURVIVAL_SQL = f"""
WITH ages AS (
    SELECT product, to_plan, age.tenure_days, count(*) AS at_risk,
           count(*) FILTER (cancelled AND t.tenure_days = age.tenure_days) AS cancellations
    FROM (SELECT DISTINCT product, to_plan, tenure_days FROM {_TENURES} WHERE cancelled) age
    JOIN {_TENURES} t USING (product, to_plan) WHERE t.tenure_days >= age.tenure_days GROUP BY 1, 2, 3
)
SELECT *, product(1 - cancellations / at_risk) OVER (PARTITION BY product, to_plan ORDER BY tenure_days) AS survival
FROM ages
"""


def usage_by_plan_held(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate engagement by each user's plan as of the session date."""
    warehouse = Warehouse(spark, source)
    return revenue.usage_by_plan_held(
        warehouse.users, warehouse.sessions, warehouse.subscriptions
    )


USAGE_BY_PLAN_HELD_SQL = f"""
WITH planned AS (
    SELECT s.*, coalesce((
        SELECT to_plan FROM subscriptions b WHERE b.user_id = s.user_id AND {subscription_active_on("s.activity_date")}
        ORDER BY change_date DESC, subscription_id DESC LIMIT 1
    ), plan_type) AS plan_held
    FROM {DISTINCT_ACTIVE_SESSIONS} s LEFT JOIN app_users USING (user_id)
)
SELECT product, plan_held, count(*) AS session_count, count(DISTINCT user_id) AS user_count,
       count(feature_name) AS feature_sessions, avg(message_count) AS avg_messages,
       avg(duration_seconds) / 60 AS avg_minutes
FROM planned GROUP BY 1, 2
"""


def channel_revenue_payback(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Compute billed revenue by signup channel and monthly cohort, and the maximum cost per signup for a 3x return."""
    warehouse = Warehouse(spark, source)
    return acquisition.channel_revenue_payback(
        warehouse.users, warehouse.subscriptions, as_of=as_of
    )


CHANNEL_REVENUE_PAYBACK_SQL = f"""
WITH members AS (
    SELECT user_id, signup_source, date_trunc('month', signup_date)::DATE AS cohort_month
    FROM app_users WHERE signup_date <= {REPORT_DATE}
), cycles AS (
    SELECT *, (change_date + to_months(unnest(range(date_diff('month', change_date, {REPORT_DATE}) + 1))))::DATE AS day
    FROM subscriptions JOIN members USING (user_id)
), bills AS (
    SELECT user_id, greatest(date_diff('month', cohort_month, day), 0) AS month_no, sum(coalesce(revenue_usd, 0)) AS usd
    FROM cycles WHERE day <= {REPORT_DATE} AND (churn_date IS NULL OR day < churn_date) GROUP BY 1, 2
), cells AS (
    SELECT signup_source, cohort_month, month_no, count(*) AS signups, count(usd) AS billed_users,
           coalesce(sum(usd), 0)::BIGINT AS billed_usd
    FROM (SELECT *, unnest(range(date_diff('month', cohort_month, {REPORT_DATE}) + 1)) AS month_no FROM members)
    LEFT JOIN bills USING (user_id, month_no) GROUP BY 1, 2, 3
)
SELECT *, (sum(billed_usd) OVER (PARTITION BY signup_source, cohort_month ORDER BY month_no))::BIGINT AS cumulative_usd,
       cumulative_usd / signups AS revenue_per_signup_usd, revenue_per_signup_usd / 3 AS cost_ceiling_usd
FROM cells
"""


def upgrader_profiles(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Summarize usage before the first paid upgrade for early, middle and late upgraders, per product."""
    warehouse = Warehouse(spark, source)
    return acquisition.upgrader_profiles(
        warehouse.users, warehouse.sessions, warehouse.subscriptions, as_of=as_of
    )


UPGRADER_PROFILES_SQL = f"""
WITH upgraders AS (
    SELECT user_id, u.product, signup_date, min(change_date) AS upgraded_on,
           greatest(upgraded_on - signup_date, 0) AS days
    FROM app_users u JOIN subscriptions USING (user_id) WHERE from_plan = 'free'
    GROUP BY 1, 2, 3 HAVING upgraded_on <= {REPORT_DATE}
), joined AS (
    SELECT u.*, session_id, message_count, duration_seconds, feature_name,
           row_number() OVER (PARTITION BY u.user_id) = 1 AS is_first
    FROM upgraders u LEFT JOIN {DISTINCT_ACTIVE_SESSIONS} s
      ON s.user_id = u.user_id AND activity_date >= signup_date AND activity_date < upgraded_on
)
SELECT product, CASE WHEN days <= 7 THEN 'early' WHEN days <= 14 THEN 'middle' ELSE 'late' END AS timing,
       count(DISTINCT user_id) AS upgraders, (sum(days) FILTER (is_first))::BIGINT AS free_days,
       count(session_id) AS prior_sessions, prior_sessions / nullif(free_days, 0) AS sessions_per_day,
       avg(message_count) AS avg_messages, avg(duration_seconds) / 60 AS avg_minutes,
       100 * count(DISTINCT user_id) FILTER (feature_name IS NOT NULL) / count(DISTINCT user_id) AS feature_user_pct
FROM joined GROUP BY 1, 2
"""
