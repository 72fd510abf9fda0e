"""Retention and churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthlens import domain
from growthlens.operators import retention
from growthlens.plans.sql_fragments import (
    ACTIVE_SESSIONS,
    DISTINCT_ACTIVE_SESSIONS,
    REPORT_DATE,
    churn_label,
    percent,
    percent_of_rows,
    rounded,
    week_start_sql,
)
from growthlens.sources.warehouse import Warehouse


def n_day_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute day 1, 3, 7, 14, 21 and 30 retention rates per product."""
    warehouse = Warehouse(spark, source)
    return retention.n_day_retention(warehouse.users, warehouse.sessions)


_RETURN_DAYS = {
    1: [1, 2],
    3: [2, 3, 4],
    7: [6, 7, 8],
    14: [13, 14, 15],
    21: [20, 21, 22],
    30: [28, 29, 30, 31],
}
_RETURN_COUNTS = [
    f"count(*) FILTER (list_has_any(days, {days})) AS returned_d{n}"
    for n, days in _RETURN_DAYS.items()
]
_RETURN_RATES = [
    percent(f"returned_d{n}", "cohort_size", 1) + f" AS d{n}_retention_pct"
    for n in _RETURN_DAYS
]

N_DAY_RETENTION_SQL = f"""
WITH visits AS (
    SELECT user_id, list(day) AS days
    FROM (SELECT user_id, activity_date - min(activity_date) OVER (PARTITION BY user_id) AS day FROM {ACTIVE_SESSIONS})
    GROUP BY user_id
)
SELECT product, count(*) AS cohort_size, {", ".join(_RETURN_COUNTS + _RETURN_RATES)}
FROM app_users LEFT JOIN visits USING (user_id) WHERE activated GROUP BY product
"""


def retention_cliff(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Compute daily retention over 30 days per product and flag the largest statistically significant drop."""
    warehouse = Warehouse(spark, source)
    return retention.retention_cliff(warehouse.users, warehouse.sessions, as_of=as_of)


RETENTION_CLIFF_SQL = f"""
WITH chances AS (
    SELECT user_id, min(activity_date) AS day_zero, unnest(range(1, 31)) AS day_no FROM {ACTIVE_SESSIONS} GROUP BY user_id
), outcomes AS (
    SELECT *, EXISTS (FROM {ACTIVE_SESSIONS} WHERE user_id = c.user_id AND activity_date - day_zero = day_no) AS came_back
    FROM chances c
), curve AS (
    SELECT product, day_no, count(*) AS eligible_users, count(*) FILTER (came_back) AS returned_users,
           {percent_of_rows("came_back")} AS retention_pct
    FROM outcomes JOIN app_users USING (user_id) WHERE {REPORT_DATE} - day_zero >= day_no GROUP BY 1, 2
), drops AS (
    SELECT *, lag(retention_pct) OVER pair - retention_pct AS drop_pp,
           sum(returned_users) OVER pair / sum(eligible_users) OVER pair AS p,
           100 * sqrt(p * (1 - p) * (1 / eligible_users + 1 / lag(eligible_users) OVER pair)) AS drop_se_pp
    FROM curve WINDOW pair AS (PARTITION BY product ORDER BY day_no ROWS 1 PRECEDING)
)
SELECT * EXCLUDE (p), day_no IN (
    SELECT day_no FROM drops WHERE product = d.product AND drop_pp > 2.924665 * drop_se_pp
    ORDER BY drop_pp DESC, day_no LIMIT 1
) AS is_cliff
FROM drops d
"""


def weekly_cohort_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count active users by signup week, product and weeks since signup."""
    warehouse = Warehouse(spark, source)
    return retention.weekly_cohort_activity(warehouse.users, warehouse.sessions)


WEEKLY_COHORT_ACTIVITY_SQL = f"""
SELECT {week_start_sql("signup_date")} AS cohort_week, u.product,
       ({week_start_sql("activity_date")} - {week_start_sql("signup_date")}) // 7 AS weeks_since_signup,
       count(DISTINCT user_id) AS cohort_size, count(DISTINCT user_id) AS active_users, 100::DOUBLE AS retention_pct
FROM app_users u JOIN {ACTIVE_SESSIONS} USING (user_id)
WHERE activated AND weeks_since_signup BETWEEN 0 AND 12 GROUP BY 1, 2, 3
"""


def cohort_retention_heatmap(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Compute retention as a share of each full weekly signup cohort, pivoted by weeks since signup."""
    warehouse = Warehouse(spark, source)
    return retention.cohort_retention_heatmap(
        warehouse.users, warehouse.sessions, as_of=as_of
    )


_HEATMAP_CELLS = [
    f"CASE WHEN cohort_week + {7 * n} <= {REPORT_DATE} THEN "
    + percent_of_rows(f"list_contains(weeks, cohort_week + {7 * n})")
    + f" END AS week_{n}"
    for n in range(13)
]

COHORT_RETENTION_HEATMAP_SQL = f"""
WITH members AS (
    SELECT product, {week_start_sql("signup_date")} AS cohort_week, (
        SELECT list({week_start_sql("activity_date")}) FROM {ACTIVE_SESSIONS} s
        WHERE s.user_id = u.user_id AND activity_date <= {REPORT_DATE}
    ) AS weeks
    FROM app_users u WHERE activated AND signup_date <= {REPORT_DATE}
)
SELECT product, cohort_week, count(*) AS cohort_size, {", ".join(_HEATMAP_CELLS)}
FROM members GROUP BY product, cohort_week
"""


def cohort_retention_trend(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Estimate the retention trend across successive weekly signup cohorts for each product."""
    warehouse = Warehouse(spark, source)
    return retention.cohort_retention_trend(
        warehouse.users, warehouse.sessions, as_of=as_of
    )


COHORT_RETENTION_TREND_SQL = f"""
WITH ages AS (
    SELECT *, {week_start_sql("signup_date")} AS cohort_week, unnest(range(1, 13)) AS age FROM app_users WHERE activated
), points AS (
    SELECT product, age, (cohort_week - DATE '2026-01-04') / 7 AS x, EXISTS (
        FROM {ACTIVE_SESSIONS} WHERE user_id = a.user_id AND activity_date - cohort_week BETWEEN 7 * age AND 7 * age + 6
    )::INT AS y
    FROM ages a WHERE {REPORT_DATE} - cohort_week >= 7 * age + 6
)
SELECT product, age AS weeks_since_signup, count(*) AS user_count, 100 * avg(y) AS retention_pct,
       CASE WHEN min(x) < max(x) THEN 100 * regr_slope(y, x) END AS slope_pp,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) * sqrt(count(*)) END AS trend_z
FROM points GROUP BY 1, 2
"""


def weekly_retention_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of new accounts that start a session in each seven-day period after signup."""
    return retention.weekly_retention_curve(Warehouse(spark, source).events)


WEEKLY_RETENTION_CURVE_SQL = f"""
WITH accounts AS (
    SELECT user_id, min(event_timestamp)::DATE AS day_zero FROM app_events
    WHERE event_name = 'account_created' AND user_id IS NOT NULL GROUP BY user_id
), weeks AS (
    SELECT week_no, (SELECT count(*) FROM accounts) AS starters, (
        SELECT count(DISTINCT user_id) FROM accounts JOIN app_events USING (user_id)
        WHERE event_name = 'session_started' AND floor((event_timestamp::DATE - day_zero) / 7) = week_no
    ) AS returned_users
    FROM range(13) AS numbers(week_no)
)
SELECT *, {percent("returned_users", "starters")} AS retention_pct FROM weeks
"""


def churn_status(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Count active, at-risk, churned and never-activated users per product and segment."""
    warehouse = Warehouse(spark, source)
    return retention.churn_status(warehouse.users, warehouse.sessions, as_of=as_of)


_LAST_SEEN = f"""(
    SELECT user_id, max(activity_date) AS seen, count(DISTINCT activity_date) AS days FROM {ACTIVE_SESSIONS} GROUP BY 1
)"""

CHURN_STATUS_SQL = f"""
WITH statuses AS (
    SELECT product, segment, {churn_label("seen")} AS churn_status, count(*) AS user_count,
           {rounded("avg(days)", 1)} AS avg_active_days,
           {rounded(f"avg({REPORT_DATE} - seen)", 1)} AS avg_days_since_last_session
    FROM app_users LEFT JOIN {_LAST_SEEN} USING (user_id) GROUP BY 1, 2, 3
)
SELECT *, {percent("user_count", "sum(user_count) OVER (PARTITION BY product)", 1)} AS pct_of_product_users
FROM statuses
"""


def days_to_churn(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Compute the mean and median days from signup to last activity for churned users, per product and segment."""
    warehouse = Warehouse(spark, source)
    return retention.days_to_churn(warehouse.users, warehouse.sessions, as_of=as_of)


DAYS_TO_CHURN_SQL = f"""
SELECT product, segment, count(*) AS churned_users, avg(seen - signup_date) AS avg_days_to_churn,
       median(seen - signup_date) AS median_days_to_churn
FROM app_users JOIN {_LAST_SEEN} USING (user_id) WHERE {REPORT_DATE} - seen >= 30 GROUP BY ALL
"""


def first_week_signals(
    spark: SparkSession, source: str, *, as_of: date = domain.REPORT_DATE
) -> DataFrame:
    """Correlate first-week engagement metrics with day-30 retention."""
    warehouse = Warehouse(spark, source)
    return retention.first_week_signals(
        warehouse.users, warehouse.sessions, as_of=as_of
    )


FIRST_WEEK_SIGNALS_SQL = f"""
WITH days AS (
    SELECT u.user_id, u.product, s.* EXCLUDE (user_id, product), activity_date - signup_date AS day,
           day BETWEEN 0 AND 6 AS early
    FROM app_users u LEFT JOIN {DISTINCT_ACTIVE_SESSIONS} s USING (user_id) WHERE signup_date <= DATE '2026-03-30'
), signals AS (
    SELECT product, count(*) FILTER (day BETWEEN 28 AND 31) > 0 AS retained,
           unnest(['sessions', 'active_days', 'messages', 'minutes', 'features']) AS signal_name,
           unnest([
               count(*) FILTER (early), count(DISTINCT day) FILTER (early),
               coalesce(sum(message_count) FILTER (early), 0), coalesce(sum(duration_seconds) FILTER (early), 0) / 60,
               count(DISTINCT feature_name) FILTER (early)
           ]) AS signal
    FROM days GROUP BY user_id, product
)
SELECT product, signal_name, count(*) FILTER (retained) AS retained_users,
       count(*) FILTER (NOT retained) AS other_users,
       avg(signal) FILTER (retained) AS retained_mean, avg(signal) FILTER (NOT retained) AS other_mean,
       CASE WHEN count(DISTINCT signal) > 1 AND count(DISTINCT retained) > 1
            THEN corr(signal, retained::INT) END AS correlation
FROM signals GROUP BY product, signal_name
"""
