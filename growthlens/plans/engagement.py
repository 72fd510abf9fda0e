"""Active user and engagement metrics over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import engagement
from growthlens.plans.sql_fragments import (
    ACTIVE_SESSIONS,
    percent_of_rows,
    rounded,
    week_start_sql,
)
from growthlens.sources.warehouse import Warehouse

_USER_DAYS = f"""(
    SELECT DISTINCT product, user_id, activity_date AS day, {week_start_sql("activity_date")} AS week FROM {ACTIVE_SESSIONS}
)"""


def dau_mau_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Compute the ratio of DAU to the sum of DAU over the last 28 active dates, per product."""
    return engagement.dau_mau_ratio(Warehouse(spark, source).sessions)


DAU_MAU_RATIO_SQL = f"""
WITH days AS (
    SELECT product, day, count(*) AS dau, row_number() OVER (PARTITION BY product ORDER BY day) AS n
    FROM {_USER_DAYS} GROUP BY product, day
)
SELECT product, today.day AS activity_date, today.dau, sum(earlier.dau)::BIGINT AS mau_28d,
       {rounded("today.dau / sum(earlier.dau)", 3)} AS dau_mau_ratio
FROM days today JOIN days earlier USING (product) WHERE today.n - earlier.n BETWEEN 0 AND 27 GROUP BY 1, 2, 3
"""


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact DAU, trailing 28-day active users and stickiness for every date and product."""
    return engagement.rolling_active_users(Warehouse(spark, source).sessions)


ROLLING_ACTIVE_USERS_SQL = f"""
WITH calendar AS (
    SELECT product, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date
    FROM {_USER_DAYS} GROUP BY product
)
SELECT c.product, activity_date, count(*) FILTER (day = activity_date) AS dau, count(DISTINCT user_id) AS mau_28d,
       dau / nullif(mau_28d, 0) AS stickiness
FROM calendar c LEFT JOIN {_USER_DAYS} d ON d.product = c.product AND day BETWEEN activity_date - 27 AND activity_date
GROUP BY 1, 2
"""


def weekly_habit_users(spark: SparkSession, source: str) -> DataFrame:
    """Count users with at least five active days in a week, per product and week."""
    return engagement.weekly_habit_users(Warehouse(spark, source).sessions)


WEEKLY_HABIT_USERS_SQL = f"""
SELECT product, week AS week_start, count(*) AS active_users, count(*) FILTER (days >= 5) AS habit_users,
       {percent_of_rows("days >= 5")} AS habit_pct
FROM (SELECT product, week, count(*) AS days FROM {_USER_DAYS} GROUP BY product, week, user_id) GROUP BY 1, 2
"""


def weekly_growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Split each product's weekly active users into new, retained and resurrected, and count lapsed users."""
    return engagement.weekly_growth_accounting(Warehouse(spark, source).sessions)


WEEKLY_GROWTH_ACCOUNTING_SQL = f"""
WITH calendar AS (
    SELECT product, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
    FROM {_USER_DAYS} GROUP BY product
), standing AS (
    SELECT product, week_start, bool_or(week = week_start) AS now, bool_or(week = week_start - 7) AS last_week,
           bool_or(week < week_start) AS ever
    FROM calendar JOIN {_USER_DAYS} USING (product) GROUP BY product, week_start, user_id
)
SELECT product, week_start, count(*) FILTER (now) AS active_users, count(*) FILTER (now AND NOT ever) AS new_users,
       count(*) FILTER (now AND last_week) AS retained_users,
       count(*) FILTER (now AND ever AND NOT last_week) AS resurrected_users,
       count(*) FILTER (last_week AND NOT now) AS lapsed_users
FROM standing GROUP BY ALL
"""
