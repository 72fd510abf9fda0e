"""Active users over time.

All window functions run on data aggregated to one row per group and date, never on session or user rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    lag,
    least,
    weekday,
    when,
)

from growthlens.functions.dates import week_start
from growthlens.functions.numeric import count_distinct_small, percent, safe_divide
from growthlens.operators.activity import active_periods, active_sessions
from growthlens.operators.reshape import fill_calendar, running_total, explode_rows


def dau_mau_ratio(
    sessions: DataFrame, *, by: Sequence[str] = ("product",), rows: int = 28
) -> DataFrame:
    """Compute the ratio of DAU to its rolling sum over the last `rows` dates with activity.

    This legacy report counts a user once per active date, and dates without activity lengthen its window.
    It is kept for continuity; use `rolling_active_users` for true distinct counts.
    """
    trailing_window = (
        Window.partitionBy(*by).orderBy("activity_date").rowsBetween(1 - rows, 0)
    )
    return (
        active_sessions(sessions)
        .groupBy(*by, "activity_date")
        .agg(count_distinct("user_id").alias("dau"))
        .withColumn(f"mau_{rows}d", F.sum("dau").over(trailing_window))
        .withColumn("dau_mau_ratio", F.round(safe_divide("dau", f"mau_{rows}d"), 3))
        .orderBy(*by, "activity_date")
    )


def rolling_active_users(
    sessions: DataFrame, *, by: Sequence[str] = ("product",), days: int = 28
) -> DataFrame:
    """Compute exact distinct user counts for each calendar date and the `days`-day window ending on it.

    Each active date emits a +1 delta, followed by a -1 when it leaves the window or the user is next
    active, whichever comes first. The rolling count is the running sum of these deltas, which needs
    only two rows per user and active date regardless of the window length.
    """
    expiry_date = least(date_add("period", days), "next_period")
    deltas = (
        active_periods(sessions, by=by)
        .select(
            *by,
            explode_rows(
                [
                    {"activity_date": col("period"), "dau": 1, "change": 1},
                    {"activity_date": expiry_date, "dau": 0, "change": -1},
                ]
            ),
        )
        .groupBy(*by, "activity_date")
        .agg(F.sum("dau").alias("dau"), F.sum("change").alias("change"))
    )
    mau_column = f"mau_{days}d"
    last_active_date = F.max(when(col("dau") > 0, col("activity_date"))).over(
        Window.partitionBy(*by)
    )
    return (
        fill_calendar(deltas, by, "activity_date")
        .withColumns(
            {
                mau_column: running_total("change", by, "activity_date"),
                "last_active_date": last_active_date,
            }
        )
        .filter(col("activity_date") <= col("last_active_date"))
        .select(
            *by,
            "activity_date",
            "dau",
            mau_column,
            safe_divide("dau", mau_column).alias("stickiness"),
        )
    )


def weekly_active_days(sessions: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Count `active_days` per user and `week_start`."""
    return (
        active_sessions(sessions)
        .groupBy("user_id", *by, week_start("activity_date").alias("week_start"))
        .agg(count_distinct_small(weekday("activity_date")).alias("active_days"))
    )


def weekly_habit_users(
    sessions: DataFrame, *, by: Sequence[str] = ("product",), min_days: int = 5
) -> DataFrame:
    """Count weekly active users and the subset active on at least `min_days` days of the week."""
    return (
        weekly_active_days(sessions, by=by)
        .groupBy(*by, "week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(col("active_days") >= min_days).alias("habit_users"),
        )
        .withColumn("habit_pct", percent("habit_users", "active_users"))
    )


def weekly_growth_accounting(
    sessions: DataFrame, *, by: Sequence[str] = ("product",)
) -> DataFrame:
    """Break down weekly active users into new, retained and resurrected, and count lapsed users."""
    gap_days = datediff("period", "previous_period")
    weekly_counts = (
        active_periods(sessions, by=by, grain="week")
        .groupBy(*by, col("period").alias("week_start"))
        .agg(
            count("*").alias("active_users"),
            count_if(gap_days.isNull()).alias("new_users"),
            count_if(gap_days == 7).alias("retained_users"),
            count_if(gap_days > 7).alias("resurrected_users"),
        )
    )
    active_last_week = lag("active_users", default=0).over(
        Window.partitionBy(*by).orderBy("week_start")
    )
    return fill_calendar(weekly_counts, by, "week_start", step_days=7).withColumn(
        "lapsed_users", active_last_week - col("retained_users")
    )
