"""Acquisition metrics: revenue per signup cohort and usage before the first upgrade."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    greatest,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)

from growthlens.domain import FREE_PLAN, REPORT_DATE
from growthlens.functions.dates import days_between
from growthlens.functions.numeric import percent_of_rows, safe_divide, total
from growthlens.operators.activity import (
    distinct_active_sessions,
    mean_messages,
    mean_minutes,
    session_totals,
)
from growthlens.operators.reshape import running_total, union_all
from growthlens.operators.revenue import running_on

# Minimum ratio of revenue per signup to acquisition cost for a healthy channel.
PAYBACK_MULTIPLE = 3


def monthly_bills(subscriptions: DataFrame, *, as_of: date = REPORT_DATE) -> DataFrame:
    """Return `billed_usd` per user and `bill_month` through `as_of`.

    A subscription is billed on its start date, then on the same day of each month while it is
    active. If a month is too short, it is billed on the last day of that month.
    """
    last_cycle = _calendar_months_between(col("change_date"), lit(as_of))
    billing_date = add_months("change_date", "cycle")
    return (
        subscriptions.filter(col("change_date") <= as_of)
        .withColumn("cycle", explode(sequence(lit(0), last_cycle)))
        .filter(running_on(billing_date) & (billing_date <= as_of))
        .groupBy("user_id", trunc(billing_date, "month").alias("bill_month"))
        .agg(total("revenue_usd").alias("billed_usd"))
    )


def channel_revenue_payback(
    users: DataFrame,
    subscriptions: DataFrame,
    *,
    by: Sequence[str] = ("signup_source",),
    as_of: date = REPORT_DATE,
    multiple: float = PAYBACK_MULTIPLE,
) -> DataFrame:
    """Return revenue and the acquisition cost ceiling for each monthly signup cohort, by months since signup.

    The ceiling is cumulative revenue per signup divided by `multiple`. Bills dated before the
    signup month are attributed to month 0.
    """
    cohort_keys = [*by, "cohort_month"]
    cohort_users = users.filter(col("signup_date") <= as_of).withColumn(
        "cohort_month", trunc("signup_date", "month")
    )
    month_offsets = sequence(
        lit(0), _calendar_months_between(col("cohort_month"), lit(as_of))
    )
    month_spine = (
        cohort_users.groupBy(*cohort_keys)
        .agg(count("*").alias("signups"))
        .withColumn("month_no", explode(month_offsets))
    )
    user_bills = (
        cohort_users.join(monthly_bills(subscriptions, as_of=as_of), "user_id")
        .withColumn(
            "month_no",
            greatest(
                _calendar_months_between(col("cohort_month"), col("bill_month")), lit(0)
            ),
        )
        .groupBy(*cohort_keys, "month_no", "user_id")
        .agg(F.sum("billed_usd").alias("billed_usd"))
    )
    return (
        union_all([month_spine, user_bills])
        .groupBy(*cohort_keys, col("month_no").cast("long").alias("month_no"))
        .agg(
            total("signups").alias("signups"),
            count("user_id").alias("billed_users"),
            total("billed_usd").alias("billed_usd"),
        )
        .withColumn(
            "cumulative_usd", running_total("billed_usd", cohort_keys, "month_no")
        )
        .withColumn("revenue_per_signup_usd", safe_divide("cumulative_usd", "signups"))
        .withColumn("cost_ceiling_usd", col("revenue_per_signup_usd") / multiple)
    )


def upgrader_profiles(
    users: DataFrame,
    sessions: DataFrame,
    subscriptions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    bin_edges: tuple[int, int] = (7, 14),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Summarize usage from signup through the day before the first upgrade, by `early`, `middle` or `late` timing.

    `bin_edges` holds the inclusive upper bounds of `early` and `middle`, in days since signup.
    """
    upgrades = subscriptions.filter(
        (col("from_plan") == FREE_PLAN) & (col("change_date") <= as_of)
    )
    upgraders = users.join(
        upgrades.groupBy("user_id").agg(F.min("change_date").alias("upgraded_on")),
        "user_id",
    )
    daily_keys = ("user_id", "activity_date")
    daily_usage = (
        distinct_active_sessions(
            sessions, *daily_keys, "feature_name", "duration_seconds", "message_count"
        )
        .groupBy(*daily_keys)
        .agg(*session_totals(), count("feature_name").alias("feature_sessions"))
    )
    is_pre_upgrade = (col("activity_date") >= col("signup_date")) & (
        col("activity_date") < col("upgraded_on")
    )
    free_days = greatest(days_between("signup_date", "upgraded_on"), lit(0))
    timing = (
        when(col("days") <= bin_edges[0], "early")
        .when(col("days") <= bin_edges[1], "middle")
        .otherwise("late")
    )
    return (
        upgraders.join(daily_usage, "user_id", "left")
        .groupBy("user_id", *by, free_days.alias("days"))
        .agg(
            *[
                F.sum(when(is_pre_upgrade, col(name))).alias(name)
                for name in daily_usage.drop(*daily_keys).columns
            ]
        )
        .groupBy(*by, timing.alias("timing"))
        .agg(
            count("*").alias("upgraders"),
            F.sum("days").alias("free_days"),
            total("sessions").alias("prior_sessions"),
            safe_divide(total("sessions"), F.sum("days")).alias("sessions_per_day"),
            mean_messages().alias("avg_messages"),
            mean_minutes().alias("avg_minutes"),
            percent_of_rows(col("feature_sessions") > 0).alias("feature_user_pct"),
        )
    )


def _calendar_months_between(start: Column, end: Column) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
