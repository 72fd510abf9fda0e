"""KPIs and supporting datasets for the executive dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    rank,
    struct,
    when,
)

from growthlens.domain import POWER_USER, REPORT_DATE
from growthlens.functions.dates import period_start
from growthlens.functions.numeric import (
    zero_if_null,
    percent,
    percent_of_rows,
    safe_divide,
    total,
)
from growthlens.operators.activity import (
    active_sessions,
    activity_calendar,
    churn_label,
    distinct_active_sessions,
    aggregate_per_user,
)
from growthlens.operators.reshape import join_groups, running_total, explode_rows
from growthlens.operators.revenue import running_on

# Stored lifecycle flags, mapped to their percentage column names.
FLAG_HEADINGS = {
    "activated": "activation_pct",
    "d7_retained": "d7_retention_pct",
    "d30_retained": "d30_retention_pct",
}


def executive_kpis(
    users: DataFrame,
    sessions: DataFrame,
    subscriptions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
) -> DataFrame:
    """Compute user, engagement and revenue KPIs, with one row per group.

    Each table is grouped by its own `by` columns, so only the three small aggregates are joined.
    `mrr_usd` includes cancelled subscriptions.
    """
    user_metrics = users.groupBy(*by).agg(
        count("*").alias("total_users"),
        *[
            percent_of_rows(flag, 1).alias(pct_col)
            for flag, pct_col in FLAG_HEADINGS.items()
        ],
        percent_of_rows(col("segment") == POWER_USER, 1).alias("power_user_pct"),
    )
    usage = (
        active_sessions(sessions)
        .groupBy(*by)
        .agg(
            F.round(avg("duration_seconds") / 60, 1).alias("avg_session_mins"),
            F.round(avg("message_count"), 1).alias("avg_msgs_per_session"),
        )
    )
    billing = subscriptions.groupBy(*by).agg(
        count_distinct("user_id").alias("payers"), F.sum("revenue_usd").alias("revenue")
    )
    return (
        join_groups(join_groups(user_metrics, usage, by, "left"), billing, by, "left")
        .withColumns(
            {
                "conversion_pct": percent(zero_if_null("payers"), "total_users", 2),
                "mrr_usd": zero_if_null("revenue"),
            }
        )
        .drop("payers", "revenue")
        .orderBy(desc("d7_retention_pct"), *by)
    )


def geo_engagement(
    users: DataFrame, subscriptions: DataFrame, *, by: Sequence[str] = ("country",)
) -> DataFrame:
    """Compute activation, retention and conversion per country, ranked by user count and by day-7 retention.

    A user with multiple subscriptions counts once per subscription in every rate's numerator. The
    two unpartitioned ranking windows process only one row per country.
    """
    subscription_counts = subscriptions.groupBy("user_id").agg(
        count("*").alias("subscriptions")
    )
    weight = coalesce("subscriptions", lit(1))

    def rank_by(score: Column) -> Column:
        return rank().over(Window.orderBy(score.desc())).cast("long")

    return (
        users.join(subscription_counts, "user_id", "left")
        .groupBy(*by)
        .agg(
            count("*").alias("total_users"),
            *[total(when(col(flag), weight)).alias(flag) for flag in FLAG_HEADINGS],
            total("subscriptions").alias("subscriptions"),
        )
        .select(
            *by,
            "total_users",
            *[
                percent(flag, "total_users", 1).alias(pct_col)
                for flag, pct_col in FLAG_HEADINGS.items()
            ],
            percent("subscriptions", "total_users", 2).alias("conversion_pct"),
            rank_by(col("total_users")).alias("rank_by_volume"),
            rank_by(safe_divide("d7_retained", "total_users")).alias(
                "rank_by_retention"
            ),
        )
        .orderBy(desc("total_users"), *by)
    )


def kpi_scorecards(users: DataFrame) -> DataFrame:
    """Return a single row with the total user count and the count for each lifecycle flag."""
    return users.agg(
        count("*").alias("total_users"),
        *[count_if(flag).alias(flag) for flag in FLAG_HEADINGS],
    )


def users_by_product(users: DataFrame) -> DataFrame:
    """Count users by product."""
    return users.groupBy("product").agg(count("*").alias("user_count"))


def users_by_country(users: DataFrame) -> DataFrame:
    """Count users by country, including those with a null country."""
    return users.groupBy("country").agg(count("*").alias("user_count"))


def activation_by_product(users: DataFrame) -> DataFrame:
    """Compute the percentage of activated users by product."""
    return users.groupBy("product").agg(
        percent_of_rows("activated").alias("activation_pct")
    )


def retention_by_segment(users: DataFrame) -> DataFrame:
    """Compute the day-7 retention percentage by segment."""
    return users.groupBy("segment").agg(
        percent_of_rows("d7_retained").alias("d7_retention_pct")
    )


def signups_over_time(
    users: DataFrame,
    *,
    grains: Sequence[str] = ("day", "week", "month"),
    by: Sequence[str] = ("product",),
) -> DataFrame:
    """Count new and cumulative users per period at each of `grains`, rolled up from a single daily aggregate."""
    periods = explode_rows(
        {"grain": grain, "period_start": period_start(col("signup_date"), grain)}
        for grain in grains
    )
    return (
        users.groupBy(*by, "signup_date")
        .count()
        .select(*by, "count", periods)
        .groupBy("grain", *by, "period_start")
        .agg(F.sum("count").alias("new_users"))
        .withColumn(
            "cumulative_users",
            running_total("new_users", ["grain", *by], "period_start"),
        )
    )


def user_summary(
    users: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    subscriptions: DataFrame,
    *,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Build the base table for ad hoc analysis: one row per user with usage, churn status and active MRR."""
    usage = aggregate_per_user(
        distinct_active_sessions(
            sessions, "user_id", "activity_date", "feature_name", "message_count"
        ),
        count("*").alias("session_count"),
        collect_set("activity_date").alias("active_on"),
        F.sum("message_count").alias("total_messages"),
        count_distinct("feature_name").alias("feature_count"),
    )
    event_metrics = events.groupBy("user_id").agg(
        count_distinct("event_id").alias("event_count"),
        F.max("event_timestamp").alias("last_event_at"),
    )
    billing = (
        subscriptions.filter(running_on(as_of))
        .groupBy("user_id")
        .agg(F.sum("revenue_usd").alias("revenue"))
    )
    return (
        users.join(usage, "user_id", "left")
        .join(event_metrics, "user_id", "left")
        .join(billing, "user_id", "left")
        .select(
            "user_id",
            "product",
            "segment",
            zero_if_null("session_count").alias("session_count"),
            zero_if_null(array_size("active_on")).cast("long").alias("active_days"),
            zero_if_null("total_messages").alias("total_messages"),
            zero_if_null("feature_count").alias("feature_count"),
            array_min("active_on").alias("first_active_date"),
            array_max("active_on").alias("last_active_date"),
            churn_label(array_max("active_on"), as_of).alias("churn_status"),
            zero_if_null("event_count").alias("event_count"),
            "last_event_at",
            zero_if_null("revenue").alias("active_mrr_usd"),
        )
    )


def kpi_snapshots(
    users: DataFrame,
    sessions: DataFrame,
    subscriptions: DataFrame,
    *,
    report_dates: Sequence[date],
    by: Sequence[str] = ("product",),
) -> DataFrame:
    """Compute user counts by churn status, paying users and active MRR as of each of `report_dates`.

    Each table is read and joined once, regardless of the number of dates.
    """
    dates = lit(list(report_dates)).cast("array<date>")
    as_of = col("report_date")
    billing = (
        subscriptions.withColumn("report_date", explode(F.filter(dates, running_on)))
        .groupBy("user_id", "report_date")
        .agg(total("revenue_usd").alias("mrr"))
        .groupBy("user_id")
        .agg(
            map_from_entries(collect_list(struct("report_date", "mrr"))).alias("mrr_on")
        )
    )
    statuses = ("active", "at_risk", "churned", "never_activated")
    return (
        users.join(activity_calendar(sessions), "user_id", "left")
        .join(billing, "user_id", "left")
        .withColumn(
            "report_date",
            explode(F.filter(dates, lambda day: day >= col("signup_date"))),
        )
        .withColumn(
            "last_active_date",
            array_max(F.filter("active_on", lambda day: day <= as_of)),
        )
        .withColumns(
            {
                "status": churn_label(col("last_active_date"), as_of),
                "mrr": col("mrr_on")[as_of],
            }
        )
        .groupBy("report_date", *by)
        .agg(
            count("*").alias("total_users"),
            *[
                count_if(col("status") == status).alias(f"{status}_users")
                for status in statuses
            ],
            count("mrr").alias("paying_users"),
            total("mrr").alias("active_mrr_usd"),
        )
    )
