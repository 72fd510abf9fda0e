"""Streaming jobs that track user activity from session records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from growthlens.domain import AT_RISK_DAYS, CHURNED_DAYS, REPORT_DATE
from growthlens.functions.numeric import is_true, total
from growthlens.operators.activity import active_sessions
from growthlens.operators.reshape import explode_rows, union_all
from growthlens.sources.table import Table, insert_if_absent, upsert
from growthlens.streaming.plumbing import for_each_batch, for_each_result

# Days of inactivity that trigger each alert.
ALERT_THRESHOLD_DAYS = {"at_risk": AT_RISK_DAYS, "churned": CHURNED_DAYS}


def track_daily_activity(sessions: DataFrame, target: str) -> DataStreamWriter:
    """Maintain exact daily counts of active users, sessions and messages per product.

    Previously seen sessions and users are stored partitioned by date. Each micro-batch is deduplicated
    against the affected partitions, and only new rows increment the counts.
    """
    group_cols = ["product", "activity_date"]
    facts = active_sessions(sessions).select(
        "session_id", "user_id", *group_cols, "message_count"
    )

    def update_daily_counts(batch_df: DataFrame, label: str) -> None:
        spark = batch_df.sparkSession
        seen_sessions = Table(
            spark, f"{target}/seen_sessions", partition_by="activity_date"
        )
        seen_users = Table(spark, f"{target}/seen_users", partition_by="activity_date")
        daily_table = Table(spark, f"{target}/daily_activity")
        insert_if_absent(seen_sessions, batch_df, ["session_id"], label=label)
        new_sessions = seen_sessions.last_written()
        insert_if_absent(
            seen_users,
            new_sessions.select("user_id", *group_cols),
            ["user_id", *group_cols],
            label=label,
        )
        if daily_table.label == label:
            return
        increments = [
            seen_users.last_written().withColumn("dau", lit(1)),
            new_sessions.withColumns(
                {"session_count": lit(1), "total_messages": col("message_count")}
            ),
            *([daily_table.read()] if daily_table.exists else []),
        ]
        sums = [
            total(name).alias(name)
            for name in ("dau", "session_count", "total_messages")
        ]
        daily_table.replace(
            union_all(increments).groupBy(*group_cols).agg(*sums), label=label
        )

    return for_each_batch(facts, target, update_daily_counts)


def daily_activity(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by `track_daily_activity`."""
    return Table(spark, f"{target}/daily_activity").read()


def track_inactivity(
    sessions: DataFrame,
    target: str,
    *,
    alerts: Mapping[str, int] = ALERT_THRESHOLD_DAYS,
) -> DataStreamWriter:
    """Maintain the inactivity `alerts` that no session has invalidated, including future-dated ones.

    Dates are grouped into fixed spans as long as the largest threshold. The state for a user and span
    holds their active dates in that span and the next, the only dates that can trigger or retract its
    alerts. This bounds the size of each state entry, and a session updates only two spans.
    """
    span_days = max(alerts.values())
    epoch_day = unix_date("activity_date")
    span = date_from_unix_date(epoch_day - pmod(epoch_day, lit(span_days)))
    active_dates = (
        active_sessions(sessions)
        .select(
            "user_id",
            "activity_date",
            explode(array(span, date_sub(span, span_days))).alias("span"),
        )
        .groupBy("user_id", "span")
        .agg(sort_array(collect_set("activity_date")).alias("active_on"))
    )
    candidates = explode_rows(
        {"alert": alert, "alert_date": date_add("last_active_date", days)}
        for alert, days in alerts.items()
    )

    def upsert_alerts(changed: DataFrame) -> None:
        valid_alerts = (
            changed.select(
                "*", posexplode("active_on").alias("position", "last_active_date")
            )
            .filter(datediff("last_active_date", "span") < span_days)
            .select(
                "*", get("active_on", col("position") + 1).alias("back_on"), candidates
            )
            .filter(~is_true(col("back_on") <= col("alert_date")))
            .select("user_id", "last_active_date", "alert", "alert_date", "span")
        )
        table = Table(changed.sparkSession, f"{target}/alerts", partition_by="span")
        upsert(table, valid_alerts, ["user_id", "span"], changed=changed)

    return for_each_result(active_dates, target, upsert_alerts)


def active_alerts(
    spark: SparkSession, target: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the `track_inactivity` alerts due by `as_of`. Alerts become due without any new input."""
    return (
        Table(spark, f"{target}/alerts")
        .read()
        .filter(col("alert_date") <= as_of)
        .drop("span")
    )
