"""Lifecycle campaign audiences. Each uses only data available before its campaign date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, date_add, struct, when

from growthlens.domain import REPORT_DATE, TASK_TRIAGER
from growthlens.functions.numeric import is_true, zero_if_null
from growthlens.operators.activity import active_sessions, sessions_near_signup


def feature_nudge_audience(
    users: DataFrame,
    sessions: DataFrame,
    *,
    feature: str = "code_generation",
    day: int = 2,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return users who were active before `day` after signup without trying `feature`, with their most used feature."""
    eligible_users = users.filter(col("signup_date") <= as_of - timedelta(days=day))
    feature_sort_key = when(
        col("feature_name").isNotNull(), struct(-col("count"), "feature_name")
    )
    non_adopters = (
        sessions_near_signup(
            eligible_users, active_sessions(sessions), col("day") < day, "feature_name"
        )
        .groupBy("user_id", "feature_name")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("early_sessions"),
            F.min(feature_sort_key)["feature_name"].alias("top_feature"),
            is_true(bool_or(col("feature_name") == feature)).alias("has_tried"),
        )
        .filter(~col("has_tried"))
    )
    return eligible_users.join(non_adopters, "user_id").select(
        "user_id",
        "product",
        date_add("signup_date", day).alias("nudge_date"),
        "early_sessions",
        "top_feature",
    )


def reengagement_audience(
    users: DataFrame,
    sessions: DataFrame,
    *,
    segment: str = TASK_TRIAGER,
    day: int = 5,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return users in `segment` to contact on `day` after signup, with their days of inactivity on that date."""
    eligible_users = users.filter(
        (col("segment") == segment)
        & (col("signup_date") <= as_of - timedelta(days=day))
    )
    activity = (
        sessions_near_signup(
            eligible_users, active_sessions(sessions), col("day") < day
        )
        .groupBy("user_id")
        .agg(count("*").alias("sessions"), F.max("day").alias("last_day"))
    )
    return eligible_users.join(activity, "user_id", "left").select(
        "user_id",
        "product",
        date_add("signup_date", day).alias("contact_date"),
        zero_if_null("sessions").alias("session_count"),
        date_add("signup_date", "last_day").alias("last_active_date"),
        (day - zero_if_null("last_day")).cast("long").alias("idle_days"),
    )
