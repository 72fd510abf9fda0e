"""Data quality checks to run before reporting."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    to_date,
    when,
)

from growthlens.domain import MESSAGE_SENT, SESSION_ENDED, SESSION_STARTED
from growthlens.functions.numeric import is_true, zero_if_null
from growthlens.operators.activity import active_sessions
from growthlens.operators.reshape import explode_rows
from growthlens.operators.skew import join_dimension


@dataclass(frozen=True)
class TableAudit:
    """Integrity checks for one table. Each check gives the number of failing source rows per row of `rows`."""

    table: DataFrame
    rows: DataFrame
    id_column: str
    checks: Mapping[str, Column]

    def failures(self) -> DataFrame:
        """Return `row_id`, `check_name` and `failed_rows` for every check that an id fails."""
        check_results = explode_rows(
            {"check_name": name, "failed_rows": check.cast("long")}
            for name, check in self.checks.items()
        )
        return self.rows.select(
            col(self.id_column).alias("row_id"), check_results
        ).filter(col("failed_rows") > 0)

    def coverage(self) -> DataFrame:
        """Return `check_name` and `checked_rows` for every check, whether it passed or failed."""
        row_count_df = self.table.agg(count("*").alias("checked_rows"))
        return row_count_df.select(
            explode(lit(list(self.checks))).alias("check_name"), "checked_rows"
        )


def integrity_audits(
    users: DataFrame, sessions: DataFrame, events: DataFrame, subscriptions: DataFrame
) -> dict[str, TableAudit]:
    """Build the duplicate id, referential integrity, date and flag consistency checks, keyed by table name."""
    user_dim = users.select(
        "user_id", col("product").alias("user_product"), "signup_date"
    )
    row_count = col("count")

    def build_audit(
        df: DataFrame,
        id_col: str,
        date_col: str,
        *extra_cols: str,
        **extra_checks: Column,
    ) -> TableAudit:
        distinct_rows = df.groupBy(
            id_col, "user_id", "product", date_col, *extra_cols
        ).count()
        common_checks = {
            "unknown_user": when(col("signup_date").isNull(), row_count),
            "other_product": when(col("product") != col("user_product"), row_count),
            "before_signup": when(to_date(date_col) < col("signup_date"), row_count),
        }
        joined = join_dimension(
            distinct_rows, user_dim, ["user_id"], spread_by=id_col, hot_keys_from=df
        )
        return TableAudit(df, joined, id_col, common_checks | extra_checks)

    activated, d7_retained, d30_retained = map(
        is_true, ("activated", "d7_retained", "d30_retained")
    )
    violates_flag_order = (d30_retained & ~d7_retained) | (d7_retained & ~activated)
    date_mismatches = when(col("session_date") != to_date("session_start"), row_count)
    ends_before_start = col("churn_date") < col("change_date")
    return {
        "app_users": TableAudit(
            users, users, "user_id", {"flag_order": violates_flag_order}
        ),
        "app_sessions": build_audit(
            sessions,
            "session_id",
            "session_start",
            "session_date",
            repeated_id=row_count - 1,
            date_mismatch=date_mismatches,
        ),
        "app_events": build_audit(
            events, "event_id", "event_timestamp", repeated_id=row_count - 1
        ),
        "subscriptions": build_audit(
            subscriptions,
            "subscription_id",
            "change_date",
            "churn_date",
            churn_before_change=ends_before_start,
        ),
    }


def reconcile_sessions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return sessions that differ between the session table and the event log, each with its first failed check."""
    event_name = col("event_name")
    stored_sessions = (
        active_sessions(sessions)
        .groupBy("session_id")
        .agg(
            F.max("message_count").alias("stored_messages"),
            lit(True).alias("is_stored"),
        )
    )
    logged_sessions = (
        events.filter(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            count_distinct(when(event_name == MESSAGE_SENT, col("event_id"))).alias(
                "logged_messages"
            ),
            bool_or(event_name == SESSION_STARTED).alias("has_start"),
            bool_or(event_name == SESSION_ENDED).alias("has_end"),
        )
    )
    mismatch_reason = (
        when(col("is_stored").isNull(), "no_session")
        .when(col("logged_messages").isNull(), "no_events")
        .when(~col("has_start"), "no_start")
        .when(~col("has_end"), "no_end")
        .when(
            ~col("stored_messages").eqNullSafe(col("logged_messages")), "message_count"
        )
    )
    return (
        stored_sessions.join(logged_sessions, "session_id", "full")
        .select(
            "session_id",
            mismatch_reason.alias("problem"),
            "stored_messages",
            "logged_messages",
        )
        .withColumn("logged_messages", zero_if_null("logged_messages"))
        .filter(col("problem").isNotNull())
    )
