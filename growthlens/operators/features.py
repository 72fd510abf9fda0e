"""Feature adoption metrics and usage profiles by segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
    when,
)

from growthlens.domain import FEATURE_USED, FEATURES
from growthlens.functions.numeric import is_true, percent, percent_of_rows, safe_divide
from growthlens.functions.properties import event_property
from growthlens.functions.text import null_if_empty
from growthlens.operators.activity import (
    USAGE_MEASURES,
    active_sessions,
    aggregate_per_user,
    usage_per_user,
)
from growthlens.operators.medians import exact_medians
from growthlens.operators.reshape import explode_rows

# Abbreviated feature names used in output column names.
_HEADINGS: Mapping[str, str] = {"code_generation": "code_gen"}


def _feature_label(feature: str) -> str:
    return _HEADINGS.get(feature, feature)


def feature_adoption(
    sessions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Count active users and the session rows that use each feature, per group.

    This legacy report divides sessions by users, so its rate can exceed 100%. It is kept for
    continuity; use `feature_user_adoption` for percentages of users.
    """
    return (
        active_sessions(sessions)
        .groupBy(*by)
        .agg(
            count_distinct("user_id").alias("active_users"),
            *[
                count_if(col("feature_name") == name).alias(
                    f"uses_{_feature_label(name)}"
                )
                for name in features
            ],
            count("feature_name").alias("uses_any_feature"),
        )
        .withColumn(
            "feature_adoption_pct", percent("uses_any_feature", "active_users", 1)
        )
        .orderBy(desc("feature_adoption_pct"), *by)
    )


def feature_user_adoption(
    sessions: DataFrame, *, by: Sequence[str] = ("product",)
) -> DataFrame:
    """Compute the percentage of each group's active users who used each feature."""
    # Also count every session under a null feature, whose user count is then the total of active users.
    feature_keys = explode(array_distinct(array("feature_name", lit(None))))
    return (
        active_sessions(sessions)
        .select(*by, "user_id", feature_keys.alias("feature_name"))
        .groupBy(*by, "feature_name")
        .agg(count_distinct("user_id").alias("feature_users"))
        .withColumn(
            "active_users", F.max("feature_users").over(Window.partitionBy(*by))
        )
        .filter(col("feature_name").isNotNull())
        .withColumn("adoption_pct", percent("feature_users", "active_users"))
    )


def feature_retention(
    users: DataFrame,
    sessions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    features: Sequence[str] = ("code_generation", "memory"),
) -> DataFrame:
    """Compare stored retention of active users who used any feature, no feature, and each of `features`."""
    adoption = aggregate_per_user(
        active_sessions(sessions),
        bool_or(col("feature_name").isNotNull()).alias("is_adopter"),
        *[
            bool_or(col("feature_name") == name).alias(f"used_{name}")
            for name in features
        ],
    )

    def retention_pct(day: str, cohort: str, in_cohort: Column) -> Column:
        retained_count = count_if(in_cohort & col(f"{day}_retained"))
        return percent(retained_count, count_if(in_cohort), 1).alias(
            f"{day}_ret_{cohort}"
        )

    cohorts = {
        "with_any_feature": col("is_adopter"),
        "without_feature": ~col("is_adopter"),
    }
    return (
        users.join(adoption, "user_id")
        .groupBy(*by)
        .agg(
            *[
                retention_pct(day, cohort, in_cohort)
                for day in ("d7", "d30")
                for cohort, in_cohort in cohorts.items()
            ],
            *[
                retention_pct(
                    "d30", f"{_feature_label(name)}_users", col(f"used_{name}")
                )
                for name in features
            ],
        )
        .orderBy(desc_nulls_last("d30_ret_with_any_feature"), *by)
    )


def feature_opportunities(
    users: DataFrame,
    sessions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Classify features by adoption and day-30 retention, among active users with a non-null retention flag.

    `retention_ratio` compares a feature's users with the group's other active users. A feature with
    adoption at or above the group mean is `table_stakes`. Otherwise it is a `hidden_gem` if its
    retention exceeds the mean across the group's features, and `niche` if not.
    """
    usage_flags = [
        bool_or(col("feature_name") == name).alias(f"used_{name}") for name in features
    ]
    usage = aggregate_per_user(active_sessions(sessions), *usage_flags)
    used = col("used")
    retained = col("d30_retained")
    window = Window.partitionBy(*by)
    feature_rows = explode_rows(
        {"feature_name": name, "used": is_true(f"used_{name}")} for name in features
    )
    category = (
        when(col("feature_users") >= avg("feature_users").over(window), "table_stakes")
        .when(
            F.round(col("d30_retention_pct") - avg("d30_retention_pct").over(window), 9)
            > 0,
            "hidden_gem",
        )
        .otherwise("niche")
    )
    return (
        users.filter(retained.isNotNull())
        .join(usage, "user_id")
        .select(*by, retained, feature_rows)
        .groupBy(*by, "feature_name")
        .agg(
            count_if(used).alias("feature_users"),
            percent_of_rows(used).alias("adoption_pct"),
            percent(count_if(used & retained), count_if(used)).alias(
                "d30_retention_pct"
            ),
            percent(count_if(~used & retained), count_if(~used)).alias(
                "others_retention_pct"
            ),
        )
        .withColumns(
            {
                "retention_ratio": safe_divide(
                    "d30_retention_pct", "others_retention_pct"
                ),
                "verdict": category,
            }
        )
    )


def feature_breakdown(
    events: DataFrame, *, by: Sequence[str] = ("product",)
) -> DataFrame:
    """Count distinct feature events and users per feature; events with no feature name are grouped under null."""
    top_level_total = F.sum("event_count").over(Window.partitionBy(by[0]))
    return (
        events.filter(col("event_name") == FEATURE_USED)
        .select(
            "event_id",
            "user_id",
            *by,
            event_property(events, "feature_name").alias("feature_name"),
        )
        .distinct()
        .groupBy(*by, null_if_empty("feature_name").alias("feature_name"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .withColumn(f"pct_of_{by[0]}_events", percent("event_count", top_level_total))
    )


def segment_profile(
    users: DataFrame, sessions: DataFrame, *, by: Sequence[str] = ("product", "segment")
) -> DataFrame:
    """Compute mean usage and stored retention for users with an active session, weighting users equally."""
    return (
        users.join(usage_per_user(sessions, count_copies=True), "user_id")
        .groupBy(*by)
        .agg(
            count("*").alias("user_count"),
            *[
                F.round(avg(measure), 1).alias(f"avg_{measure}")
                for measure in USAGE_MEASURES
            ],
            percent_of_rows("d7_retained", 1).alias("d7_retention_pct"),
            percent_of_rows("d30_retained", 1).alias("d30_retention_pct"),
        )
        .orderBy(by[0], desc_nulls_last("avg_total_messages"), *by[1:])
    )


def segment_medians(
    users: DataFrame, sessions: DataFrame, *, by: Sequence[str] = ("product", "segment")
) -> DataFrame:
    """Compute exact medians of the `segment_profile` measures. Unlike means, these are robust to outlier accounts."""
    measure_values = users.join(
        usage_per_user(sessions, count_copies=False), "user_id"
    ).select(
        *by,
        explode_rows(
            {"measure": measure, "value": col(measure).cast("double")}
            for measure in USAGE_MEASURES
        ),
    )

    def pivot_statistic(measure: str, statistic: str) -> Column:
        return F.max(when(col("measure") == measure, col(statistic)))

    return (
        exact_medians(measure_values, [*by, "measure"], "value")
        .groupBy(*by)
        .agg(
            pivot_statistic("sessions", "value_count").alias("user_count"),
            *[
                pivot_statistic(measure, "median").alias(f"median_{measure}")
                for measure in USAGE_MEASURES
            ],
        )
    )
