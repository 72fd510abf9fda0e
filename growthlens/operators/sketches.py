"""Approximate metrics from mergeable sketches, which shuffle a few kilobytes per group instead of every user id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from growthlens.domain import FEATURES
from growthlens.operators.activity import active_sessions, distinct_active_sessions
from growthlens.operators.reshape import explode_rows
from growthlens.operators.skew import join_dimension

# Sketches of 2^14 slots estimate a distinct count with a standard error of about 0.8%.
SKETCH_LG_K = 14

# Per-partition sketches are first merged into this many groups, so no single task receives them all.
MERGE_GROUPS = 256

# Trailing window lengths in days for `approx_active_users`, and percentiles for `approx_session_quantiles`.
ACTIVE_WINDOW_DAYS = {"dau": 1, "wau_7d": 7, "mau_28d": 28}
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_user_sketches(
    events: DataFrame, *, by: Sequence[str] = ("product",)
) -> DataFrame:
    """Build one HyperLogLog sketch (`users`, at most 16 KB) per group and `activity_date`."""
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy(*by, to_date("event_timestamp").alias("activity_date"))
        .agg(hll_sketch_agg(xxhash64("user_id"), SKETCH_LG_K).alias("users"))
    )


def approx_active_users(
    sketches: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    window_days: Mapping[str, int] = ACTIVE_WINDOW_DAYS,
) -> DataFrame:
    """Estimate distinct users over trailing calendar-day windows, using only the output of `daily_user_sketches`."""
    date_window = Window.partitionBy(*by).orderBy(unix_date("activity_date"))
    return sketches.select(
        *by,
        "activity_date",
        *[
            hll_sketch_estimate(
                hll_union_agg("users").over(date_window.rangeBetween(1 - days, 0))
            ).alias(name)
            for name, days in window_days.items()
        ],
    )


def approx_session_quantiles(
    users: DataFrame,
    sessions: DataFrame,
    *,
    by: Sequence[str] = ("product", "segment"),
    measures: Sequence[str] = ("duration_seconds", "message_count"),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate `PERCENTILES` of each measure over deduplicated active sessions.

    Each estimate is an observed value with a relative rank error of at most `1 / accuracy`.
    """
    enriched_sessions = join_dimension(
        distinct_active_sessions(sessions, "user_id", *measures),
        users.select("user_id", *by),
        ["user_id"],
        spread_by="session_id",
        how="inner",
        hot_keys_from=sessions,
    )
    summaries = [
        struct(
            count(measure).alias("value_count"),
            percentile_approx(measure, list(PERCENTILES.values()), accuracy).alias(
                "points"
            ),
        ).alias(measure)
        for measure in measures
    ]
    return (
        enriched_sessions.groupBy(*by)
        .agg(*summaries)
        .unpivot(list(by), list(measures), "measure", "summary")
        .filter(col("summary.value_count") > 0)
        .select(
            *by,
            "measure",
            "summary.value_count",
            *[
                col("summary.points")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ],
        )
    )


def approx_heavy_users(
    events: DataFrame, *, by: Sequence[str] = ("product",), share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter users by share of a group's event rows, using one frequent-items sketch per group.

    Every user above `share` is returned, and none below half of it. The sketch is sized to keep the
    error under a quarter of `share`, and the threshold is set midway between the two bounds.
    """
    capacity = lit(int(15 / share))
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), capacity)
    candidates = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(2 / share))
    )
    return (
        _group_for_partial_merge(events.filter(col("user_id").isNotNull()), by)
        .agg(
            count("*").alias("events"),
            call_function("approx_top_k_accumulate", col("user_id"), capacity).alias(
                "sketch"
            ),
        )
        .groupBy(*by)
        .agg(F.sum("events").alias("group_events"), candidates.alias("candidates"))
        .select(
            *by,
            inline("candidates").alias("user_id", "estimated_events"),
            "group_events",
        )
        .filter(col("estimated_events") > 0.75 * share * col("group_events"))
        .withColumnRenamed("group_events", f"{by[0]}_events")
    )


def approx_feature_overlap(
    sessions: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Estimate the union and intersection of users for each feature pair, using one theta sketch per feature."""
    feature_sketches = [
        theta_sketch_agg(
            when(col("feature_name") == feature, xxhash64("user_id")), SKETCH_LG_K
        ).alias(feature)
        for feature in features
    ]
    pairs = explode_rows(
        {
            "feature_a": feature_a,
            "feature_b": feature_b,
            "users_either": theta_sketch_estimate(
                theta_union(feature_a, feature_b, SKETCH_LG_K)
            ),
            "users_both": theta_sketch_estimate(
                theta_intersection(feature_a, feature_b)
            ),
        }
        for feature_a, feature_b in combinations(sorted(features), 2)
    )
    return (
        _group_for_partial_merge(active_sessions(sessions), by)
        .agg(*feature_sketches)
        .groupBy(*by)
        .agg(
            *[
                theta_union_agg(feature, SKETCH_LG_K).alias(feature)
                for feature in features
            ]
        )
        .select(*by, pairs)
        .withColumn("users_both", least("users_both", "users_either"))
    )


def _group_for_partial_merge(df: DataFrame, by: Sequence[str]) -> GroupedData:
    return df.withColumn(
        "merge_group", pmod(spark_partition_id(), MERGE_GROUPS)
    ).groupBy(*by, "merge_group")
