"""Onboarding funnel metrics: conversion, drop-off and time to activation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from growthlens.domain import (
    ACCOUNT_CREATED,
    FEATURE_USED,
    FIRST_MESSAGE,
    ONBOARDING_STEP,
    POWER_USER,
    PROFILE_SETUP,
    SESSION_STARTED,
)
from growthlens.functions.dates import day_start, whole_seconds_between
from growthlens.functions.numeric import is_true, percent, total, integer_divide
from growthlens.functions.properties import event_property, property_value
from growthlens.operators.reshape import running_total, explode_rows, union_all
from growthlens.operators.skew import join_dimension

# Onboarding steps in order, mapped to their count columns in `onboarding_funnel`.
ONBOARDING_STEPS = {
    "signup": "step_1_signups",
    "profile_setup": "step_2_profile_setup",
    "first_message": "step_3_first_message",
    "returned": "step_4_returned",
    "activated": "step_5_activated",
}

ADOPTION_STEPS = (ACCOUNT_CREATED, SESSION_STARTED, FEATURE_USED)


def onboarding_step() -> Column:
    """Return an onboarding event's step name. Other events return null without parsing their properties."""
    return when(col("event_name") == ONBOARDING_STEP, property_value("step_name"))


def onboarding_times(
    events: DataFrame, steps: Sequence[str] = (PROFILE_SETUP, FIRST_MESSAGE)
) -> DataFrame:
    """Return the first completion time of each of `steps` as `<step>_at`, per user with an onboarding event."""
    return (
        events.filter(col("event_name") == ONBOARDING_STEP)
        .select(
            "user_id",
            "event_timestamp",
            event_property(events, "step_name").alias("step"),
        )
        .groupBy("user_id")
        .agg(
            *[
                F.min(when(col("step") == step, col("event_timestamp"))).alias(
                    f"{step}_at"
                )
                for step in steps
            ]
        )
    )


def onboarding_funnel(
    users: DataFrame,
    events: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    steps: tuple[str, str] = (PROFILE_SETUP, FIRST_MESSAGE),
) -> DataFrame:
    """Count users at each of the five `ONBOARDING_STEPS` and compute step-to-step conversion rates.

    `steps` holds the logged names of the second and third steps. Each step is counted independently,
    so a rate can exceed 100%; use `feature_adoption_funnel` for an ordered funnel.
    """
    count_cols = list(ONBOARDING_STEPS.values())
    count_exprs = [
        F.count("*"),
        *[F.count(f"{step}_at") for step in steps],
        count_if("d7_retained"),
        count_if((col("segment") == POWER_USER) | col("d30_retained")),
    ]
    return (
        users.join(onboarding_times(events, steps), "user_id", "left")
        .groupBy(*by)
        .agg(
            *[
                expr.alias(name)
                for expr, name in zip(count_exprs, count_cols, strict=True)
            ]
        )
        .select(
            "*",
            *[
                percent(to_col, from_col, 1).alias(
                    f"step{step_no}_to_{step_no + 1}_pct"
                )
                for step_no, (from_col, to_col) in enumerate(
                    pairwise(count_cols), start=1
                )
            ],
            percent(count_cols[-1], count_cols[0], 1).alias("overall_conversion_pct"),
        )
        .orderBy(desc("overall_conversion_pct"), *by)
    )


def funnel_by_variant(
    users: DataFrame,
    events: DataFrame,
    *,
    by: Sequence[str] = ("ab_variant",),
    steps: tuple[str, str] = (PROFILE_SETUP, FIRST_MESSAGE),
) -> DataFrame:
    """Aggregate logged onboarding steps and the stored activation flag by experiment variant."""
    profile_step, message_step = steps
    return (
        users.join(onboarding_times(events, steps), "user_id", "left")
        .groupBy(*by)
        .agg(
            F.count("*").alias("total_users"),
            F.count(f"{profile_step}_at").alias("reached_profile_setup"),
            F.count(f"{message_step}_at").alias("sent_first_message"),
            count_if("activated").alias("activated"),
        )
        .select(
            "*",
            percent("sent_first_message", "total_users", 2).alias(
                "activation_rate_pct"
            ),
            percent("activated", "total_users", 2).alias("full_activation_pct"),
        )
        .orderBy(*by)
    )


def funnel_dropoff(
    funnel: DataFrame,
    *,
    by: Sequence[str] = ("product",),
    steps: Mapping[str, str] = ONBOARDING_STEPS,
) -> DataFrame:
    """Unpivot a wide `funnel` to one row per step, with the drop-off from the previous step.

    `steps` maps step names to the funnel's count columns. The largest percentage drop in each
    group is flagged, with ties going to the earliest step.
    """
    counts = [col(column) for column in steps.values()]
    step_rows = explode_rows(
        {
            "step_no": step_no,
            "step_name": name,
            "user_count": count,
            "previous": previous_count,
        }
        for step_no, (name, count, previous_count) in enumerate(
            zip(steps, counts, [None, *counts]), start=1
        )
    )
    dropoff_window = Window.partitionBy(*by).orderBy(
        desc_nulls_last("drop_pct"), "step_no"
    )
    return (
        funnel.select(*by, step_rows)
        .withColumn("users_lost", col("previous") - col("user_count"))
        .withColumn("drop_pct", percent("users_lost", "previous"))
        .withColumn(
            "is_largest_drop",
            (row_number().over(dropoff_window) == 1) & col("drop_pct").isNotNull(),
        )
        .drop("previous")
    )


def time_to_activate(
    users: DataFrame,
    events: DataFrame,
    *,
    by: Sequence[str] = ("product", "ab_variant"),
    origin: Column | None = None,
    step: str = FIRST_MESSAGE,
    thresholds: tuple[int, int, int] = (5, 10, 30),
    exact: bool = False,
) -> DataFrame:
    """Summarize whole minutes from `origin` (default: signup midnight) to `step`, for activated users with events.

    Users who never logged the step count only in `activated_users`. The first two `thresholds` are
    inclusive upper bounds for cumulative counts; the third is an exclusive lower bound. Quantiles
    are not interpolated, and are approximate unless `exact` is set.
    """
    origin = day_start("signup_date") if origin is None else origin
    # Use two column-pruned scans: user IDs from all events, and properties from onboarding events only.
    step_times = onboarding_times(events, [step]).toDF("user_id", "completed_at")
    completion_times = union_all([events.select("user_id"), step_times]).groupBy(
        "user_id"
    )
    completion_times = completion_times.agg(F.min("completed_at").alias("completed_at"))
    delays = (
        users.filter("activated")
        .join(completion_times, "user_id")
        .select(
            *by,
            integer_divide(
                whole_seconds_between(origin, col("completed_at")), 60
            ).alias("minutes"),
        )
    )
    delays, (median, upper_quartile) = _with_quantiles(delays, by, (0.5, 0.75), exact)
    minutes = col("minutes")
    user_count = col("count")
    completed_count = when(minutes.isNotNull(), user_count)
    *fast_limits, slow_limit = thresholds
    return (
        delays.groupBy(*by)
        .agg(
            F.sum(user_count).alias("activated_users"),
            F.round(F.sum(minutes * user_count) / F.sum(completed_count), 1).alias(
                "avg_minutes"
            ),
            median.cast("double").alias("median_minutes"),
            upper_quartile.cast("double").alias("p75_minutes"),
            *[
                total(when(minutes <= n, user_count)).alias(f"activated_within_{n}min")
                for n in fast_limits
            ],
            total(when(minutes > slow_limit, user_count)).alias(
                f"activated_after_{slow_limit}min"
            ),
        )
        .orderBy(*by)
    )


def _with_quantiles(
    delays: DataFrame, by: Sequence[str], probabilities: Sequence[float], exact: bool
) -> tuple[DataFrame, list[Column]]:
    """Return `delays` with a user `count` per row, and aggregates for the nearest-rank quantiles of `minutes`."""
    minutes = col("minutes")
    if not exact:
        approx_quantiles = percentile_approx(minutes, list(probabilities))
        return delays.withColumn("count", lit(1)), [
            approx_quantiles[index] for index in range(len(probabilities))
        ]
    completed_count = when(minutes.isNotNull(), col("count"))
    cdf = running_total(completed_count, by, "minutes") / F.sum(completed_count).over(
        Window.partitionBy(*by)
    )
    histogram = delays.groupBy(*by, minutes).count().withColumn("share", cdf)
    return histogram, [
        F.min(when(col("share") >= probability, minutes))
        for probability in probabilities
    ]


def activation_gap(
    users: DataFrame,
    events: DataFrame,
    *,
    by: Sequence[str] = ("product", "signup_source"),
) -> DataFrame:
    """Count users who completed an onboarding step, started a session, or completed a step but started no session."""
    name = col("event_name")
    progress = (
        events.filter(name.isin(ONBOARDING_STEP, SESSION_STARTED))
        .groupBy("user_id")
        .agg(
            bool_or(name == ONBOARDING_STEP).alias("has_step"),
            bool_or(name == SESSION_STARTED).alias("has_start"),
        )
    )
    return (
        users.join(progress, "user_id", "left")
        .groupBy(*by)
        .agg(
            F.count("*").alias("signups"),
            count_if("has_step").alias("onboarded"),
            count_if("has_start").alias("started_session"),
            count_if(col("has_step") & ~col("has_start")).alias("stalled"),
        )
        .select(
            "*",
            percent("onboarded", "signups").alias("onboarded_pct"),
            percent("started_session", "signups").alias("started_pct"),
            percent("stalled", "onboarded").alias("stalled_pct"),
        )
    )


def feature_adoption_funnel(
    events: DataFrame,
    *,
    steps: Sequence[str] = ADOPTION_STEPS,
    by: Sequence[str] = ("product",),
) -> DataFrame:
    """Build an ordered funnel of users who log the events in `steps` in chronological order.

    A user reaches a step at its earliest event at or after the time they reached the previous
    step. One aggregation covers the first and last steps, and each intermediate step adds a join
    and an aggregation, which avoids sorting or collecting each user's events.
    """
    event_name = col("event_name")
    event_time = col("event_timestamp")
    reached_at = col("reached_at")
    keyed_events = events.filter(col("user_id").isNotNull()).withColumn(
        "walker", struct(*by, "user_id")
    )
    progress = (
        keyed_events.filter(event_name.isin(steps[0], steps[-1]))
        .groupBy("walker")
        .agg(
            F.min(when(event_name == steps[0], event_time)).alias("reached_at"),
            F.max(when(event_name == steps[-1], event_time)).alias("last_finish"),
            lit(1).alias("depth"),
        )
        .filter(reached_at.isNotNull())
    )
    for step in steps[1:-1]:
        # Include first-step events so the inner join keeps users who never reach this step.
        candidates = keyed_events.filter(event_name.isin(steps[0], step)).select(
            "walker", event_name, event_time
        )
        progress = (
            join_dimension(
                candidates,
                progress,
                ["walker"],
                spread_by="event_timestamp",
                how="inner",
            )
            .groupBy("walker", "last_finish", "depth")
            .agg(
                F.min(
                    when((event_name == step) & (event_time >= reached_at), event_time)
                ).alias("reached_at")
            )
            .withColumn("depth", col("depth") + reached_at.isNotNull().cast("int"))
        )

    depth = col("depth") + is_true(col("last_finish") >= reached_at).cast("int")
    counts = array(*[count_if(col("depth") > index) for index in range(len(steps))])
    funnel = (
        progress.select("walker.*", depth.alias("depth"))
        .groupBy(*by)
        .agg(counts.alias("counts"))
    )
    return _step_rows(funnel, steps, by)


def _step_rows(funnel: DataFrame, steps: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Explode each group's `counts` array into one row per step, with conversion rates."""
    counts = col("counts")
    step_rows = explode_rows(
        {
            "step_no": index + 1,
            "step_name": step,
            "user_count": counts[index],
            "pct_of_first": percent(counts[index], counts[0]),
            "pct_of_previous": (
                percent(counts[index], counts[index - 1]) if index else None
            ),
        }
        for index, step in enumerate(steps)
    )
    return funnel.select(*by, step_rows)
