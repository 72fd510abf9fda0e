"""Markov chain forecast of weekly engagement for existing users."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
)

from growthlens.domain import REPORT_DATE
from growthlens.functions.dates import week_start
from growthlens.functions.numeric import zero_if_null, safe_divide
from growthlens.operators.activity import filter_started_by
from growthlens.operators.engagement import weekly_active_days

# Minimum active days per week for each engagement state, in ascending order.
ENGAGEMENT_STATES = {"idle": 0, "light": 1, "regular": 3, "habit": 5}


def engagement_state_forecast(
    users: DataFrame,
    sessions: DataFrame,
    *,
    as_of: date = REPORT_DATE,
    weeks: int = 12,
    by: Sequence[str] = ("product",),
) -> DataFrame:
    """Forecast users in each of the `ENGAGEMENT_STATES`, from the last week completed by `as_of` to `weeks` ahead.

    Transition probabilities are the observed frequencies over all consecutive weeks since each
    user's signup. A state with no observed transitions is treated as absorbing.
    """
    states = range(len(ENGAGEMENT_STATES))
    origin = col("origin")
    destination = col("destination")

    def estimate_probability(src: int, dst: int) -> Column:
        n_transitions = count_if((origin == src) & (destination == dst))
        return coalesce(
            safe_divide(n_transitions, count(when(origin == src, destination))),
            lit(float(src == dst)),
        )

    def append_next_week(acc: Column, _: Column) -> Column:
        current_counts = element_at(acc, -1)
        next_counts = transform(
            "inflows",
            lambda inflow: sum(inflow[src] * current_counts[src] for src in states),
        )
        return concat(acc, array(next_counts))

    forecast = aggregate(
        array_repeat(lit(0), weeks),
        array("start").cast("array<array<double>>"),
        append_next_week,
    )
    return (
        _weekly_transitions(users, sessions, as_of, by)
        .groupBy(*by)
        .agg(
            array(
                *[
                    count_if((origin == state) & destination.isNull())
                    for state in states
                ]
            ).alias("start"),
            array(
                *[
                    array(*[estimate_probability(src, dst) for src in states])
                    for dst in states
                ]
            ).alias("inflows"),
        )
        .select(*by, posexplode(forecast).alias("weeks_ahead", "expected"))
        .select(
            *by,
            col("weeks_ahead").cast("long"),
            explode(map_from_arrays(lit(list(ENGAGEMENT_STATES)), "expected")).alias(
                "state", "expected_users"
            ),
        )
    )


def _weekly_transitions(
    users: DataFrame, sessions: DataFrame, as_of: date, by: Sequence[str]
) -> DataFrame:
    """Return the state index (`origin`) and next state index, if any (`destination`), per user and completed week.

    Idle weeks are filled in after the join, so they are aggregated map-side and never shuffled.
    """
    first_week = week_start("signup_date")
    last_week = week_start(date_sub(lit(as_of), 6))
    state = sum(
        (col("active_days") >= min_days).cast("int")
        for min_days in list(ENGAGEMENT_STATES.values())[1:]
    )
    history = (
        weekly_active_days(filter_started_by(sessions, as_of))
        .groupBy("user_id")
        .agg(
            map_from_entries(collect_list(struct("week_start", state))).alias(
                "state_in"
            )
        )
    )
    state_sequence = transform(
        sequence(lit(0), datediff(last_week, first_week), lit(7)),
        lambda offset: zero_if_null(col("state_in")[date_add(first_week, offset)]),
    )
    return (
        users.filter(first_week <= last_week)
        .join(history, "user_id", "left")
        .select(*by, state_sequence.alias("path"))
        .select("*", posexplode_outer("path").alias("position", "origin"))
        .select(*by, "origin", get("path", col("position") + 1).alias("destination"))
    )
