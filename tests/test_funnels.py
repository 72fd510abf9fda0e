"""Tests for funnel reports against hand-computed results."""

import pytest
from pyspark.sql.functions import expr

from growthlens.operators import funnels
from tests.builders import at, event, step, user, values


def test_users_count_once_per_step_and_signup_requires_no_events(frames):
    users = frames.users(user("a"), user("silent"))
    events = frames.events(
        step("a", "profile_setup"),
        step("a", "profile_setup"),
        step("unknown", "profile_setup"),
    )
    funnel = funnels.onboarding_funnel(users, events).first()
    assert (
        funnel.step_1_signups,
        funnel.step_2_profile_setup,
        funnel.step1_to_2_pct,
    ) == (2, 1, 50.0)


def test_steps_are_counted_independently_and_empty_step_has_null_rate(frames):
    never_activated = user("b", segment="power_user", activated=False)
    users = frames.users(
        user("a", d7_retained=True, d30_retained=True), never_activated
    )
    funnel = funnels.onboarding_funnel(users, frames.events()).first()
    assert (funnel.step2_to_3_pct, funnel.step4_to_5_pct) == (None, 200.0)


def test_single_and_double_quoted_properties_match_but_malformed_do_not(frames):
    # The last three payloads are intentionally malformed.
    payloads = [
        "{'step_name': 'x'}",
        '{"step_name": "x"}',
        "{'step_name': 'x', 'n",
        "{'step_name': 'x'}{}",
        "step_name: x",
    ]
    users = frames.users(
        *[user(payload, product=str(i)) for i, payload in enumerate(payloads)]
    )
    events = frames.events(
        *[
            event(payload, "onboarding_step_completed", properties=payload)
            for payload in payloads
        ]
    )
    funnel = funnels.funnel_by_variant(users, events, by=["product"], steps=("x", "y"))
    assert values(funnel, "reached_profile_setup") == [1, 1, 0, 0, 0]


def test_largest_dropoff_tie_resolves_to_earliest_step(spark):
    funnel = spark.sql("SELECT 'p' AS product, 8L AS a, 4L AS b, 2L AS c, 3L AS d")
    dropoff = funnels.funnel_dropoff(
        funnel, steps={name: name for name in "abcd"}
    ).orderBy("step_no")
    assert values(dropoff, "users_lost", "drop_pct", "is_largest_drop") == [
        (None, None, False),
        (4, 50.0, True),
        (2, 50.0, False),
        (-1, -50.0, False),
    ]


@pytest.mark.parametrize("exact", [False, True])
def test_minutes_are_truncated_and_users_without_step_only_affect_counts(frames, exact):
    delays = {"a": 359, "b": 600, "c": 1_800, "d": 1_860}
    users = frames.users(*map(user, [*delays, "other_events", "no_events"]))
    steps = [
        step(user_id, "first_message", at(seconds=delay))
        for user_id, delay in delays.items()
    ]
    row = funnels.time_to_activate(
        users, frames.events(*steps, event("other_events", "x")), exact=exact
    ).first()
    assert row[2:] == (5, 19.0, 10.0, 30.0, 1, 2, 1)


def test_negative_delay_truncates_toward_zero(frames):
    origin = expr("TIMESTAMP_NTZ '2026-01-04 00:01:59'")
    events = frames.events(step("a", "first_message"))
    row = funnels.time_to_activate(
        frames.users(user("a")), events, origin=origin, thresholds=(1, 2, 3)
    ).first()
    assert (row.avg_minutes, row.activated_within_1min, row.activated_after_3min) == (
        -1.0,
        1,
        0,
    )


@pytest.mark.parametrize("steps", ["A", "AB", "ABC", "ABCA", "AAB"])
def test_ordered_funnel_matches_reference_implementation(frames, steps):
    histories = ["ABC", "ACB", "BAC", "BABC", "CBA", "CBACBA", "BCABCA", "A", "BC"]
    events = [
        event(history, name, at(hours=hour))
        for history in histories
        for hour, name in enumerate(history)
    ]

    def count_steps_reached(history: str) -> int:
        position = 0
        for reached, name in enumerate(steps):
            position = history.find(name, position)
            if position < 0:
                return reached
        return len(steps)

    funnel = funnels.feature_adoption_funnel(
        frames.events(*events), steps=list(steps), by=["session_id"]
    )
    expected = [
        sum(count_steps_reached(history) > index for history in histories)
        for index in range(len(steps))
    ]
    assert values(funnel.orderBy("step_no"), "user_count") == expected


def test_ordered_funnel_allows_equal_timestamps_and_excludes_other_products(frames):
    events = frames.events(
        event("a", "A"), event("a", "B"), event("a", "C", product="other")
    )
    funnel = funnels.feature_adoption_funnel(events, steps=list("ABC")).orderBy(
        "step_no"
    )
    assert values(funnel, "product") == ["p"] * 3
    assert values(funnel, "user_count", "pct_of_previous") == [
        (1, None),
        (1, 100.0),
        (0, 0.0),
    ]
