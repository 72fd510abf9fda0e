"""Tests for reports on small datasets with hand-calculated expected values."""

import json
from datetime import date
from random import Random

from growthlens.jobs.dashboards import refresh_product_dashboard
from growthlens.operators import (
    acquisition,
    audiences,
    experiments,
    export,
    features,
    funnels,
    kpis,
    preparation,
    profiling,
    quality,
    records,
    retention,
)
from tests.builders import at, day, event, session, step, subscription, user, values
from tests.comparison import assert_same_rows


def feature_event(user_id: str | None, feature_name: str, day_offset: int = 0) -> dict:
    return event(
        user_id, "feature_used", at(day_offset), f"{{'feature_name': '{feature_name}'}}"
    )


def test_activation_gap_counts_users_with_onboarding_step_but_no_session(frames):
    steps = [step(user_id, "profile_setup") for user_id in ("a", "a", "b", "unknown")]
    events = frames.events(
        *steps, event("b", "session_started"), event("c", "session_started")
    )
    gap = funnels.activation_gap(frames.users(*map(user, "abcde")), events)
    assert_same_rows(gap.collect(), [("p", None, 5, 2, 2, 1, 40.0, 40.0, 50.0)])


def test_retention_cliff_detects_synthetic_drop_and_ignores_noise(frames):
    rng = Random(0)
    scenarios = {
        "cliff": (400, 0.6, 0.2),
        "flat": (400, 0.4, 0.4),
        "tiny": (8, 0.4, 0.4),
    }
    users, sessions = [], []
    for product, (user_count, p_before, p_after) in scenarios.items():
        for user_id in (f"{product}{i}" for i in range(user_count)):
            users.append(user(user_id, product=product))
            sessions += [
                session(user_id, n)
                for n in range(13)
                if not n or rng.random() < (p_before if n < 7 else p_after)
            ]
    curve = retention.retention_cliff(
        frames.users(*users), frames.sessions(*sessions), days=12
    )
    assert values(curve.filter("is_cliff"), "product", "day_no") == [("cliff", 7)]


def test_retention_trend_is_positive_when_newer_cohort_is_fully_retained(frames):
    users = frames.users(
        user("a"),
        user("b"),
        user("c", signup_date=day(7)),
        user("d", signup_date=day(8)),
    )
    sessions = frames.sessions(session("a", 1), session("c", 14), session("d", 20))
    trend = retention.cohort_retention_trend(
        users, sessions, max_weeks=1, as_of=day(20)
    )
    assert_same_rows(trend.collect(), [("p", 1, 4, 50.0, 100.0, 2.0)])


def test_retention_curve_counts_weeks_from_first_signup_event(frames):
    signups = [
        event(user_id, "account_created", at(offset))
        for user_id, offset in zip("aab", (1, 5, 0))
    ]
    returns = [
        event(user_id, "session_started", at(offset))
        for user_id, offset in zip("aabbc", (0, 7, 6, 7, 1))
    ]
    curve = retention.weekly_retention_curve(
        frames.events(*signups, *returns), max_weeks=2
    )
    assert_same_rows(
        curve.collect(), [(0, 2, 2, 100.0), (1, 2, 1, 50.0), (2, 2, 0, 0.0)]
    )


def test_lift_and_sample_ratio_are_evaluated_per_subgroup(frames):
    control = [user(f"c{n}", platform="ios", activated=n < 1) for n in range(4)]
    treatment = [
        user(f"t{n}", platform="ios", ab_variant="treatment", activated=n < 11)
        for n in range(12)
    ]
    users = frames.users(
        *control,
        *treatment,
        user("alone"),
        user("outside", ab_variant=None, platform="ios"),
    )
    # The pooled rate is 3/4, so the standard error is sqrt(3/16 * (1/4 + 1/12)) = 1/4.
    assert_same_rows(
        experiments.ab_subgroup_effects(users, dimensions=["platform"]).collect(),
        [
            ("platform", "ios", 4, 12, 200 / 3, 8 / 3, True, 2.0),
            ("platform", None, 1, 0, None, None, False, -1.0),
        ],
    )


def test_features_are_classified_by_adoption_then_retention(frames):
    users = frames.users(
        *[user(user_id, d30_retained=user_id in "ab") for user_id in "abcd"],
        user("too young"),
    )
    adopters = {"wide": ["a", "b", "c", "too young"], "gem": ["a"], "dud": ["d"]}
    sessions = frames.sessions(
        *[
            session(user_id, features_used=feature)
            for feature, ids in adopters.items()
            for user_id in ids
        ]
    )
    assert_same_rows(
        features.feature_opportunities(
            users, sessions, features=list(adopters)
        ).collect(),
        [
            ("p", "wide", 3, 75.0, 200 / 3, 0.0, None, "table_stakes"),
            ("p", "gem", 1, 25.0, 100.0, 100 / 3, 3.0, "hidden_gem"),
            ("p", "dud", 1, 25.0, 0.0, 200 / 3, 0.0, "niche"),
        ],
    )


def test_feature_breakdown_deduplicates_events_and_keeps_unnamed_features(frames):
    duplicate_event = feature_event("a", "memory")
    other_events = [
        feature_event("a", "memory"),
        feature_event(None, "memory"),
        feature_event("b", ""),
    ]
    breakdown = features.feature_breakdown(
        frames.events(duplicate_event, duplicate_event, *other_events)
    )
    assert_same_rows(
        breakdown.collect(), [("p", "memory", 3, 1, 75.0), ("p", None, 1, 1, 25.0)]
    )


def test_product_dashboard_omits_data_points_with_no_users(frames, tmp_path):
    signups = [event(user_id, "account_created") for user_id in "ab"]
    events = frames.events(
        *signups, event("a", "session_started", at(8)), feature_event("a", "memory", 2)
    )
    assert_same_rows(
        refresh_product_dashboard(events, str(tmp_path)).collect(),
        [
            ("feature_adoption_funnel", "p", "account_created", 2),
            ("feature_adoption_funnel", "p", "session_started", 1),
            ("weekly_retention_curve", "all", "1", 1),
            ("feature_breakdown", "p", "memory", 1),
        ],
    )


def test_user_summary_includes_users_without_activity(frames):
    dup_session = session("a", 1, message_count=4, features_used="memory")
    dup_event = event("a", "x", at(3))
    sessions = frames.sessions(
        dup_session,
        dup_session,
        session("a", 1),
        session("a", 6),
        session("a", 9, session_type="bounce"),
    )
    subscriptions = frames.subscriptions(
        subscription("a"), subscription("a", churn_date=day(20))
    )
    users = frames.users(user("a"), user("b"))
    events = frames.events(dup_event, dup_event)
    assert_same_rows(
        kpis.user_summary(
            users, sessions, events, subscriptions, as_of=day(20)
        ).collect(),
        [
            ("a", "p", None, 3, 2, 6, 1, day(1), day(6), "at_risk", 1, at(3), 20),
            ("b", "p", None, 0, 0, 0, 0, None, None, "never_activated", 0, None, 0),
        ],
    )


def test_nudge_audience_includes_only_active_non_adopters(frames):
    users = frames.users(
        user("due"), user("tried"), user("idle"), user("new", signup_date=day(1))
    )
    usage = [
        ("due", 0, "plugins"),
        ("due", 1, "memory"),
        ("due", 2, "code_generation"),
        ("new", 1, None),
    ]
    sessions = [
        session(user_id, offset, features_used=feature)
        for user_id, offset, feature in [*usage, ("tried", 1, "code_generation")]
    ]
    audience = audiences.feature_nudge_audience(
        users, frames.sessions(*sessions), as_of=day(2)
    )
    assert audience.collect() == [("due", "p", day(2), 2, "memory")]


def test_reengagement_audience_counts_inactive_days_until_contact_date(frames):
    users = frames.users(
        user("a", segment="task_triager"), user("b", segment="task_triager"), user("c")
    )
    audience = audiences.reengagement_audience(
        users, frames.sessions(*[session("a", offset) for offset in (0, 3, 5)])
    )
    assert_same_rows(
        audience.collect(),
        [("a", "p", day(5), 2, day(3), 2), ("b", "p", day(5), 0, None, 5)],
    )


def test_csv_schema_inference_uses_most_frequent_type(frames):
    texts = ["n,when,note", "1,2026-01-04,", "2,soon,", "x,2026-02-01,", "too,short"]
    lines = [
        {"table_name": "t", "file_name": "f", "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    assert_same_rows(
        records.detect_csv_schema(frames.table("upload_lines", *lines)).collect(),
        [
            ("t", 1, "n", "bigint", 2, 1, 0),
            ("t", 2, "when", "date", 2, 1, 0),
            ("t", 3, "note", "string", 0, 0, 3),
        ],
    )


def test_enrich_sessions_keeps_session_date_for_unmatched_users(frames):
    reports = [
        session("a", 5, report_id=1, session_id="friday"),
        session("x", 6, report_id=2, session_id="saturday"),
    ]
    users = frames.users(user("a", platform="ios"))
    assert_same_rows(
        preparation.enrich_sessions(
            frames.table("session_feed", *reports), users
        ).collect(),
        [
            (1, "friday", "a", at(5, hours=12), day(5), True, "p", "ios", 5),
            (2, "saturday", "x", at(6, hours=12), day(6), False, None, None, None),
        ],
    )


def test_subscription_prices_and_cancellations_respect_as_of_date(frames):
    changes = frames.table(
        "plan_changes",
        subscription("a", 5, change_id=1, churn_date=day(10)),
        subscription("a", 10, change_id=2, churn_date=day(11), to_plan="Pro"),
        subscription("a", 11, change_id=3),
    )
    prices = frames.table("plan_prices", {"plan_type": "pro", "price_usd": 9})
    priced = preparation.price_subscriptions(changes, prices, as_of=day(10))
    assert sorted(values(priced, "change_id", "revenue_usd", "churn_date")) == [
        (1, 9, day(10)),
        (2, None, None),
    ]


def test_signup_event_includes_non_null_user_attributes(frames):
    *columns, properties = preparation.signup_events(
        frames.users(user("a", country="NA"))
    ).first()
    assert columns == ["a", "p", "account_created", at(0), None, None]
    assert json.loads(properties) == {
        "plan_type": "free",
        "country": "NA",
        "ab_variant": "control",
    }


def test_flatten_events_joins_user_attributes_and_extracts_properties(frames):
    matched = event(
        "a",
        "feature_used",
        at(seconds=61.5),
        "{'feature_name': 'memory', 'n': 7}",
        event_id="1",
    )
    unmatched = event("x", "session_started", properties="{'n': 1", event_id="2")
    events = frames.events(
        matched,
        matched,
        unmatched,
        feature_event(None, "memory"),
        event("a", "message_sent"),
    )
    flat = export.flatten_events(
        events,
        frames.users(user("a")),
        attributes=["plan_type"],
        keys=["feature_name", "n"],
    )
    assert sorted(flat.collect()) == [
        ("1", "a", "feature_used", "2026-01-04 00:01:01", "p", "free", "memory", "7"),
        ("2", "x", "session_started", "2026-01-04 00:00:00", "p", None, None, None),
    ]


def test_post_load_sanity_checks(frames):
    users = frames.users(
        user("a"),
        user("b", activated=False),
        user("c", ab_variant=None),
        user("d", activated=None),
    )
    sessions = frames.sessions(session("a"), session("a", session_type="bounce"))
    events = frames.events(*[event("a", event_type) for event_type in "zzyx"])
    subscriptions = frames.subscriptions()
    counts = profiling.table_counts(users, sessions, subscriptions)
    assert sorted(counts.collect()) == [("sessions", "p", 1), ("users", "p", 4)]
    assert profiling.flag_rates(users).collect() == [("p", 0.667, None, None)]
    assert profiling.top_event_types(events, k=2).collect() == [("z", 2), ("x", 1)]
    product_metrics = {
        "users": 4.0,
        "sessions": 1.0,
        "activation": 0.667,
        "d7": None,
        "d30": None,
    }
    assert_same_rows(
        profiling.sanity_report(users, sessions, events, subscriptions).collect(),
        [
            *[
                (f"{metric}_by_product", "p", value)
                for metric, value in product_metrics.items()
            ],
            ("activation_by_variant", "control", 0.5),
            *[
                ("top_event_types", event_type, count)
                for event_type, count in {"z": 2.0, "y": 1.0, "x": 1.0}.items()
            ],
        ],
    )


def test_reconciliation_reports_first_failed_check_per_session(frames):
    event_types = {"s": "session_started", "m": "message_sent", "e": "session_ended"}
    sequences = {
        "fine": "sme",
        "stray": "m",
        "headless": "m",
        "open": "s",
        "chatty": "smme",
    }
    events = [
        event("a", event_types[code], session_id=sid)
        for sid, codes in sequences.items()
        for code in codes
    ]
    sessions = [
        session("a", session_id=sid)
        for sid in ("fine", "silent", "headless", "open", "chatty")
    ]
    discrepancies = quality.reconcile_sessions(
        frames.sessions(*sessions), frames.events(*events, *events)
    )
    assert sorted(discrepancies.collect()) == [
        ("chatty", "message_count", 1, 2),
        ("headless", "no_start", 1, 1),
        ("open", "no_end", 1, 0),
        ("silent", "no_events", 1, 0),
        ("stray", "no_session", None, 1),
    ]


def test_billing_dates_clamp_to_month_end_and_stop_at_churn(frames):
    users = frames.users(
        *map(user, "abcd"), user("future", signup_date=date(2026, 4, 1))
    )
    subscriptions = frames.subscriptions(
        subscription("a", change_date=date(2026, 1, 31)),
        subscription(
            "b",
            change_date=date(2025, 12, 10),
            churn_date=date(2026, 2, 10),
            revenue_usd=5,
        ),
        subscription(
            "c",
            change_date=date(2026, 2, 1),
            churn_date=date(2026, 2, 2),
            revenue_usd=None,
        ),
        subscription("unknown"),
    )
    payback = acquisition.channel_revenue_payback(
        users, subscriptions, as_of=date(2026, 3, 30)
    )
    expected_months = [
        (0, 4, 2, 30, 30, 7.5, 2.5),
        (1, 4, 2, 20, 50, 12.5, 12.5 / 3),
        (2, 4, 0, 0, 50, 12.5, 12.5 / 3),
    ]
    assert_same_rows(
        payback.collect(),
        [(None, date(2026, 1, 1), *month) for month in expected_months],
    )


def test_upgrader_profiles_count_only_sessions_between_signup_and_first_upgrade(frames):
    signup_session = session("a", 0, message_count=4, features_used="memory")
    other_sessions = [
        session("a", offset, message_count=None, duration_seconds=180)
        for offset in (-1, 6, 7)
    ]
    upgrades = [
        subscription(user_id, offset)
        for user_id, offset in [("a", 7), ("a", 30), ("b", -2), ("c", 15)]
    ]
    subscriptions = frames.subscriptions(*upgrades, subscription("d", from_plan="pro"))
    users = frames.users(*map(user, "abcd"))
    sessions = frames.sessions(signup_session, signup_session, *other_sessions)
    profiles = acquisition.upgrader_profiles(users, sessions, subscriptions)
    expected = [
        ("p", "early", 2, 7, 2, 2 / 7, 4.0, 2.0, 50.0),
        ("p", "late", 1, 15, 0, 0.0, None, None, 0.0),
    ]
    assert_same_rows(profiles.collect(), expected)
