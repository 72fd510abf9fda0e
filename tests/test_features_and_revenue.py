"""Tests for feature adoption, segment, revenue and KPI reports against hand-computed results."""

from datetime import date

from growthlens.operators import features, kpis, revenue
from tests.builders import day, session, subscription, user, values


def test_session_based_adoption_can_exceed_100_pct_but_user_based_cannot(frames):
    sessions = frames.sessions(
        *[session("a", features_used="memory") for _ in range(3)]
    )
    assert values(
        features.feature_adoption(sessions), "uses_memory", "feature_adoption_pct"
    ) == [(3, 300.0)]
    assert values(
        features.feature_user_adoption(sessions), "feature_name", "adoption_pct"
    ) == [("memory", 100.0)]


def test_retention_is_null_for_empty_group(frames):
    users = frames.users(user("a", d30_retained=True))
    sessions = frames.sessions(session("a", features_used="plugins"))
    row = features.feature_retention(users, sessions, features=["plugins"]).first()
    assert (
        row.d7_ret_with_any_feature,
        row.d7_ret_without_feature,
        row.d30_ret_plugins_users,
    ) == (0.0, None, 100.0)


def test_segment_profile_averages_over_users_and_kpis_over_sessions(frames):
    users = frames.users(user("a"), user("b"))
    sessions = frames.sessions(
        *[session("a") for _ in range(3)], session("b", message_count=9)
    )
    assert features.segment_profile(users, sessions).first().avg_msgs_per_session == 5.0
    assert (
        kpis.executive_kpis(users, sessions, frames.subscriptions())
        .first()
        .avg_msgs_per_session
        == 3.0
    )


def test_upgrade_windows_are_ordered_and_include_upper_bound(frames):
    upgrades = frames.subscriptions(
        *[subscription("a", delay) for delay in (-1, 3, 4, 7, 8, 14, 15)]
    )
    report = revenue.upgrade_timing(frames.users(user("a")), upgrades)
    assert values(report, "upgrade_window", "upgrades") == [
        ("0-3 days", 2),
        ("4-7 days", 2),
        ("8-14 days", 2),
        ("15+ days", 1),
    ]


def test_booked_mrr_includes_churned_subscriptions_and_active_mrr_excludes_them(frames):
    users = frames.users(
        *[user(str(i)) for i in range(100)], user("x", product="unpaid")
    )
    subs = frames.subscriptions(
        subscription("0"), subscription("1", revenue_usd=35, churn_date=day(9))
    )
    impact = revenue.mrr_impact(users, subs)
    assert values(
        impact, "mrr_usd", "arpu_usd", "incremental_mrr_from_5pp_d7_lift"
    ) == [(55, 27.5, 41.0)]
    assert values(impact, "product") == ["p"]
    assert [
        revenue.active_mrr(subs, as_of=day(n)).first().active_mrr_usd
        for n in (4, 5, 8, 9)
    ] == [0, 55, 55, 20]
    kpi_report = kpis.executive_kpis(users, frames.sessions(), subs)
    assert values(kpi_report, "product", "mrr_usd", "avg_session_mins") == [
        ("p", 55, None),
        ("unpaid", 0, None),
    ]


def test_ltv_from_churned_fraction_and_from_exposure(frames):
    users = frames.users(user("a"), user("loyal", segment="power_user"))
    rows = [
        subscription("a", 0, churn_date=day(30)),
        *[subscription("a", 0) for _ in range(3)],
        subscription("loyal"),
    ]
    subs = frames.subscriptions(*rows)
    assert values(
        revenue.lifetime_value(users, subs), "segment", "estimated_ltv_usd"
    ) == [(None, 80.0)]
    monthly_ltv = revenue.monthly_churn_ltv(users, subs, as_of=day(70)).orderBy(
        "segment"
    )
    assert values(monthly_ltv, "exposure_days", "estimated_ltv_usd") == [
        (240, 160.0),
        (65, None),
    ]


def test_mrr_movements_for_single_customer(frames):
    subs = frames.subscriptions(
        subscription("a", change_date=date(2026, 1, 31), churn_date=date(2026, 4, 30)),
        subscription(
            "a",
            change_date=date(2026, 2, 1),
            churn_date=date(2026, 3, 1),
            revenue_usd=35,
        ),
    )
    movements = revenue.mrr_movements(subs, first_month=date(2026, 1, 15)).orderBy(
        "month_start"
    )
    assert [row[2:] for row in movements.collect()] == [
        (0, 20, 0, 0, 0, 20),
        (20, 0, 35, 0, 0, 55),
        (55, 0, 0, 35, 0, 20),
        (20, 0, 0, 0, 20, 0),
    ]


def test_survival_drops_censored_subscriptions_from_risk_set(frames):
    churned = [subscription("a", 0, churn_date=day(tenure)) for tenure in (10, 30, 40)]
    subs = frames.subscriptions(*churned, subscription("a", 20))
    curve = revenue.subscription_survival(subs, as_of=day(40)).orderBy("tenure_days")
    assert values(curve, "tenure_days", "at_risk", "survival") == [
        (10, 4, 0.75),
        (30, 2, 0.375),
        (40, 1, 0.0),
    ]


def test_plan_held_falls_back_to_older_active_plan_when_newer_plan_ends(frames):
    subs = frames.subscriptions(
        subscription("a", 1), subscription("a", 2, to_plan="team", churn_date=day(3))
    )
    sessions = frames.sessions(
        *[session("a", day_offset) for day_offset in range(4)], session("unknown", 4)
    )
    report = revenue.usage_by_plan_held(
        frames.users(user("a")), sessions, subs, by=["session_date"]
    )
    assert values(report.orderBy("session_date"), "plan_held") == [
        "free",
        "pro",
        "team",
        "pro",
        None,
    ]


def test_country_ranks_skip_after_ties_and_subscription_join_fans_out(frames):
    users = frames.users(
        *[user(str(i), country=country) for i, country in enumerate("AABBC")]
    )
    report = kpis.geo_engagement(
        users, frames.subscriptions(subscription("4"), subscription("4"))
    )
    assert values(report, "rank_by_volume", "activation_pct", "conversion_pct") == [
        (1, 100.0, 0.0),
        (1, 100.0, 0.0),
        (3, 200.0, 200.0),
    ]
