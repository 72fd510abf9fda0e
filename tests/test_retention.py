"""Retention, churn and active users on hand-computed cases."""

from growthlens.operators import engagement, retention
from tests.builders import day, session, user, values


def test_retention_windows_overlap_on_day_two_and_skip_day_five(frames):
    return_days = {"a": 2, "b": 5, "c": 31}
    users = frames.users(*[user(name, product=name) for name in return_days])
    sessions = frames.sessions(
        *[
            session(name, offset)
            for name, gap in return_days.items()
            for offset in (0, gap)
        ]
    )
    report = retention.n_day_retention(users, sessions)
    assert values(
        report, "returned_d1", "returned_d3", "returned_d7", "returned_d30"
    ) == [
        (1, 1, 0, 0),
        (0, 0, 0, 0),
        (0, 0, 0, 1),
    ]


def test_day_zero_is_the_first_active_session(frames):
    sessions = frames.sessions(
        session("a", 0, session_type="bounce"), session("a", 10), session("a", 12)
    )
    report = retention.n_day_retention(
        frames.users(user("a"), user("absent")), sessions, windows={2: (2, 2)}
    )
    assert report.first()[1:] == (2, 1, 50.0)


def test_weeks_start_on_sunday_and_only_the_heatmap_uses_full_cohort_size(frames):
    users = frames.users(user("a", signup_date=day(-1)), user("b", signup_date=day(-1)))
    sessions = frames.sessions(session("a", 0), session("b", 8))
    row = retention.weekly_cohort_activity(users, sessions).first()
    assert (row.cohort_week, row.weeks_since_signup, row.retention_pct) == (
        day(-7),
        1,
        100.0,
    )
    heatmap = retention.cohort_retention_heatmap(
        users, sessions, max_weeks=3, as_of=day(7)
    )
    assert heatmap.first()[2:] == (2, 0.0, 50.0, 0.0, None)


def test_churn_status_changes_at_14_and_30_idle_days(frames):
    idle_days = {"a": -1, "b": 13, "c": 14, "d": 29, "e": 30}
    users = frames.users(*[user(name, product=name) for name in [*idle_days, "f"]])
    sessions = [session(name, 40 - idle) for name, idle in idle_days.items()] + [
        session("f", session_type="bounce")
    ]
    report = retention.churn_status(users, frames.sessions(*sessions), as_of=day(40))
    assert values(report, "churn_status") == [
        "active",
        "active",
        "at_risk",
        "at_risk",
        "churned",
        "never_activated",
    ]


def test_median_days_to_churn_averages_the_two_middle_values(frames):
    last_active_days = {"a": -1, "b": 2, "c": 5, "d": 30, "still_here": 31}
    sessions = frames.sessions(
        *[session(name, offset) for name, offset in last_active_days.items()]
    )
    report = retention.days_to_churn(
        frames.users(*map(user, last_active_days)), sessions, as_of=day(60)
    )
    assert report.first()[2:] == (4, 9.0, 3.5)


def test_summed_daily_users_differ_from_distinct_monthly_users(frames):
    sessions = frames.sessions(*[session("a", offset) for offset in (0, 1, 2, 42)])
    assert values(engagement.dau_mau_ratio(sessions), "mau_28d") == [1, 2, 3, 4]
    rolling = engagement.rolling_active_users(sessions).orderBy("activity_date")
    assert values(rolling, "mau_28d", "stickiness") == [(1, 1.0)] * 3 + [
        (1, 0.0)
    ] * 27 + [(0, None)] * 12 + [(1, 1.0)]


def test_habit_requires_five_distinct_active_days_in_a_calendar_week(frames):
    active_days = {"a": [0, 1, 2, 3, 6], "b": [0, 0, 1, 2, 3], "c": [3, 4, 5, 6, 7]}
    sessions = frames.sessions(
        *[
            session(name, offset)
            for name, offsets in active_days.items()
            for offset in offsets
        ]
    )
    report = engagement.weekly_habit_users(sessions).orderBy("week_start")
    assert values(report, "active_users", "habit_users") == [(3, 1), (1, 0)]


def test_growth_accounting_includes_inactive_weeks(frames):
    sessions = frames.sessions(
        session("a", 0), session("a", 7), session("b", 7), session("a", 28)
    )
    report = engagement.weekly_growth_accounting(sessions).orderBy("week_start")
    assert values(
        report, "new_users", "retained_users", "resurrected_users", "lapsed_users"
    ) == [
        (1, 0, 0, 0),
        (1, 1, 0, 0),
        (0, 0, 0, 2),
        (0, 0, 0, 0),
        (0, 0, 1, 0),
    ]


def test_constant_signal_has_null_correlation(frames):
    sessions = frames.sessions(
        session("a", 6), session("a", 7), session("a", 28), session("b", 32)
    )
    report = retention.first_week_signals(frames.users(user("a"), user("b")), sessions)
    signals = {row.signal_name: row[4:] for row in report.collect()}
    assert (signals["sessions"], signals["features"]) == (
        (1.0, 0.0, 1.0),
        (0.0, 0.0, None),
    )
