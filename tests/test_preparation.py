"""Derived flags, the backfilled event log and the quality checks on hand-computed cases."""

import json

from pyspark.sql.functions import lit

from growthlens.jobs import quality as quality_jobs
from growthlens.operators import preparation, tracking
from growthlens.sources.publishing import read_published
from tests.builders import at, event, session, step, user, values


def test_each_lifecycle_flag_requires_the_previous_flag(frames):
    users = frames.users(
        user("late"),
        user("on_time", d7_retained=True, d30_retained=True),
        user("skips_a_week"),
    )
    events = frames.events(
        step("late", "first_message", at(1, microseconds=1)),
        step("on_time", "first_message", at(1)),
        step("skips_a_week", "first_message", at(-1)),
    )
    rows = [
        session(name, offset) for name in ("late", "on_time") for offset in (8, 28)
    ] + [session("skips_a_week", 28)]
    flags = preparation.user_lifecycle_flags(
        users, frames.sessions(*rows), events
    ).orderBy("user_id")
    assert [row[2:] for row in flags.collect()] == [
        (False, False, False, True),
        (True, True, True, False),
        (True, False, False, False),
    ]


def test_session_expands_into_event_timeline(frames):
    row = session(
        "a",
        session_start=at(),
        message_count=3,
        features_used="memory",
        duration_seconds=100,
    )
    events = preparation.session_events(
        frames.sessions(row, row), frames.users(user("a", platform="web"))
    )
    timeline = [
        (
            (row.event_timestamp - at()).seconds,
            row.event_name,
            json.loads(row.properties),
        )
        for row in events.orderBy("event_timestamp", "event_name").collect()
    ]
    assert timeline == [
        (0, "message_sent", {"turn_number": 1, "feature_used": ""}),
        (0, "session_started", {"platform": "web"}),
        (30, "message_sent", {"turn_number": 2, "feature_used": "memory"}),
        (60, "feature_used", {"feature_name": "memory"}),
        (60, "message_sent", {"turn_number": 3, "feature_used": ""}),
        (100, "session_ended", {"duration_seconds": 100, "messages_in_session": 3}),
    ]


def test_multi_chunk_session_emits_every_turn_with_a_unique_event_id(frames):
    turns = 2 * preparation.TURNS_PER_CHUNK + 5
    sessions = frames.sessions(
        session("a", message_count=turns), session("a", message_count=0)
    )
    log = preparation.event_log(preparation.session_events(sessions, frames.users()))
    counts = log.selectExpr(
        "count(*)", "count(DISTINCT event_id)", "count(turn_number)", "max(turn_number)"
    ).first()
    assert tuple(counts) == (turns + 4, turns + 4, turns, turns)


def plan(frames):
    return frames.table(
        "tracking_plan",
        {
            "event_name": "x",
            "property_key": "n",
            "value_type": "integer",
            "is_required": True,
        },
        {
            "event_name": "x",
            "property_key": "a.b",
            "value_type": "text",
            "is_required": False,
        },
    )


def test_findings_depend_on_the_json_type_of_each_value(frames):
    # Synthetic property payloads, most of them intentionally invalid.
    expected = {
        "{'n': -1, 'a.b': '1'}": [],
        "{'n': 123456789012345678901234567890, 'a.b': ''}": [],
        "{'n': '1'}": [("wrong_type", "n")],
        "{'n': 1.0, 'a.b': 1}": [("wrong_type", "a.b"), ("wrong_type", "n")],
        "{'n': [1], 'a.b': {}}": [("wrong_type", "a.b"), ("wrong_type", "n")],
        "{'n': ''}": [("missing", "n")],
        "{'n': null, 'N': null, 'N': 1}": [("missing", "n"), ("unplanned_key", "N")],
        "{'n': 1": [("malformed", None)],
        "{'n': 1}}": [("malformed", None)],
        "{'n': 1},{}] junk": [("malformed", None)],
        "{'n': 1},{}": [("malformed", None)],
        f"{{'n': {10**38}}}": [],
        "{'n': 1e38}": [("wrong_type", "n")],
    }
    events = frames.events(
        *[event("a", "x", properties=payload) for payload in expected]
    )
    checked = tracking.tracking_findings(events, plan(frames)).collect()
    assert {row.properties: sorted(row.findings) for row in checked} == expected


def test_regex_fast_path_matches_full_validation(frames, monkeypatch):
    # Mutate well-formed payloads with single-character deletions, insertions and substitutions at every position.
    originals = ["{'n': 10, 'text': 'n'}", '{"text":"","n":-1}', "{'text': \"'n': 1\"}"]
    payloads = {
        payload[:index] + inserted + payload[index + n_deleted :]
        for payload in originals
        for index in range(len(payload) + 1)
        for n_deleted in (0, 1)
        for inserted in ["", *"'\"\\,:{} \n0-.x", ", "]
    }
    events = frames.events(
        *[event("a", "x", properties=payload) for payload in payloads]
    )
    rules = plan(frames).replace("a.b", "text")
    with_fast_path = dict(
        values(tracking.tracking_findings(events, rules), "properties", "findings")
    )
    monkeypatch.setattr(tracking, "_clean_pattern", lambda: lit("(?!)"))
    assert (
        dict(
            values(tracking.tracking_findings(events, rules), "properties", "findings")
        )
        == with_fast_path
    )


def test_validation_separates_clean_and_quarantined_events(spark, frames, tmp_path):
    valid = event("a", "x", properties="{'n': 1}")
    quality_jobs.validate_tracking_plan(
        frames.events(valid, valid, event("b", "y")), plan(frames), str(tmp_path)
    )
    published = read_published(spark, str(tmp_path), "checked_events").orderBy(
        "user_id"
    )
    assert values(published, "verdict", "findings") == [
        ("clean", []),
        ("quarantined", [("unplanned_event", None)]),
    ]


def test_integrity_audit_publishes_failed_row_ids(spark, frames, tmp_path):
    orphan = session("unknown", session_id="stray")
    sessions = frames.sessions(session("a"), orphan, orphan)
    tables = frames.users(user("a")), sessions, frames.events(), frames.subscriptions()
    assert quality_jobs.audit_table_integrity(*tables, str(tmp_path)).count() == 14
    published = read_published(spark, str(tmp_path), "failed_rows").orderBy(
        "check_name"
    )
    assert values(published, "row_id", "check_name", "failed_rows") == [
        ("stray", "repeated_id", 1),
        ("stray", "unknown_user", 2),
    ]
