"""Tests for streaming jobs with late data, delayed duplicates, restarts and crashes."""

import json
import uuid
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from growthlens.sources.table import Table
from growthlens.streaming import activity, events, onboarding, sessions
from growthlens.streaming.backfill import replay
from growthlens.streaming.plumbing import run_available_now, for_each_batch, read_inbox
from tests.builders import (
    SCHEMAS,
    arrow_table,
    at,
    day,
    event,
    export_row,
    session,
    step,
    user,
    values,
)
from tests.faults import crash_at_commit
from tests.measures import table_rows_read


class StreamHarness:
    """Feeds rows to a streaming job, rebuilding the query and restarting it from its checkpoint on each run."""

    def __init__(self, spark, folder, table, job):
        self.spark = spark
        self.table = table
        self.job = job
        self.inbox = folder / "inbox"
        self.target = str(folder / "target")
        self.inbox.mkdir()

    def deliver(self, *rows: dict, crashing_at: tuple[str, ...] = ()) -> None:
        """Process `rows`, first injecting one commit failure for each table in `crashing_at`."""
        pq.write_table(
            arrow_table(self.table, rows), self.inbox / f"{uuid.uuid4().hex}.parquet"
        )
        for table_name in crashing_at:
            with pytest.raises(StreamingQueryException, match="Crash"), crash_at_commit(
                table_name
            ):
                self._run()
        self._run()

    def _run(self) -> None:
        run_available_now(
            self.spark,
            self.job(
                read_inbox(self.spark, str(self.inbox), SCHEMAS[self.table]),
                self.target,
            ),
        )


def test_ingest_stores_each_event_exactly_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "app_events", events.ingest_events)
    old_event = event("a", "x")
    recent_event = event(None, "x", at(100))
    late_event = event("a", "x", at(-400))
    harness.deliver(old_event, old_event, recent_event)
    harness.deliver(old_event, late_event, crashing_at=("app_events",))
    harness.deliver(recent_event)
    stored = (
        events.event_table(spark, harness.target)
        .read()
        .drop("event_date")
        .orderBy("event_id")
    )
    expected = [
        {"session_id": None, **row} for row in (old_event, recent_event, late_event)
    ]
    assert [row.asDict() for row in stored.collect()] == expected


def test_ingest_recovers_from_checkpoint_loss(spark, tmp_path):
    def ingest_with_new_checkpoint(stream, target):
        return events.ingest_events(stream, target).option(
            "checkpointLocation", str(tmp_path / uuid.uuid4().hex)
        )

    harness = StreamHarness(spark, tmp_path, "app_events", ingest_with_new_checkpoint)
    harness.deliver(event("a", "x"))
    harness.deliver(event("b", "x"))
    assert sorted(
        values(events.event_table(spark, harness.target).read(), "user_id")
    ) == ["a", "b"]


def test_replay_emits_each_row_once_including_null_arrival_time(frames, tmp_path):
    events_df = frames.events(
        *[event("a", "x", at(n)) for n in range(9)], event("a", "x", received_at=None)
    )
    batches = []

    def collect_batches(stream):
        return for_each_batch(
            stream,
            str(tmp_path),
            lambda batch, _: batches.append(values(batch, "event_id")),
        )

    replay(events_df, collect_batches, arrival="received_at")
    assert len(batches) == 3 and all(batches)
    assert [event_id for batch in batches for event_id in sorted(batch)] == values(
        events_df, "event_id"
    )


def test_forwarding_preserves_source_duplicates_without_resending_on_restart(
    spark, tmp_path
):
    harness = StreamHarness(
        spark,
        tmp_path,
        "export_rows",
        partial(events.forward_events, token="made-up", size=2),
    )
    harness.deliver(*map(export_row, "aab"))
    harness.deliver(*map(export_row, "ac"))
    assert values(
        events.outbox_summary(spark, harness.target),
        "envelope_count",
        "distinct_events",
    ) == [(5, 3)]
    lines = [
        line
        for file in (tmp_path / "target" / "outbox").rglob("*.txt")
        for line in file.read_text().splitlines()
    ]
    assert sorted(len(json.loads(line)) for line in lines) == [1, 2, 2]


def test_daily_activity_is_updated_after_every_batch(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "app_sessions", activity.track_daily_activity
    )
    first_session = session("a", message_count=5)
    harness.deliver(first_session, session("a", 50))
    assert sorted(
        row[1:] for row in activity.daily_activity(spark, harness.target).collect()
    )[0] == (day(0), 1, 1, 5)
    harness.deliver(
        first_session,
        session("a", message_count=None),
        session("b"),
        crashing_at=("daily_activity",),
    )
    daily_totals = sorted(
        row[1:] for row in activity.daily_activity(spark, harness.target).collect()
    )
    assert daily_totals == [(day(0), 2, 3, 6), (day(50), 1, 1, 1)]


def test_late_session_retracts_invalidated_alerts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "app_sessions", activity.track_inactivity)

    def read_alerts(as_of_day: int) -> list:
        return sorted(
            values(
                activity.active_alerts(spark, harness.target, as_of=day(as_of_day)),
                "alert_date",
                "alert",
            )
        )

    harness.deliver(session("a", 0))
    assert read_alerts(13) == [] and read_alerts(30) == [
        (day(14), "at_risk"),
        (day(30), "churned"),
    ]
    harness.deliver(session("a", 30), crashing_at=("alerts",))
    assert read_alerts(30) == [(day(14), "at_risk")]
    harness.deliver(session("a", 14), session("a", 20))
    assert read_alerts(30) == [] and read_alerts(44) == [(day(44), "at_risk")]


def test_out_of_order_milestone_corrects_onboarding_progress(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "app_events", onboarding.track_onboarding)

    def read_progress() -> list:
        return sorted(
            values(
                onboarding.onboarding_progress(spark, harness.target),
                "user_id",
                "stage",
                "activated_24h",
            )
        )

    harness.deliver(
        step("a", "first_message", at(2)),
        event("b", "session_started"),
        step("c", "unknown_step"),
    )
    assert read_progress() == [
        ("a", "first_message", False),
        ("b", "first_session", False),
    ]
    harness.deliver(
        step("a", "first_message", at(1)),
        event("a", "account_created"),
        crashing_at=("progress",),
    )
    assert read_progress() == [
        ("a", "first_message", True),
        ("b", "first_session", False),
    ]


def test_conversions_are_deduplicated_per_user(spark, frames, tmp_path):
    users = frames.users(user("a"), user("b", signup_date=day(1)))
    harness = StreamHarness(
        spark,
        tmp_path,
        "app_events",
        lambda stream, target: onboarding.monitor_experiment(stream, users, target),
    )

    def read_conversion_rates() -> list:
        return values(
            onboarding.experiment_readout(spark, harness.target).orderBy("signup_date"),
            "cumulative_rate_pct",
        )

    harness.deliver(step("a", "first_message"))
    assert read_conversion_rates() == [100.0, 50.0]
    harness.deliver(
        step("a", "first_message"), step("b", "first_message"), crashing_at=("readout",)
    )
    assert read_conversion_rates() == [100.0, 100.0]


def test_session_end_is_paired_with_late_start_after_restart(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "app_events", sessions.pair_sessions)
    harness.deliver(event(None, "session_ended", at(seconds=90.9), session_id="s"))
    assert values(
        sessions.paired_sessions(spark, harness.target), "status", "user_id"
    ) == [("no_start", None)]
    harness.deliver(event("a", "session_started", session_id="s"))
    pairs = sessions.paired_sessions(spark, harness.target)
    assert values(pairs, "status", "user_id", "elapsed_seconds") == [
        ("complete", "a", 90)
    ]


def test_late_event_merges_visits_across_week_boundary(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "app_events", sessions.track_visits)
    before_boundary = event("a", "x", at(minutes=-10))
    after_boundary = event("a", "x", at(minutes=50))
    harness.deliver(event("a", "x", at(-30)), before_boundary, after_boundary)
    assert sessions.visits(spark, harness.target).count() == 3
    harness.deliver(
        before_boundary,
        event("a", "message_sent", at(minutes=20)),
        crashing_at=("visits",),
    )
    harness.deliver(after_boundary)
    assert sorted(
        row[1:] for row in sessions.visits(spark, harness.target).collect()
    ) == [
        (at(-30), at(-30), 1, 0),
        (at(minutes=-10), at(minutes=50), 3, 1),
    ]


@pytest.mark.parametrize(
    ("job", "table_name"),
    [
        (onboarding.track_onboarding, "progress"),
        (sessions.pair_sessions, "sessions"),
        (sessions.track_visits, "visits"),
    ],
)
def test_late_event_upserts_one_row_without_full_scan(spark, tmp_path, job, table_name):
    harness = StreamHarness(spark, tmp_path, "app_events", job)
    history = [
        event(str(n % 400), "session_started", at(n // 4), session_id=str(n))
        for n in range(800)
    ]
    harness.deliver(*history)
    harness.deliver(
        *history[:30], event("0", "session_started", at(minutes=-5), session_id="0")
    )
    target_table = Table(spark, f"{harness.target}/{table_name}")
    assert values(target_table.last_written(), "user_id") == ["0"]
    with table_rows_read(table_name) as rows_read:
        harness.deliver(
            event("9", "session_started", at(2, minutes=-5), session_id="9")
        )
    assert 0 < rows_read() < target_table.read().count() / 6


def test_late_events_update_multiweek_visit_and_extend_visit_beyond_one_day(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "app_events", sessions.track_visits)
    bot_events = [event("bot", "x", at(minutes=30 * n)) for n in range(48 * 30 + 1)]
    harness.deliver(
        *bot_events, *[event("a", "x", at(6, minutes=30 * n)) for n in range(49)]
    )
    harness.deliver(
        event("bot", "message_sent", at(1, minutes=1)),
        event("a", "x", at(6, minutes=-1)),
    )
    assert sorted(sessions.visits(spark, harness.target).collect()) == [
        ("a", at(6, minutes=-1), at(7), 50, 0),
        ("bot", at(0), at(30), 48 * 30 + 2, 1),
    ]


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for user_id in "abc":
        pq.write_table(
            arrow_table("app_events", [event(user_id, "x")]),
            tmp_path / "inbox" / f"{user_id}.parquet",
        )
    stream = read_inbox(
        spark, str(tmp_path / "inbox"), SCHEMAS["app_events"], batch_bytes=1
    )
    batch_sizes = []
    run_available_now(
        spark,
        for_each_batch(
            stream, str(tmp_path), lambda batch, _: batch_sizes.append(batch.count())
        ),
    )
    assert batch_sizes == [1, 1, 1]
