"""Tests for event sampling, envelopes, batching and uploads. All tokens, secrets and addresses are fake."""

import io
import json
import math
import threading
import time
import urllib.error
import urllib.request
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from growthlens.jobs.export import ResumableUpload, export_events, write_event_batches
from growthlens.operators.batching import BatchSender, batch_events, pack_envelopes
from growthlens.operators.export import event_envelopes, export_quota_plan, trim_events
from growthlens.runtime import session_override
from growthlens.sources.pauses import SharedBackoff
from growthlens.sources.publishing import resolve_published_path
from growthlens.sources.receivers import Throttled, folder_receiver, http_receiver
from tests.builders import at, event, export_row, values


def numbered_envelopes(spark, count: int):
    return spark.range(0, count, 1, 5).select(
        "id", col("id").cast("string").alias("envelope")
    )


def test_trim_events_samples_by_user_and_larger_fractions_are_supersets(frames):
    event_names = ("account_created", "feature_used", "x")
    rows = [event(f"u_{i:08d}", name) for i in range(2_000) for name in event_names]
    events = frames.events(*rows, *rows[:50], event(None, "feature_used"))
    samples = {
        fraction: dict(
            trim_events(events, user_fraction=fraction)
            .groupBy("user_id")
            .count()
            .collect()
        )
        for fraction in (0, 0.25, 0.5, 1)
    }
    assert all(set(counts.values()) <= {2} for counts in samples.values())
    assert (
        samples[0].keys()
        < samples[0.25].keys()
        < samples[0.5].keys()
        < samples[1].keys()
    )
    assert (len(samples[0]), len(samples[1])) == (0, 2_000)
    assert abs(len(samples[0.25]) - 500) <= 2 * math.sqrt(2_000)
    subset_sample = trim_events(frames.events(*rows[:300]), user_fraction=0.25)
    assert set(values(subset_sample, "user_id")) == {
        user_id for user_id in samples[0.25] if user_id < "u_00000100"
    }


def test_planned_fraction_fills_quota_exactly(frames):
    january_rows = [event(str(i), "feature_used") for i in range(300)]
    other_rows = [
        event(None, "feature_used"),
        event("x", "x"),
        event("a", "feature_used", at(40)),
    ]
    events = frames.events(*january_rows, *january_rows, *other_rows)
    january, february = (
        export_quota_plan(events, monthly_users=100).orderBy("month_start").collect()
    )
    assert (january.tracked_users, january.kept_users, february[1:]) == (
        300,
        100,
        (1, 1.0, 1),
    )
    assert (
        trim_events(
            frames.events(*january_rows), user_fraction=january.user_fraction
        ).count()
        == 100
    )


def test_quota_plan_is_exact_for_millions_of_users(spark):
    users = spark.range(6_000_000).select(col("id").cast("string").alias("user_id"))
    events = users.withColumns(
        {"event_name": lit("feature_used"), "event_timestamp": lit(at())}
    )
    plan = export_quota_plan(events).first()
    assert (plan.tracked_users, plan.kept_users) == (6_000_000, 10_000)


def test_envelope_keeps_valid_values_untrimmed_and_uses_fallback_for_invalid_time(
    frames,
):
    row = export_row(
        "i",
        time="soon",
        product="",
        segment=" \t",
        country=" nan",
        plan_type="NaN",
        note=" x ",
    )
    result = event_envelopes(
        frames.table("export_rows", row), constants={"token": "t"}, fallback_time=7
    ).first()
    assert result.property_names == "note,plan_type"
    standard_properties = {
        "distinct_id": "a",
        "time": 7,
        "$insert_id": "i",
        "token": "t",
    }
    assert json.loads(result.envelope) == {
        "event": "feature_used",
        "properties": {**standard_properties, "note": " x ", "plan_type": "NaN"},
    }


def test_extra_columns_become_properties_and_override_standard_ones(frames):
    wide_df = frames.table("export_rows", export_row("i")).withColumns(
        {"a.b `c`": lit(1), "token": lit("own")}
    )
    properties = json.loads(
        event_envelopes(wide_df, constants={"token": "t"}).first().envelope
    )["properties"]
    assert (properties["a.b `c`"], properties["token"]) == ("1", "own")


def test_batches_are_full_except_last_and_contain_each_envelope_once(spark):
    batches = (
        batch_events(numbered_envelopes(spark, 4_001)).orderBy("batch_no").collect()
    )
    assert [(batch.batch_no, batch.event_count) for batch in batches] == [
        (1, 2_000),
        (2, 2_000),
        (3, 1),
    ]
    assert sorted(
        number for batch in batches for number in json.loads(batch.payload)
    ) == list(range(4_001))


def test_pack_envelopes_respects_batch_size(spark):
    packed = pack_envelopes(numbered_envelopes(spark, 53), size=4)
    batches = [json.loads(payload) for payload in values(packed, "payload")]
    assert all(1 <= len(batch) <= 4 for batch in batches)
    assert sorted(sum(batches, [])) == list(range(53))


def test_batch_files_are_time_ordered_and_replaced_on_rerun(spark, frames, tmp_path):
    write_event_batches(
        frames.table("export_rows", export_row("old", time="2020-01-01")),
        str(tmp_path),
        token="t",
    )
    rows = [export_row(str(day), time=f"2026-01-{day:02d}") for day in range(11, 0, -1)]
    result = write_event_batches(
        frames.table("export_rows", *rows), str(tmp_path), token="t", size=2
    )
    assert values(result.orderBy("first_epoch"), "batch_no", "event_count") == [
        *[(n, 2) for n in range(1, 6)],
        (6, 1),
    ]
    (shard,) = Path(resolve_published_path(spark, str(tmp_path))).glob("shard=*")
    batches = [json.loads(file.read_text()) for file in sorted(shard.iterdir())]
    assert len(batches) == 6
    assert [
        int(envelope["properties"]["$insert_id"])
        for batch in batches
        for envelope in batch
    ] == list(range(1, 12))


def recording_receiver(log_dir: Path, failures: dict | None = None):
    """Return a receiver that logs each call to a file, then returns or raises the batch's entry in `failures`."""
    log_dir.mkdir(exist_ok=True)

    def send(batch_no: int, payload: str):
        (log_dir / f"{batch_no}-{uuid.uuid4().hex}").write_text(payload)
        failure = (failures or {}).get(batch_no)
        if isinstance(failure, BaseException):
            raise failure
        return failure

    return send


def recorded_calls(log_dir: Path) -> list[int]:
    return sorted(int(file.name.split("-")[0]) for file in log_dir.iterdir())


def prepared_upload(spark, frames, state_dir: Path, n_rows: int) -> ResumableUpload:
    upload = ResumableUpload(spark, str(state_dir))
    wide_events = frames.table(
        "export_rows", *[export_row(str(i)) for i in range(n_rows)]
    )
    upload.prepare(wide_events, token="t", size=2)
    return upload


@pytest.mark.parametrize(
    ("n_rows", "n_tasks", "n_direct"), [(0, 1, 0), (3, 2, 0), (20, 2, 4), (54, 3, 9)]
)
def test_tasks_write_full_batches_and_merge_only_partial_batches(
    spark, tmp_path, n_rows, n_tasks, n_direct
):
    columns = (
        "string(id) AS insert_id",
        "'é' AS user_id",
        "'x' AS event_type",
        "'2026-01-01' AS time",
    )
    upload = ResumableUpload(spark, str(tmp_path / "state"))
    with session_override(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        upload.prepare(
            spark.range(n_rows, numPartitions=n_tasks).selectExpr(*columns),
            token="t",
            size=5,
        )
    upload.send(recording_receiver(tmp_path / "calls"), requests_per_second=math.inf)
    expected_sizes = {
        i + 1: min(5, n_rows - 5 * i) for i in range(math.ceil(n_rows / 5))
    }
    batches = {
        int(file.name.split("-")[0]): json.loads(file.read_text())
        for file in (tmp_path / "calls").iterdir()
    }
    assert {
        batch_no: len(batch) for batch_no, batch in batches.items()
    } == expected_sizes
    assert dict(values(upload.batches(), "batch_no", "event_count")) == expected_sizes
    sent_ids = [
        int(envelope["properties"]["$insert_id"])
        for batch in batches.values()
        for envelope in batch
    ]
    assert sorted(sent_ids) == list(range(n_rows))
    assert upload.batches().filter("file IS NOT NULL").count() == n_direct


def test_failures_are_recorded_once_and_do_not_abort_upload(spark, frames, tmp_path):
    upload = prepared_upload(spark, frames, tmp_path / "state", 7)
    receiver = recording_receiver(
        tmp_path / "calls", {2: "n" * 300, 3: OSError("reset")}
    )
    upload.send(receiver)
    upload.send(receiver)
    assert upload.ledger().orderBy("batch_no").collect() == [
        (1, 2, "sent", None, 2, 0),
        (2, 2, "rejected", "n" * 200, 2, 2),
        (3, 2, "error", "reset", 2, 4),
        (4, 1, "sent", None, 3, 4),
    ]
    assert recorded_calls(tmp_path / "calls") == [1, 2, 3, 4]


def test_resumed_upload_sends_only_pending_batches(spark, frames, tmp_path):
    receiver = recording_receiver(tmp_path / "calls")
    prepared_upload(spark, frames, tmp_path / "state", 9).send(receiver, up_to_batch=2)
    assert recorded_calls(tmp_path / "calls") == [1, 2]
    prepared_upload(spark, frames, tmp_path / "state", 9).send(receiver)
    assert recorded_calls(tmp_path / "calls") == [1, 2, 3, 4, 5]
    received = [
        envelope
        for file in (tmp_path / "calls").iterdir()
        for envelope in json.loads(file.read_text())
    ]
    assert sorted(
        envelope["properties"]["$insert_id"] for envelope in received
    ) == list("012345678")


def test_changed_rows_or_token_start_new_upload_but_reordered_rows_do_not(
    spark, tmp_path
):
    def run_export(ids: str, token: str) -> list:
        source = tmp_path / "wide.csv"
        log_dir = tmp_path / uuid.uuid4().hex
        source.write_text(
            "insert_id,user_id,event_type,time\n"
            + "".join(f"{id_},a,x,\n" for id_ in ids)
        )
        options = {
            "token": token,
            "receiver": recording_receiver(log_dir),
            "requests_per_second": math.inf,
        }
        assert values(
            export_events(spark, str(source), f"{tmp_path}/state", **options),
            "sent_so_far",
        ) == [len(ids)]
        sent = [
            envelope["properties"]
            for file in log_dir.iterdir()
            for envelope in json.loads(file.read_text())
        ]
        return sorted(
            properties["$insert_id"] + properties["token"] for properties in sent
        )

    assert run_export("12", "t") == ["1t", "2t"]
    assert run_export("21", "t") == []
    assert run_export("13", "t") == ["1t", "3t"]
    assert run_export("13", "u") == ["1u", "3u"]


def test_resend_failed_retries_each_batch_once_with_same_payload_despite_crash(
    spark, frames, tmp_path
):
    upload = prepared_upload(spark, frames, tmp_path / "state", 8)
    log_dir = tmp_path / "calls"
    upload.send(
        recording_receiver(log_dir, {1: "no", 2: OSError("timeout"), 4: "no"}),
        requests_per_second=math.inf,
    )
    with pytest.raises(Exception, match="killed"):
        upload.send(
            recording_receiver(log_dir, {2: "later", 4: SystemExit("killed")}),
            requests_per_second=1.9,
            resend_failed=True,
        )
    upload.send(
        recording_receiver(log_dir), requests_per_second=math.inf, resend_failed=True
    )
    assert recorded_calls(log_dir) == [1, 1, 2, 2, 3, 4, 4, 4]
    assert values(upload.ledger().orderBy("batch_no"), "message") == [
        None,
        "later",
        None,
        None,
    ]
    upload.send(
        recording_receiver(log_dir), requests_per_second=math.inf, resend_failed=True
    )
    assert upload.ledger().orderBy("batch_no").collect()[-1] == (
        4,
        2,
        "sent",
        None,
        8,
        0,
    )
    assert len({file.read_text() for file in log_dir.iterdir()}) == 4


def test_crash_recovery_resends_only_in_flight_requests(spark, frames, tmp_path):
    upload = prepared_upload(spark, frames, tmp_path / "state", 46)
    with pytest.raises(Exception, match="killed"):
        upload.send(recording_receiver(tmp_path / "calls", {23: SystemExit("killed")}))
    calls_before = recorded_calls(tmp_path / "calls")
    ResumableUpload(spark, str(tmp_path / "state")).send(
        recording_receiver(tmp_path / "calls")
    )
    calls_after = recorded_calls(tmp_path / "calls")
    assert (
        len(calls_before) >= 15
        and set(calls_after) == set(range(1, 24))
        and calls_after.count(23) == 2
    )
    assert (
        len(calls_after)
        <= 23
        + BatchSender(print, max_tasks=spark.sparkContext.defaultParallelism).tasks
    )


def test_rate_limit_applies_across_tasks_and_throttled_batches_are_retried(
    spark, frames, tmp_path
):
    log_dir = tmp_path / "calls"
    log_dir.mkdir()

    def send(batch_no: int, payload: str) -> None:
        (log_dir / f"{batch_no}-{time.time()}").touch()
        if batch_no % 10 == 1 and len(list(log_dir.glob(f"{batch_no}-*"))) < 3:
            raise Throttled

    upload = prepared_upload(spark, frames, tmp_path / "state", 60)
    upload.send(send, requests_per_second=17)
    assert recorded_calls(log_dir) == sorted([*range(1, 31), 1, 1, 11, 11, 21, 21])
    assert set(values(upload.ledger(), "status")) == {"sent"}
    request_times = sorted(float(file.name.split("-")[1]) for file in log_dir.iterdir())
    assert (
        min(
            later - earlier for earlier, later in zip(request_times, request_times[17:])
        )
        >= 1
    )


def test_retry_after_response_pauses_all_senders(spark, frames, tmp_path):
    log_dir = tmp_path / "calls"
    log_dir.mkdir()

    def send(batch_no: int, payload: str) -> None:
        (log_dir / f"{batch_no}-{time.time()}").touch()
        if batch_no == 17 and len(list(log_dir.glob("17-*"))) == 1:
            raise Throttled(retry_after=3)

    prepared_upload(spark, frames, tmp_path / "state", 240).send(
        send, requests_per_second=40
    )
    throttled_at = min(float(file.name.split("-")[1]) for file in log_dir.glob("17-*"))
    delays = [
        float(file.name.split("-")[1]) - throttled_at for file in log_dir.iterdir()
    ]
    assert recorded_calls(log_dir) == sorted([*range(1, 121), 17])
    assert (
        not [delay for delay in delays if 0.5 < delay < 3]
        and sum(delay >= 3 for delay in delays) > 20
    )


def test_longer_backoff_is_restored_when_overwritten_by_shorter_one(tmp_path):
    backoff_file = tmp_path / "paused_until"
    start_time = time.time()
    thread = threading.Thread(
        target=SharedBackoff(backoff_file.as_uri()).wait, args=[1.5]
    )
    thread.start()
    while not backoff_file.exists():
        time.sleep(0.01)
    backoff_file.write_text("0")
    thread.join()
    assert float(backoff_file.read_text()) >= start_time + 1.5


def test_persistent_throttling_fails_job_instead_of_batch():
    def send(batch_no: int, payload: str) -> None:
        raise Throttled

    with pytest.raises(Throttled):
        BatchSender(send, math.inf, patience_seconds=0.05).send(1, 1, "[]")


def test_exports_csv_with_custom_columns_to_folder_receiver(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        'mood,insert_id,user_id,event_type,time\n"so\n""so""",007,a,x,1970-01-02\n'
    )
    receiver = folder_receiver(spark, str(tmp_path / "drop box"))
    ledger = export_events(
        spark,
        str(tmp_path / "wide.csv"),
        str(tmp_path / "state"),
        token="t",
        receiver=receiver,
    )
    assert values(ledger, "status") == ["sent"]
    (batch_file,) = (tmp_path / "drop box").iterdir()
    assert json.loads(batch_file.read_text()) == [
        {
            "event": "x",
            "properties": {
                "distinct_id": "a",
                "time": 86_400,
                "$insert_id": "007",
                "token": "t",
                "mood": 'so\n"so"',
            },
        }
    ]


def test_folder_receiver_is_idempotent_and_does_not_overwrite_other_uploads(
    spark, tmp_path
):
    send = folder_receiver(spark, str(tmp_path))
    for payload in ("[1]", "[1]", "[2]"):
        send(1, payload)
    assert sorted(file.read_text() for file in tmp_path.iterdir()) == ["[1]", "[2]"]


def test_http_receiver_posts_with_basic_auth_and_reports_http_errors(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(
            (
                request.get_method(),
                request.data,
                request.get_header("Authorization"),
                timeout,
            )
        )
        status = (200, 400, 429)[len(requests) - 1]
        response = urllib.error.HTTPError(
            request.full_url, status, "", {"Retry-After": "7"}, io.BytesIO(b"no")
        )
        if response.status != 200:
            raise response
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    send = http_receiver("https://collector.invalid/import", "made-up")
    assert [send(1, "[1]"), send(2, "[2]")] == [None, "HTTP 400: no"]
    with pytest.raises(Throttled, match="7"):
        send(3, "[3]")
    assert requests[0] == ("POST", b"[1]", "Basic bWFkZS11cDo=", 30)
