"""Tests for table state after reruns, replays and failures in publishing, merging and incremental loading."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from growthlens.jobs import analyses
from growthlens.jobs.dashboards import backfill_weekly_kpis, refresh_executive_dashboard
from growthlens.jobs.incremental import EventLoader
from growthlens.jobs.loading import ingest_tables
from growthlens.jobs.merges import SessionStore, SubscriptionStore, UserStore
from growthlens.jobs.refresh import refresh_warehouse
from growthlens.runtime import scratch_folder, session_default, temporary_folder
from growthlens.sources.folders import Folder
from growthlens.sources.publishing import CommitLog, read_published
from growthlens.sources.table import Table
from growthlens.sources.warehouse import SchemaMismatch, Warehouse, load_table
from tests.awkward_tables import write_delivery
from tests.builders import (
    at,
    day,
    event,
    session,
    subscription,
    user,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.faults import Crash, crash_at_commit
from tests.measures import table_rows_read


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", f"{tmp_path}/")
    first = scratch_folder(session, "x")
    second = scratch_folder(session, "x")
    assert Path(first).parent == tmp_path and first != second


def test_session_default_respects_existing_config_and_resets_on_exit(spark):
    session = spark.newSession()
    session.conf.set("chosen", "by the user")
    with session_default(session, "chosen", "x"), session_default(session, "open", "x"):
        with session_default(session, "open", "x"):
            assert session.conf.get("chosen") == "by the user"
        assert session.conf.get("open") == "x"
    assert (session.conf.get("chosen"), session.conf.get("open", None)) == (
        "by the user",
        None,
    )


def test_dashboard_refresh_is_atomic(spark, frames, tmp_path):
    def read_products() -> list:
        return values(
            read_published(spark, str(tmp_path), "users_by_product"), "product"
        )

    refresh_executive_dashboard(frames.users(user("a", product="old")), str(tmp_path))
    new_users = frames.users(user("a", product="new"))
    corrupt_users = new_users.withColumn(
        "country", raise_error("unreadable").cast("string")
    )
    with pytest.raises(Exception, match="unreadable"):
        refresh_executive_dashboard(corrupt_users, str(tmp_path))
    assert read_products() == ["old"]
    refresh_executive_dashboard(new_users, str(tmp_path))
    assert read_products() == ["new"]


def test_stale_writer_cannot_commit(spark, tmp_path):
    stale_table = Table(spark, str(tmp_path))
    Table(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_table.replace(spark.range(2))
    assert Table(spark, str(tmp_path)).read().count() == 1


def test_compaction_rewrites_fragmented_partitions_and_preserves_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="id")
    for size in (2, 1, 1):
        table.append(spark.range(size).withColumn("value", lit(size)))
    rows_before = table.read().collect()
    unchanged_partition = table.partitions["1"]
    table.compact(max_writes=2)
    assert (len(table.partitions["0"]), table.partitions["1"]) == (
        1,
        unchanged_partition,
    )
    assert_same_rows(table.read().collect(), rows_before)
    assert len(table.superseded_folders()) == 2


def test_analysis_results_are_reused_only_for_same_run_id(
    spark, awkward_source, tmp_path
):
    def run(run_id: str, *names: str) -> list[str]:
        summary = analyses.run_analyses(
            spark, awkward_source, str(tmp_path), names, run_id=run_id
        )
        assert values(summary, "analysis") == list(names)
        return Table(spark, f"{tmp_path}/ab_z_test").read().inputFiles()

    assert (
        run("monday", "ab_z_test")
        == run("monday", "ab_z_test", "mrr_impact")
        != run("tuesday", "ab_z_test")
    )
    expected = analyses.ANALYSES["mrr_impact"](Warehouse(spark, awkward_source))
    assert_same_rows(
        Table(spark, f"{tmp_path}/mrr_impact").read().collect(), expected.collect()
    )


def test_run_analyses_rejects_unknown_names_and_schema_mismatches(spark, tmp_path):
    source = write_tables(tmp_path, {})
    with pytest.raises(ValueError, match="Unknown analysis funnel;"):
        analyses.run_analyses(spark, source, f"{tmp_path}/out", ["funnel"], run_id="x")
    (tmp_path / "subscriptions.parquet").write_bytes(
        (tmp_path / "plan_changes.parquet").read_bytes()
    )
    with pytest.raises(SchemaMismatch, match="subscriptions.revenue_usd is missing"):
        analyses.run_analyses(spark, source, f"{tmp_path}/out", run_id="x")


def test_only_newer_change_restores_deleted_user_and_replay_is_noop(
    spark, frames, tmp_path
):
    def make_update(update_id: int, day_offset: int, is_deleted: bool = False):
        return frames.table(
            "user_updates",
            user(
                "a",
                update_id=update_id,
                changed_at=at(day_offset),
                is_deleted=is_deleted,
            ),
        )

    store = UserStore(spark, str(tmp_path))
    store.create(frames.users(user("a")))
    store.merge(make_update(1, 5, is_deleted=True))
    partitions_after_delete = store.table.partitions
    store.merge(make_update(2, 4))
    store.merge(make_update(1, 5, is_deleted=True))
    assert store.read().isEmpty() and store.table.partitions == partitions_after_delete
    store.merge(make_update(3, 5))
    assert values(UserStore(spark, str(tmp_path)).read(), "user_id", "changed_at") == [
        ("a", at(5))
    ]


def test_merge_moves_session_between_partitions_without_rewriting_others(
    spark, frames, tmp_path
):
    store = SessionStore(spark, str(tmp_path))
    store.create(
        frames.sessions(
            session("a", 0, session_id="moved"), session("a", 1, session_id="same")
        )
    )
    files_before = store.table.read([str(day(1))]).inputFiles()
    reports = [
        session("a", 2, session_id="moved", report_id=1),
        session("unknown", 3, session_id="moved", report_id=2),
    ]
    for _ in range(2):
        store.merge(frames.table("session_feed", *reports), frames.users(user("a")))
    assert dict(values(store.read(), "session_id", "session_date")) == {
        "moved": day(2),
        "same": day(1),
    }
    assert store.table.read([str(day(1))]).inputFiles() == files_before
    assert values(store.quarantine.read(), "report_id") == [2]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, frames, tmp_path
):
    def open_store() -> SubscriptionStore:
        return SubscriptionStore(spark, str(tmp_path))

    def merge(*rows: dict) -> None:
        prices = frames.table("plan_prices", {"plan_type": "pro", "price_usd": 9})
        open_store().merge(frames.table("plan_changes", *rows), prices)

    open_store().create(frames.subscriptions(subscription("a", subscription_id="old")))
    changes = [
        subscription("a", subscription_id="old", change_id=1),
        subscription("a", subscription_id="new", change_id=2),
        subscription("a", subscription_id="old", change_id=3, to_plan="Pro"),
    ]
    with pytest.raises(Crash), crash_at_commit("subscriptions"):
        merge(*changes)
    assert values(open_store().read(), "revenue_usd", "outcome") == [(20, "kept")]
    merge(*changes)
    merge(subscription("a", subscription_id="new", change_id=4))
    assert sorted(values(open_store().read(), "revenue_usd", "outcome")) == [
        (9, "inserted"),
        (9, "updated"),
    ]
    assert values(open_store().quarantine.read(), "change_id") == [3]


@pytest.mark.parametrize(
    "failing_table", ["app_events", "restatements", "daily_totals"]
)
def test_event_load_resumes_after_crash_at_any_step(
    spark, frames, tmp_path, failing_table
):
    on_time_event = event("a", "x")
    late_events = [event(user_id, "x", received_at=at(30)) for user_id in "ab"]
    EventLoader(spark, str(tmp_path)).load_by_month(frames.events(on_time_event))
    all_events = frames.events(on_time_event, *late_events, *late_events)
    with pytest.raises(Crash), crash_at_commit(failing_table):
        EventLoader(spark, str(tmp_path)).load_by_month(all_events)

    loader = EventLoader(spark, str(tmp_path))
    loader.load_by_month(all_events)
    loader.load("sent again under another name", all_events)
    assert loader.events.read().count() == 3
    assert loader.daily_totals.read().collect() == [("p", day(0), 3, 2)]
    assert sorted(values(loader.history(), "delivery", "new_events")) == [
        ("2026-01-01", 1),
        ("2026-02-01", 2),
    ]


def test_interrupted_load_completes_before_next_load_starts(spark, frames, tmp_path):
    with pytest.raises(Crash), crash_at_commit("restatements"):
        EventLoader(spark, str(tmp_path)).load("first", frames.events(event("a", "x")))
    loader = EventLoader(spark, str(tmp_path))
    loader.load_by_month(frames.events(event("a", "x", at(1), received_at=None)))
    assert sorted(values(loader.daily_totals.read(), "event_date", "total_events")) == [
        (day(0), 1),
        (day(1), 1),
    ]


def test_temporary_folder_is_deleted_on_failure(spark):
    with pytest.raises(Crash), temporary_folder(spark, "x") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        raise Crash
    assert Path(folder).parent.is_dir() and not Path(folder).exists()


def test_incremental_load_appends_to_partially_loaded_month(spark, frames, tmp_path):
    rows = [
        event("a", "x"),
        event("b", "x", received_at=at(20)),
        event("b", "x", received_at=at(40)),
    ]
    for batch in (rows[:1], rows, rows):
        EventLoader(spark, f"{tmp_path}/twice").load_by_month(frames.events(*batch))
    EventLoader(spark, f"{tmp_path}/once").load_by_month(frames.events(*rows))
    incremental_loader, full_loader = (
        EventLoader(spark, f"{tmp_path}/{name}") for name in ("twice", "once")
    )
    assert incremental_loader.events.read().count() == 3
    assert_same_rows(
        incremental_loader.history().collect(), full_loader.history().collect()
    )


def test_warehouse_includes_incremental_writes_until_next_full_load(
    spark, frames, tmp_path
):
    source = write_delivery(tmp_path / "delivery")
    target = str(tmp_path / "warehouse")

    def read_event_and_user_ids() -> tuple:
        warehouse = Warehouse(spark, target)
        warehouse.check()
        return sorted(values(warehouse.events, "event_id")), values(
            warehouse.users, "user_id"
        )

    ingest_tables(spark, source, target)
    loader = EventLoader(spark, target)
    loader.load(
        "new",
        frames.events(event("u1", "x", event_id="e1"), event("u2", "x", event_id="e2")),
    )
    UserStore(spark, target).create(frames.users(user("merged")))
    assert read_event_and_user_ids() == (["e1", "e2"], ["merged"])
    assert loader.daily_totals.read().collect() == [("p", day(0), 2, 2)]
    ingest_tables(spark, source, target)
    assert read_event_and_user_ids() == (["e1"], ["u1"])


def test_update_writes_only_changed_row(spark, frames, tmp_path):
    store = UserStore(spark, str(tmp_path))
    store.create(frames.users(*[user(str(i)) for i in range(50)]))
    store.merge(
        frames.table(
            "user_updates",
            user("7", country="NO", update_id=1, changed_at=at(), is_deleted=False),
        )
    )
    assert store.table.last_written().count() == 1
    assert dict(store.read().groupBy("country").count().collect()) == {
        None: 49,
        "NO": 1,
    }


def test_keyed_table_compacts_deltas_without_rewriting_base(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["id"])
    table.append(spark.range(50_000).withColumn("value", lit(0)))
    (base,) = table.partitions[""]
    for value in (1, 2, 3):
        table.append(spark.range(value, 5, 1, 1).withColumn("value", lit(value)))
    table.compact(max_writes=2)
    assert table.partitions[""][0] == base and len(table.partitions[""]) == 2
    assert dict(table.read().groupBy("value").count().collect()) == {
        0: 49_996,
        1: 1,
        2: 1,
        3: 2,
    }


def test_saved_analyses_are_recomputed_when_as_of_date_or_source_changes(
    spark, tmp_path
):
    def run_churn_status(as_of_day: int) -> list:
        analyses.run_analyses(
            spark,
            source,
            f"{tmp_path}/out",
            ["churn_status"],
            run_id="same",
            as_of=day(as_of_day),
        )
        return values(
            Table(spark, f"{tmp_path}/out/churn_status").read(), "churn_status"
        )

    source = write_tables(
        tmp_path, {"app_users": [user("a")], "app_sessions": [session("a", 0)]}
    )
    assert [run_churn_status(1), run_churn_status(40)] == [["active"], ["churned"]]
    write_tables(
        tmp_path, {"app_users": [user("a")], "app_sessions": [session("a", 39)]}
    )
    assert run_churn_status(40) == ["active"]


def test_backfill_overwrites_only_report_dates_in_range(spark, tmp_path):
    def backfill(start: int, end: int, **tables: list) -> list:
        stored = backfill_weekly_kpis(
            spark,
            write_tables(tmp_path, tables),
            f"{tmp_path}/out",
            day(start),
            day(end),
        )
        return [
            (row.report_date, *row[2:])
            for row in stored.orderBy("report_date").collect()
        ]

    usage = {
        "app_sessions": [session("a", 1)],
        "subscriptions": [subscription("a", 8, churn_date=day(15))],
    }
    week1, week2, week3 = backfill(
        1, 15, app_users=[user("a"), user("b", signup_date=day(2))], **usage
    )
    assert (week1, week2) == (
        (day(1), 1, 1, 0, 0, 0, 0, 0),
        (day(8), 2, 1, 0, 0, 1, 1, 20),
    )
    assert week3 == (day(15), 2, 0, 1, 0, 1, 0, 0)
    assert backfill(2, 21, app_users=[user("c", signup_date=day(9))]) == [
        week1,
        (day(15), 1, 0, 0, 0, 1, 0, 0),
    ]


def test_single_key_merge_and_lookup_scan_one_bucket(spark, frames, tmp_path):
    store = UserStore(spark, str(tmp_path))
    store.create(frames.users(*[user(str(i)) for i in range(1_600)]))
    update = frames.table(
        "user_updates",
        user("7", country="NO", update_id=1, changed_at=at(), is_deleted=False),
    )
    bucket_row_count = store.table.read(store.table.partitions_of(update)).count()
    with table_rows_read("app_users") as rows_read:
        store.merge(update)
    assert rows_read() == bucket_row_count < 150
    with table_rows_read("app_users") as rows_read:
        assert values(
            load_table(spark, "app_users", str(tmp_path), ids=["7"]),
            "user_id",
            "country",
        ) == [("7", "NO")]
    assert rows_read() == bucket_row_count + 1


def test_growing_table_splits_buckets_and_preserves_all_keys(
    spark, tmp_path, monkeypatch
):
    def make_df(row_count: int, value: int):
        return spark.range(row_count).withColumn("value", lit(value))

    table = Table(spark, str(tmp_path), key=["id"], bucketed=True)
    table.append(make_df(16_000, 0))
    table.append(make_df(50, 1))
    monkeypatch.setattr("growthlens.sources.table.BUCKET_BYTES", 1_000)
    table.append(make_df(5, 2))
    reopened = Table(spark, str(tmp_path))
    assert reopened.buckets >= 64
    assert dict(reopened.read().groupBy("value").count().collect()) == {
        0: 15_950,
        1: 45,
        2: 5,
    }
    bucket_rows = dict(reopened.read_around(spark.range(4, 6)).collect())
    assert (bucket_rows[4], bucket_rows[5]) == (2, 1) and len(bucket_rows) < 700


def test_read_returns_latest_record_when_version_reaches_one_million(spark, tmp_path):
    Table(spark, str(tmp_path), key=["id"]).append(
        spark.range(1).withColumn("value", lit("first"))
    )
    shutil.copy(
        tmp_path / "_commits/000000000001.json", tmp_path / "_commits/000000999998.json"
    )
    for value in ("older", "newer"):
        Table(spark, str(tmp_path)).append(
            spark.range(1).withColumn("value", lit(value))
        )
    table = Table(spark, str(tmp_path))
    assert table.version == 1_000_000 and values(table.read(), "value") == ["newer"]


def test_latest_commit_lookup_avoids_full_listing_of_long_log(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("growthlens.sources.publishing.COMMITS_PER_MILESTONE", 20)
    listed_globs = []
    last_name = Folder.last_name
    log = CommitLog(spark, str(tmp_path))
    monkeypatch.setattr(
        Folder,
        "last_name",
        lambda folder, glob: listed_globs.append(glob) or last_name(folder, glob),
    )
    for version in range(1, 45):
        log.commit({"number": version})
        assert CommitLog(spark, str(tmp_path)).latest == {"number": version}
    assert listed_globs.count("_commits/*.json") == 19


def test_warehouse_refresh_with_only_late_events(spark, tmp_path):
    late_event = event("a", "x", at(9))
    tables = {
        "app_users": [user("a", d7_retained=True), user("b")],
        "app_sessions": [
            session("a", session_id="s", message_count=2),
            session("b", session_type="bounce"),
        ],
        "app_events": [late_event, late_event, event("b", "x", at(8))],
        "subscriptions": [subscription("a", subscription_id="old")],
        "user_updates": [user("a", update_id=1, changed_at=at(), is_deleted=True)],
        "session_feed": [
            session("a", session_id="s", report_id=1, message_count=5),
            session("b", report_id=2),
        ],
        "plan_changes": [
            subscription("a", subscription_id="old", change_id=1),
            subscription("b", change_id=2),
        ],
        "plan_prices": [{"plan_type": "pro", "price_usd": 9}],
    }
    source = write_tables(tmp_path, tables)
    assert sorted(
        refresh_warehouse(
            spark, source, source, f"{tmp_path}/warehouse", cutoff=day(5)
        ).collect()
    ) == [
        ("loaded", "p", 2, 1, 1, 2, 0, 20),
        ("reloaded", "p", 2, 1, 1, 2, 2, 20),
        ("updated", "p", 1, 0, 2, 6, 2, 18),
    ]
