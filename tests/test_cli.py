"""End-to-end CLI tests, from CSV ingestion to saved reports and uploads."""

import json
import re
from pathlib import Path

import pytest

from growthlens import cli
from growthlens.plans.dashboards import executive_kpis
from growthlens.sources.table import Table
from tests.awkward_tables import write_delivery
from tests.builders import at, day, session, subscription, user, values, write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_every_listed_query_has_description(run):
    assert all(line.endswith(".") for line in run("list").splitlines())


def test_loaded_delivery_can_be_analysed_and_queried(spark, run, tmp_path):
    write_delivery(tmp_path)
    warehouse = tmp_path / "warehouse"
    assert "rejected" not in run("load", "--source", tmp_path, "--target", warehouse)

    run(
        "analyse",
        "executive_kpis",
        "--source",
        warehouse,
        "--target",
        tmp_path / "reports",
    )
    assert values(
        Table(spark, f"{tmp_path}/reports/executive_kpis").read(), "mrr_usd"
    ) == [20]
    assert "power_user" in run(
        "sql",
        "SELECT segment FROM users JOIN events USING (user_id)",
        "--source",
        warehouse,
    )
    assert "power_user" in run(
        "lookup", "app_users", "u1", "unknown", "--source", warehouse
    )
    run(
        "query",
        "users_by_country",
        "--source",
        warehouse,
        "--csv",
        tmp_path / "countries",
    )
    assert [file.read_text() for file in (tmp_path / "countries").glob("*.csv")] == [
        "country,user_count\nNA,1\n"
    ]


def test_export_reads_token_from_environment(
    run, awkward_source, tmp_path, monkeypatch
):
    run(
        "query",
        "prepare_export_file",
        "--source",
        awkward_source,
        "--target",
        tmp_path / "wide",
    )
    export_args = [
        "export",
        "--source",
        tmp_path / "wide",
        "--target",
        tmp_path / "state",
        "--folder",
        tmp_path / "drop",
    ]
    monkeypatch.delenv(cli.TOKEN_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.TOKEN_VARIABLE):
        run(*export_args)
    # Dummy token, not a real credential.
    monkeypatch.setenv(cli.TOKEN_VARIABLE, "made-up")
    run(*export_args)
    (batch_file,) = (tmp_path / "drop").glob("*.json")
    assert {
        event["properties"]["token"] for event in json.loads(batch_file.read_text())
    } == {"made-up"}
    run(
        "query",
        "write_event_batches",
        "--source",
        awkward_source,
        "--target",
        tmp_path / "batches",
    )
    batches = [
        json.loads(file.read_text())
        for file in (tmp_path / "batches").rglob("batch-*.json")
    ]
    assert {event["properties"]["token"] for batch in batches for event in batch} == {
        "made-up"
    }


def test_command_cleans_up_own_temp_files_and_keeps_output(
    run, awkward_source, scratch_home, tmp_path
):
    (scratch_home / "of another job").mkdir()
    run(
        "query",
        "sanity_report",
        "--source",
        awkward_source,
        "--csv",
        tmp_path / "report",
    )
    assert [directory.name for directory in scratch_home.iterdir()] == [
        "of another job"
    ]
    assert any(
        len(file.read_text().splitlines()) > 1
        for file in (tmp_path / "report").glob("*.csv")
    )


def test_date_arguments_set_reporting_period(run, tmp_path):
    tables = {
        "app_users": [user("january")],
        "subscriptions": [subscription("january")],
    }
    source = write_tables(tmp_path, tables)
    period_args = ["--date", "first_month=2026-06-01", "--as-of", "2026-07-31"]
    output = run("query", "mrr_movements", "--source", source, *period_args)
    assert set(re.findall(r"\d{4}-\d\d", output)) == {"2026-06", "2026-07"}
    assert "january" in run(
        "query",
        "power_user_early_model",
        "--source",
        source,
        "--date",
        "scored_from=2026-01-01",
    )
    assert "2026-01-05" in run(
        "backfill", day(0), day(1), "--source", source, "--target", tmp_path / "kpis"
    )


def test_reports_reflect_changes_merged_into_warehouse(spark, run, tmp_path):
    tables = {
        "app_users": [user("stays"), user("leaves")],
        "user_updates": [user("leaves", update_id=1, changed_at=at(), is_deleted=True)],
        "session_feed": [
            session("stays", report_id=1, message_count=7),
            session("leaves", report_id=2),
        ],
        "plan_changes": [subscription("stays", change_id=1)],
        "plan_prices": [{"plan_type": "pro", "price_usd": 9}],
    }
    warehouse = write_tables(tmp_path, tables)
    for table in ("users", "sessions", "subscriptions"):
        run("merge", table, "--source", warehouse, "--target", warehouse)
    kpis_df = executive_kpis(spark, warehouse)
    assert values(kpis_df, "total_users", "avg_msgs_per_session", "mrr_usd") == [
        (1, 7.0, 9)
    ]
    assert "at_risk" in run(
        "query", "churn_status", "--source", warehouse, "--as-of", day(14)
    )
    with pytest.raises(SystemExit, match="takes no --as-of"):
        run("query", "ab_z_test", "--source", warehouse, "--as-of", day(14))


def test_stream_processes_available_input_files(spark, run, awkward_source, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "first.parquet").write_bytes(
        Path(awkward_source, "app_sessions.parquet").read_bytes()
    )
    run(
        "stream",
        "daily-activity",
        "--source",
        tmp_path / "inbox",
        "--target",
        tmp_path / "live",
    )
    assert not Table(spark, f"{tmp_path}/live/daily_activity").read().isEmpty()


def test_manifest_check_passes_until_file_is_modified(run, tmp_path):
    source = write_delivery(tmp_path)
    assert "users.csv" in run("seal", "--source", source)
    assert run("check", "--source", source).count("intact") == 4
    Path(source, "users.csv").write_text("")
    with pytest.raises(SystemExit, match="differs from its inventory"):
        run("check", "--source", source)


def test_ragged_export_sends_properties_from_each_file_schema(
    run, tmp_path, monkeypatch
):
    (tmp_path / "wide").mkdir()
    (tmp_path / "wide/1.csv").write_text(
        "insert_id,user_id,event_type,time,plan\n1,u,e,,pro\n2,u,e\n"
    )
    (tmp_path / "wide/2.csv").write_text(
        "country,time,event_type,user_id,insert_id\nNA,,e,u,3\n"
    )
    # Dummy token, not a real credential.
    monkeypatch.setenv(cli.TOKEN_VARIABLE, "made-up")
    run(
        "export",
        "--ragged",
        "--source",
        tmp_path / "wide",
        "--target",
        tmp_path / "log",
        "--folder",
        tmp_path / "to",
    )
    sent_properties = [
        event["properties"]
        for file in tmp_path.glob("to/*.json")
        for event in json.loads(file.read_text())
    ]
    assert sorted(
        (props["$insert_id"], props.get("plan"), props.get("country"))
        for props in sent_properties
    ) == [
        ("1", "pro", None),
        ("2", None, None),
        ("3", None, "NA"),
    ]
