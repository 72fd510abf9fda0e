"""End-to-end delivery tests, from CSV files to reports and upload. The token and the invalid records are synthetic."""

import json
import math
from pathlib import Path

from growthlens.jobs.analyses import ANALYSES
from growthlens.jobs.delivery import delivery_summary, process_delivery
from growthlens.jobs.loading import ingest_tables
from growthlens.sources.publishing import resolve_published_path, read_published
from growthlens.sources.receivers import folder_receiver
from tests.awkward_tables import VALID_LINES, write_delivery

FIRST_MESSAGE = (
    "onboarding_step_completed,2026-01-04 10:00:00,,{'step_name': 'first_message'}"
)
EXTRA_LINES = {
    "users": [
        VALID_LINES["users"].replace("u1", '"u1"'),
        "u1,,2026-01-04,free,,,,,,,,",
        "u2,p,2026-01-04,free,,,,,,,,",
        "u2,q,2026-01-04,free,,,,,,,,",
        "u3,q,2026-01-04,free,,,,,,,,",
    ],
    "sessions": ["s2,u1,p,2026-03-15,2026-03-15 09:00:00,60,1,,active,0", "s3,cut off"],
    "events": [
        f"e2,u1,p,{FIRST_MESSAGE}",
        f"e2,u1,p,{FIRST_MESSAGE}",
        f"e3,u2,p,{FIRST_MESSAGE}",
    ],
    "subscriptions": ["b2,u3,q,free,,2026-01-09,35,"],
}


def deliver(folder: Path) -> str:
    write_delivery(folder)
    for table, lines in EXTRA_LINES.items():
        with (folder / f"{table}.csv").open("a") as file:
            file.write("\n".join(lines))
    return str(folder)


def test_delivery_is_processed_end_to_end_and_redelivery_is_idempotent(spark, tmp_path):
    target = tmp_path / "target"
    received_path = str(tmp_path / "target/received")
    upload_options = {
        "receiver": folder_receiver(spark, received_path, keep_repeats=True),
        "requests_per_second": math.inf,
    }

    def process_and_get_mtimes(delivery_path: str) -> dict:
        ledger_df = process_delivery(
            spark, delivery_path, str(target), token="made-up", **upload_options
        )
        assert ledger_df.collect() == [(1, 2, "sent", None, 2, 0)]
        return {
            file: file.stat().st_mtime_ns
            for file in target.rglob("*")
            if file.is_file()
        }

    assert process_and_get_mtimes(
        deliver(tmp_path / "monday")
    ) == process_and_get_mtimes(deliver(tmp_path / "monday again"))
    assert {folder.name for folder in (target / "reports").iterdir()} == set(ANALYSES)
    summary_df = delivery_summary(spark, str(target), received_path)
    assert sorted(summary_df.collect()) == [
        ("p", 1, 20, 1, 1, 2, 2),
        ("q", 1, 0, 0, 0, 0, 0),
    ]
    quarantined = read_published(
        spark, f"{target}/warehouse", "set_aside_records"
    ).collect()
    assert sorted(
        (row.table_name, json.loads(row.record)["user_id"], row.reason)
        for row in quarantined
    ) == [
        ("subscriptions", "u3", "missing_to_plan"),
        ("users", "u1", "missing_product"),
        *[("users", "u2", "conflicting_user_id")] * 2,
    ]


def test_changed_delivery_is_reingested(spark, tmp_path):
    def ingest_and_get_snapshot(delivery_path: str) -> str:
        ingest_tables(
            spark, delivery_path, f"{tmp_path}/warehouse", skip_if_loaded=True
        )
        return resolve_published_path(spark, f"{tmp_path}/warehouse")

    assert ingest_and_get_snapshot(
        write_delivery(tmp_path / "monday")
    ) != ingest_and_get_snapshot(deliver(tmp_path / "monday"))
