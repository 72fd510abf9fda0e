"""Small seeded tables dominated by edge cases. All values, including the malformed ones, are synthetic test data."""

from __future__ import annotations

from pathlib import Path
from random import Random

from growthlens.jobs.loading import DELIVERED_TABLES
from growthlens.domain import FEATURES
from tests.builders import (
    EXPORT_PROPERTIES,
    SCHEMAS,
    at,
    day,
    event,
    export_row,
    session,
    subscription,
    user,
)

KNOWN_USER_IDS = [f"u{i}" for i in range(45)] + ["", "Ü 1"]
USER_ID_POOL = [*KNOWN_USER_IDS, "gone", *["u0"] * 24]
PRODUCTS = ["p", "p", "P", "q 🜁", ""]

# Day offsets around retention window boundaries, a DST change in the session time zone (63) and the report date (116).
SIGNUP_DAYS = [-1, 0, 0, 0, 57, 85, 86, 111, 114, 117]
ACTIVITY_DAYS = [-2, 0, 0, 1, 2, 3, 4, 6, 8, 28, 31, 63, 86, 87, 102, 103, 116, 117]
SECONDS_OF_DAY = [0, 0.5, 359, 1_800, 3_600, 3_600.000001, 5_401, 9_000, 86_399.999999]

EVENT_NAMES = "account_created onboarding_step_completed session_started message_sent feature_used session_ended Other"

PROPERTY_PAYLOADS = [
    "{'step_name': 'profile_setup', 'step_number': 1}",
    "{'step_name': 'first_message', 'step_number': '2'}",
    '{"step_name": "first_message", "step_number": 2.5, "extra": null}',
    '{"step_name": "first\\u005fmessage", "step_number": true}',
    "{'step_name': 'first_message', 'step_number': 2",
    "{'step_name': 'first_message'} and more",
    "{'inner': {'step_name': 'first_message'}, 'Step_Name': 'first_message'}",
    "[{'step_name': 'first_message'}]",
    "{'feature_name': 'memory', 'note': 'it\\'s \"so\", \\\\ \\n\\r\\n 🜁 '}",
    "{'feature_name': ' memory', 'note': \"{'step_name': 'first_message'}\"}",
    "{'feature_name': '', 'step_name': null, 'step_number': ''}",
    "{'feature_name': 7, 'days_since_signup': -1, 'platform': '\\t'}",
    f"{{'note': '{'long, ' * 5_000}', 'step_name': 'profile_setup'}}",
    " {} ",
    "null",
    "",
    None,
]

TIMESTAMP_STRINGS = [
    "2026-03-08 02:30:00",
    "2026-01-31T23:30:00-08:00",
    "2026-02-01T00:30:00.999999999+05:30",
    "2026-02-01T00:00:00Z",
    "1969-12-31 23:59:59.5",
    "2026-02-28",
    "2026-02-30",
    "2026-02-01 24:00:00",
    "2026-02-01 10:00",
    "2026-02-01Z",
    " 2026-02-01",
    "2026-2-1",
    "0000-00-00 00:00:00",
    "now",
    "",
    None,
]

# One valid CSV record per delivered table, and edge-case values to substitute into its fields.
VALID_LINES = {
    "users": "u1,p,2026-01-04,free,NA,web,direct,control,power_user,True,False,",
    "sessions": "s1,u1,p,2026-01-04,2026-03-08 02:30:00,60,1,,active,0",
    "events": "e1,u1,p,message_sent,2026-01-04 10:00:00,s1,{}",
    "subscriptions": "b1,u1,p,free,pro,2026-01-09,20,",
    "notes": "n1,1.5",
}
HEADERS = {
    name: ",".join(table.schema.names) for name, table in DELIVERED_TABLES.items()
}
EDGE_CASE_FIELDS = [
    *[
        "",
        '""',
        " ",
        '"a,""b""\\"',
        '"open',
        'in"side',
        '"closed"late',
        "a,b",
        "é🜁",
        "x\ry",
        "#",
        "true",
        "1.5",
    ],
    *["+7", "-0", " 7", "9223372036854775808"],
    *["2026-02-30", '"2026-01-05"', "2026-01-05 23:59:60", "2026-01-05 00:00:00"],
]


def write_delivery(folder: Path) -> str:
    """Write a CSV delivery with one valid record per core table."""
    folder.mkdir(exist_ok=True)
    for table, header in HEADERS.items():
        (folder / f"{table}.csv").write_text(f"{header}\n{VALID_LINES[table]}\n")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp():
        return at(choice(ACTIVITY_DAYS), seconds=choice(SECONDS_OF_DAY))

    def with_duplicates(rows: list[dict]) -> list[dict]:
        duplicated = (
            rows + rng.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 3)
        )
        return rng.sample(duplicated, len(duplicated))

    def make_user(user_id: str) -> dict:
        return user(
            user_id,
            product=choice(PRODUCTS),
            signup_date=day(choice(SIGNUP_DAYS)),
            plan_type=choice(["free", "free", "pro"]),
            country=choice(["US", "us", "NA", "DE ", "", None]),
            platform=choice(["web", "ios", None]),
            signup_source=choice(["direct", 'say "hi", then\nleave', None]),
            ab_variant=choice(
                ["control", "treatment", "control", "treatment", "Control", None]
            ),
            segment=choice(["power_user", "task_triager", None]),
            **{
                flag: choice([True, True, False, None])
                for flag in ("activated", "d7_retained", "d30_retained")
            },
        )

    def make_session(index: int) -> dict:
        return session(
            choice(USER_ID_POOL),
            choice(ACTIVITY_DAYS),
            session_id=f"s{index}",
            product=choice(PRODUCTS),
            session_start=random_timestamp(),
            duration_seconds=choice([None, -5, 0, 61, 900, 90_000]),
            message_count=choice([None, -1, 0, 1, 2, 7]),
            features_used=choice([*FEATURES, None, None, "", "Memory", "é"]),
            session_type=choice(["active"] * 6 + ["bounce", "Active"]),
            days_since_signup=choice([None, -1, 3]),
        )

    def make_event() -> dict:
        session_id = choice([None, f"s{choice(range(40))}"])
        overrides = {
            "product": choice(PRODUCTS),
            "received_at": random_timestamp(),
            "session_id": session_id,
        }
        return event(
            choice([*USER_ID_POOL, None]),
            choice(EVENT_NAMES.split()),
            random_timestamp(),
            choice(PROPERTY_PAYLOADS),
            **overrides,
        )

    def make_subscription(index: int) -> dict:
        return subscription(
            choice(USER_ID_POOL),
            choice(ACTIVITY_DAYS),
            subscription_id=f"b{index}",
            product=choice([*PRODUCTS, "billing only"]),
            from_plan=choice(["free", "free", "Free", "pro"]),
            to_plan=choice(["pro", "team", "Pro"]),
            revenue_usd=choice([20, 20, 35, 0, -20, None]),
            churn_date=choice([None, day(choice([*ACTIVITY_DAYS, 27]))]),
        )

    def make_user_update(update_id: int) -> dict:
        user_id = choice([*USER_ID_POOL, "new"])
        is_deleted = rng.random() < 0.3
        state = {"user_id": user_id} if is_deleted else make_user(user_id)
        return {
            **state,
            "update_id": update_id,
            "changed_at": at(choice([1, 2, 3])),
            "is_deleted": is_deleted,
        }

    def make_export_row() -> dict:
        texts = [
            "x",
            " x ",
            "",
            " ",
            "\t",
            "nan",
            " nan\n",
            "NaN",
            'a,"b"\\\r\n🜁',
            None,
        ]
        properties = {name: choice(texts) for name in EXPORT_PROPERTIES}
        return export_row(
            f"i{choice(range(90))}",
            user_id=choice(USER_ID_POOL),
            time=choice(TIMESTAMP_STRINGS),
            **properties,
        )

    session_reports = [
        make_session(choice(range(30))) | {"report_id": i, "received_at": at()}
        for i in range(60)
    ]
    plan_changes = [
        make_subscription(choice(range(40, 80))) | {"change_id": i} for i in range(60)
    ]
    rules = [
        ("onboarding_step_completed", "step_name", "text", True),
        ("onboarding_step_completed", "step_number", "integer", False),
        ("feature_used", "feature_name", "text", True),
        ("session_started", "days_since_signup", "integer", False),
    ]
    return {
        "app_users": [make_user(user_id) for user_id in KNOWN_USER_IDS],
        "app_sessions": with_duplicates([make_session(i) for i in range(5, 500)]),
        "app_events": with_duplicates([make_event() for _ in range(1_200)]),
        "subscriptions": [make_subscription(i) for i in range(60)],
        "user_updates": with_duplicates([make_user_update(i) for i in range(60)]),
        "session_feed": with_duplicates(session_reports),
        "plan_changes": with_duplicates(
            [*plan_changes, make_subscription(41) | {"change_id": 99, "to_plan": None}]
        ),
        "plan_prices": [
            {"plan_type": "pro", "price_usd": 20},
            {"plan_type": "team", "price_usd": 35},
        ],
        "tracking_plan": [
            dict(zip(SCHEMAS["tracking_plan"].names, rule)) for rule in rules
        ],
        "upload_lines": _generate_delivery_lines(rng),
        "export_rows": with_duplicates([make_export_row() for _ in range(120)]),
    }


def _generate_delivery_lines(rng: Random) -> list[dict]:
    rows = []
    for table, valid_line in VALID_LINES.items():
        for file_name, n_lines in {
            f"{table} é+1%.csv": 80,
            f"_{table}/2~*.csv": 20,
            f"{table}_bare.csv": 0,
        }.items():
            # The header is identified by position alone, even though it would parse as a valid record.
            lines = [valid_line]
            for _ in range(n_lines):
                fields = valid_line.split(",")
                fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
                lines.append(rng.choice([",".join(fields)] * 8 + ["", valid_line]))
            rows += [
                {
                    "table_name": table,
                    "file_name": file_name,
                    "line_no": line_no,
                    "line_text": line,
                }
                for line_no, line in enumerate(lines, start=1)
            ]
    return [
        row | {"line_id": line_id}
        for line_id, row in enumerate(rng.sample(rows, len(rows)))
    ]
