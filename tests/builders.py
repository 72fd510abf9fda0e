"""Row builders with simple defaults, so tests specify only the fields they care about."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from growthlens.sources import schemas

# A Sunday.
BASE_DATE = date(2026, 1, 4)

EXPORT_PROPERTIES = "product ab_variant segment country plan_type step_name feature_name days_since_signup note".split()

SCHEMAS = {
    "app_users": schemas.USERS,
    "app_sessions": schemas.SESSIONS,
    "app_events": schemas.EVENTS,
    "subscriptions": schemas.SUBSCRIPTIONS,
    "user_updates": schemas.USER_UPDATES,
    "session_feed": schemas.SESSION_FEED,
    "plan_changes": schemas.PLAN_CHANGES,
    "plan_prices": schemas.PLAN_PRICES,
    "tracking_plan": schemas.TRACKING_PLAN,
    "upload_lines": schemas.UPLOAD_LINES,
    "export_rows": StructType(
        [
            StructField(name, schemas.TEXT)
            for name in (*schemas.EXPORT_KEY_COLUMNS, *EXPORT_PROPERTIES)
        ]
    ),
}

_id_counter = count(1)


def day(day_offset: int) -> date:
    """Return the date `day_offset` days after the default signup date."""
    return BASE_DATE + timedelta(days=day_offset)


def at(day_offset: int = 0, **time_offset: float) -> datetime:
    """Return midnight on `day(day_offset)` plus `time_offset`, given as `timedelta` keyword arguments."""
    return datetime.combine(day(day_offset), time()) + timedelta(**time_offset)


def user(user_id: str, **values) -> dict:
    defaults = {
        "product": "p",
        "signup_date": day(0),
        "plan_type": "free",
        "ab_variant": "control",
        "activated": True,
    }
    return {"user_id": user_id, **defaults, **values}


def session(user_id: str, day_offset: int = 0, **values) -> dict:
    base_fields = {
        "session_id": f"s{next(_id_counter)}",
        "user_id": user_id,
        "product": "p",
        "session_type": "active",
    }
    usage_fields = {
        "session_date": day(day_offset),
        "session_start": at(day_offset, hours=12),
        "duration_seconds": 60,
        "message_count": 1,
    }
    return {**base_fields, **usage_fields, **values}


def event(
    user_id: str | None,
    name: str,
    timestamp: datetime = at(),
    properties: str | None = "{}",
    **values,
) -> dict:
    base_fields = {
        "event_id": f"e{next(_id_counter):06d}",
        "user_id": user_id,
        "product": "p",
        "event_name": name,
    }
    return {
        **base_fields,
        "event_timestamp": timestamp,
        "received_at": timestamp,
        "properties": properties,
        **values,
    }


def step(user_id: str, name: str, timestamp: datetime = at()) -> dict:
    return event(
        user_id, "onboarding_step_completed", timestamp, f"{{'step_name': '{name}'}}"
    )


def subscription(user_id: str, day_offset: int = 5, **values) -> dict:
    base_fields = {
        "subscription_id": f"b{next(_id_counter):06d}",
        "user_id": user_id,
        "product": "p",
    }
    return {
        **base_fields,
        "from_plan": "free",
        "to_plan": "pro",
        "change_date": day(day_offset),
        "revenue_usd": 20,
        **values,
    }


def export_row(insert_id: str, **values) -> dict:
    return {
        "insert_id": insert_id,
        "user_id": "a",
        "event_type": "feature_used",
        "time": "2026-01-04",
        **values,
    }


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` in result order as tuples, or as scalars for a single column."""
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in df.collect()
    ]


class DataFrameFactory:
    """Builds DataFrames from hand-written rows."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def table(self, name: str, *rows: dict) -> DataFrame:
        return self._spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])

    def users(self, *rows: dict) -> DataFrame:
        return self.table("app_users", *rows)

    def sessions(self, *rows: dict) -> DataFrame:
        return self.table("app_sessions", *rows)

    def events(self, *rows: dict) -> DataFrame:
        return self.table("app_events", *rows)

    def subscriptions(self, *rows: dict) -> DataFrame:
        return self.table("subscriptions", *rows)
