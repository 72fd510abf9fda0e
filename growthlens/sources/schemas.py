"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_USER_COLUMNS = {
    "product": TEXT,
    "signup_date": DATE,
    "plan_type": TEXT,
    "country": TEXT,
    "platform": TEXT,
    "signup_source": TEXT,
    "ab_variant": TEXT,
    "segment": TEXT,
    "activated": FLAG,
    "d7_retained": FLAG,
    "d30_retained": FLAG,
}

USERS = _schema(user_id=TEXT, **_USER_COLUMNS)

SESSIONS = _schema(
    session_id=TEXT,
    user_id=TEXT,
    product=TEXT,
    session_date=DATE,
    session_start=TIME,
    duration_seconds=WHOLE,
    message_count=WHOLE,
    features_used=TEXT,
    session_type=TEXT,
    days_since_signup=WHOLE,
)

# Events as logged by clients. The collector adds `received_at`, the time it first received each event.
LOGGED_EVENTS = _schema(
    event_id=TEXT,
    user_id=TEXT,
    product=TEXT,
    event_name=TEXT,
    event_timestamp=TIME,
    session_id=TEXT,
    properties=TEXT,
)
EVENTS = StructType([*LOGGED_EVENTS, StructField("received_at", TIME)])

SUBSCRIPTIONS = _schema(
    subscription_id=TEXT,
    user_id=TEXT,
    product=TEXT,
    from_plan=TEXT,
    to_plan=TEXT,
    change_date=DATE,
    revenue_usd=WHOLE,
    churn_date=DATE,
)

USER_UPDATES = _schema(
    update_id=WHOLE, user_id=TEXT, changed_at=TIME, is_deleted=FLAG, **_USER_COLUMNS
)

SESSION_FEED = _schema(
    report_id=WHOLE,
    session_id=TEXT,
    user_id=TEXT,
    session_start=TIME,
    duration_seconds=WHOLE,
    message_count=WHOLE,
    features_used=TEXT,
    session_type=TEXT,
    received_at=TIME,
)

PLAN_CHANGES = _schema(
    change_id=WHOLE,
    subscription_id=TEXT,
    user_id=TEXT,
    product=TEXT,
    from_plan=TEXT,
    to_plan=TEXT,
    change_date=DATE,
    churn_date=DATE,
)

PLAN_PRICES = _schema(plan_type=TEXT, price_usd=WHOLE)

TRACKING_PLAN = _schema(
    event_name=TEXT, property_key=TEXT, value_type=TEXT, is_required=FLAG
)

UPLOAD_LINES = _schema(
    line_id=WHOLE, table_name=TEXT, file_name=TEXT, line_no=WHOLE, line_text=TEXT
)

# Fixed columns of a wide export; all other columns are event properties.
EXPORT_KEY_COLUMNS = ("insert_id", "user_id", "event_type", "time")
