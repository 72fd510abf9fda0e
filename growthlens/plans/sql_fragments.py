"""DuckDB SQL fragments shared by the `*_SQL` statements."""

REPORT_DATE = "DATE '2026-04-30'"

# Active sessions with their date and feature. ACTIVE_SESSIONS keeps duplicates; DISTINCT_ACTIVE_SESSIONS drops them.
ACTIVE_SESSIONS = """(
    SELECT *, session_start::DATE AS activity_date, nullif(features_used, '') AS feature_name
    FROM app_sessions WHERE session_type = 'active'
)"""
DISTINCT_ACTIVE_SESSIONS = f"(SELECT DISTINCT * FROM {ACTIVE_SESSIONS})"

# Event properties with single-quoted strings converted to double quotes, since DuckDB only parses strict JSON.
_REQUOTED_PROPERTIES = r"""array_to_string([
    CASE WHEN token LIKE '''%''' THEN '"' || array_to_string([
        CASE piece WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE piece END
        FOR piece IN regexp_extract_all(token[2:-2], '(?s)\\.|"|[^\\"]+')
    ] || [''], '') || '"' ELSE token END
    FOR token IN regexp_extract_all(properties, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|.')
], '')"""

# Events with a `bag` column holding their properties as a JSON object, or null if malformed.
PARSED_EVENTS = f"""(
    SELECT * EXCLUDE (requoted),
           CASE WHEN json_valid(requoted) AND regexp_matches(requoted, '^\\s*[{{]') THEN requoted END AS bag
    FROM (SELECT *, {_REQUOTED_PROPERTIES} AS requoted FROM app_events)
)"""

ONBOARDING_STEPS = f"""(
    SELECT user_id, event_timestamp, bag ->> 'step_name' AS step
    FROM {PARSED_EVENTS} WHERE event_name = 'onboarding_step_completed'
)"""

# Uploaded CSV records with a `fields` column holding their unquoted values, or null if the quoting is malformed.
DELIVERED_RECORDS = """(
    SELECT table_name,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
               nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] END AS fields
    FROM upload_lines WHERE line_no > 1
)"""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TYPE_PATTERNS = {
    "BOOLEAN": "True|False",
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?\d+\.\d+",
    "DATE": _DATE_PATTERN,
    "TIMESTAMP": rf"{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5]\d",
}

# Wide export rows with `time` parsed into `epoch_seconds`, the event envelope timestamp.
TIMED_EXPORT_ROWS = rf"""(
    SELECT *, coalesce(CASE
        WHEN regexp_full_match(time, '{_DATE_PATTERN}([ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?')
             AND time NOT LIKE '0000%'
        THEN epoch(try_cast(time[:19] AS TIMESTAMP))::BIGINT - CASE WHEN regexp_matches(time, '[+-]\d\d:\d\d$')
            THEN try_cast(time[-6] || '60' AS INT) * (60 * try_cast(time[-5:-4] AS INT) + try_cast(time[-2:] AS INT))
            ELSE 0 END
    END, 1777507200) AS epoch_seconds
    FROM export_rows
)"""


def matches_type(expr: str, type_name: str) -> str:
    """Build a predicate that checks a CSV value has the expected format and can be cast to `type_name`."""
    return (
        f"(regexp_full_match({expr}, '{_TYPE_PATTERNS[type_name]}') AND {expr} NOT LIKE '0000-%'"
        f" AND try_cast({expr} AS {type_name}) IS NOT NULL)"
    )


def week_start_sql(date_expr: str) -> str:
    """Build an expression for the Sunday on or before a date."""
    return f"({date_expr} - dayofweek({date_expr})::INT)"


def rounded(expr: str, decimals: int) -> str:
    """Build an expression that rounds `expr` as Spark does: half up, on its shortest decimal representation."""
    return f"round(({expr})::DOUBLE::VARCHAR::DECIMAL(38, 20), {decimals})::DOUBLE"


def percent(part: str, whole: str, decimals: int | None = None) -> str:
    """Build an expression for `part` as a percentage of `whole`, which is null when `whole` is zero."""
    pct_expr = f"(({part}) / nullif({whole}, 0) * 100)"
    return pct_expr if decimals is None else rounded(pct_expr, decimals)


def percent_of_rows(condition: str, decimals: int | None = None) -> str:
    """Build an expression for the percentage of a group's rows that meet `condition`."""
    return percent(f"count(*) FILTER ({condition})", "count(*)", decimals)


def subscription_active_on(date_expr: str) -> str:
    """Build a predicate that checks whether a subscription is active on a date."""
    return f"(change_date <= {date_expr} AND (churn_date IS NULL OR churn_date > {date_expr}))"


def churn_label(last_active_date: str) -> str:
    """Build an expression for a user's churn status on the report date."""
    return f"""CASE WHEN {last_active_date} IS NULL THEN 'never_activated'
        WHEN {REPORT_DATE} - {last_active_date} >= 30 THEN 'churned'
        WHEN {REPORT_DATE} - {last_active_date} >= 14 THEN 'at_risk' ELSE 'active' END"""
