"""Date and timestamp arithmetic. Timestamps without a time zone are treated as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    datediff,
    dayofweek,
    expr,
    floor,
    length,
    lit,
    substring,
    substring_index,
    to_date,
    trunc,
    when,
)

# Regexes for `yyyy-MM-dd`, `HH:mm` and `HH:mm:ss`. The subsequent cast rejects invalid calendar dates.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
TIME_PATTERN = rf"{HOUR_MINUTE_PATTERN}:[0-5][0-9]"

_ISO_TIMESTAMP_PATTERN = rf"\A{DATE_PATTERN}(?:[ T]{TIME_PATTERN}(?:\.[0-9]+)?(?:Z|[+-]{HOUR_MINUTE_PATTERN})?)?\z"


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before `day`."""
    return date_sub(day, dayofweek(day) - 1)


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to the start of its `day`, `week` or `month`."""
    if grain == "day":
        return day
    if grain == "week":
        return week_start(day)
    if grain == "month":
        return trunc(day, "month")
    raise ValueError(f"Unknown grain {grain!r}; choose day, week or month.")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, negative if `end` is earlier."""
    return datediff(end, start).cast("long")


def day_start(day: Column | str) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz`."""
    return to_date(day).cast("timestamp_ntz")


def seconds(count: Column | int) -> Column:
    """Return an interval of `count` seconds."""
    return expr("INTERVAL '1' SECOND") * count


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("long")


def format_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` as `yyyy-MM-dd HH:mm:ss`. Unlike `date_format`, this never uses the session time zone."""
    return substring_index(timestamp.cast("string"), ".", 1)


def epoch_to_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / 86_400).cast("int"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse an ISO date with optional time, fraction and offset into whole epoch seconds, or null if invalid."""
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = (
        substring(text, -5, 2).try_cast("int") * 3_600
        + substring(text, -2, 2).try_cast("int") * 60
    )
    offset_sign = when(length(text) > 19, substring(text, -6, 1))
    utc_offset_seconds = (
        when(offset_sign == "+", offset).when(offset_sign == "-", -offset).otherwise(0)
    )
    local_seconds = whole_seconds_between(day_start(lit("1970-01-01")), local_time)
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), local_seconds - utc_offset_seconds)
