"""Convert the event log into JSON envelopes for import into an analytics service."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    to_date,
    when,
    xxhash64,
)

from growthlens.domain import (
    ACCOUNT_CREATED,
    FEATURE_USED,
    ONBOARDING_STEP,
    SESSION_STARTED,
)
from growthlens.functions.dates import (
    parse_epoch_seconds,
    period_start,
    format_timestamp,
)
from growthlens.functions.properties import json_object, property_source
from growthlens.functions.text import column_named, null_if_blank, null_if_empty
from growthlens.operators.reshape import running_total, with_column_no_pushdown
from growthlens.operators.skew import join_dimension
from growthlens.sources.schemas import EXPORT_KEY_COLUMNS, LOGGED_EVENTS

# Event types, user attributes and event properties exported by default.
EXPORTED_EVENTS = (ACCOUNT_CREATED, ONBOARDING_STEP, SESSION_STARTED, FEATURE_USED)
EXPORTED_ATTRIBUTES = ("ab_variant", "segment", "country", "plan_type")
EXPORTED_PROPERTIES = (
    "step_name",
    "feature_name",
    "platform",
    "signup_source",
    "days_since_signup",
    "note",
)

# Monthly limit on distinct tracked users in the analytics service's free tier.
MONTHLY_USER_QUOTA = 10_000

# Number of hash buckets for quota planning. Only users in the bucket that crosses the quota are ranked.
_HASH_BUCKETS = 4_096

# Timestamp for rows with a missing or unparseable time: midnight of the default report date.
# Unlike the current time, it is deterministic across task retries.
FALLBACK_EPOCH_SECONDS = 1_777_507_200


def _filter_exportable_events(
    events: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    return events.filter(
        col("user_id").isNotNull() & col("event_name").isin(*event_types)
    )


def _user_hash_fraction() -> Column:
    """Hash `user_id` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64("user_id"), 11) / 2**53


def trim_events(
    events: DataFrame,
    *,
    event_types: Sequence[str] = EXPORTED_EVENTS,
    user_fraction: float = 1.0,
) -> DataFrame:
    """Return deduplicated events of `event_types` for a `user_fraction` sample of users, to fit a user quota.

    Sampling is by hash of `user_id`, so a sampled user keeps all their matching events, the sample
    is the same on every run, and a larger fraction gives a superset of a smaller one.
    """
    if not 0 <= user_fraction <= 1:
        raise ValueError("user_fraction must lie between 0 and 1.")
    sampled_events = _filter_exportable_events(events, event_types).filter(
        _user_hash_fraction() < user_fraction
    )
    return sampled_events.select(*LOGGED_EVENTS.names).distinct()


def export_quota_plan(
    events: DataFrame,
    *,
    event_types: Sequence[str] = EXPORTED_EVENTS,
    monthly_users: int = MONTHLY_USER_QUOTA,
) -> DataFrame:
    """Compute each month's tracked user count, largest `user_fraction` within the quota, and sampled user count.

    Pass the smallest fraction to `trim_events` to stay within the quota in every month. Fractions
    are exact, not estimated: each is the hash fraction of the first user over the quota.
    """
    month = "month_start"
    bucket = floor(col("position") * _HASH_BUCKETS).alias("band")
    users = col("users")
    user_hashes = (
        _filter_exportable_events(events, event_types)
        .select(
            period_start(to_date("event_timestamp"), "month").alias(month), "user_id"
        )
        .distinct()
        .select(month, _user_hash_fraction().alias("position"))
    )
    buckets = user_hashes.groupBy(month, bucket).agg(count("*").alias("users"))
    buckets = buckets.withColumn(
        "users_before", running_total(users, [month], "band") - users
    )
    over_quota_bucket = when(
        col("users_before") + users > monthly_users, struct("band", "users_before")
    )
    months = buckets.groupBy(month).agg(
        F.sum(users).alias("tracked_users"), F.min(over_quota_bucket).alias("boundary")
    )
    boundary = months.select("*", "boundary.*").join(
        user_hashes.select("*", bucket), [month, "band"], "left"
    )
    boundary = boundary.groupBy(month, "tracked_users", "users_before", "position").agg(
        count("*").alias("users")
    )
    ranked = boundary.withColumn(
        "users_so_far", col("users_before") + running_total(users, [month], "position")
    )
    over_quota = col("users_so_far") > monthly_users
    return ranked.groupBy(month, "tracked_users").agg(
        F.min(when(over_quota, col("position")).otherwise(1.0)).alias("user_fraction"),
        F.min(
            when(over_quota, col("users_so_far") - users).otherwise(
                col("tracked_users")
            )
        ).alias("kept_users"),
    )


def flatten_events(
    events: DataFrame,
    users: DataFrame,
    *,
    event_types: Sequence[str] = EXPORTED_EVENTS,
    attributes: Sequence[str] = EXPORTED_ATTRIBUTES,
    keys: Sequence[str] = EXPORTED_PROPERTIES,
) -> DataFrame:
    """Flatten each distinct event into a row of strings, with user `attributes` and property `keys` as columns."""
    raw_properties, parse_properties = property_source(events, keys)
    facts = _filter_exportable_events(events, event_types).select(
        "event_id",
        "user_id",
        "event_name",
        "event_timestamp",
        "product",
        raw_properties.alias("properties"),
    )
    enriched_events = join_dimension(
        facts.distinct(),
        users.select("user_id", *attributes),
        ["user_id"],
        spread_by="event_id",
        hot_keys_from=facts,
    )
    columns = {
        "insert_id": col("event_id"),
        "user_id": col("user_id"),
        "event_type": col("event_name"),
        "time": format_timestamp(col("event_timestamp")),
        **{name: col(name) for name in ("product", *attributes)},
        **{key: col("bag")[key] for key in keys},
    }
    return with_column_no_pushdown(
        enriched_events, "bag", parse_properties("properties")
    ).select(
        *[
            null_if_empty(value.cast("string")).alias(name)
            for name, value in columns.items()
        ]
    )


def event_envelopes(
    wide_events: DataFrame,
    *,
    constants: Mapping[str, str] | None = None,
    fallback_time: int = FALLBACK_EPOCH_SECONDS,
) -> DataFrame:
    """Return a JSON `envelope` for each flattened event, along with its key fields and property names.

    `constants`, such as the project token, are added to every envelope. Each non-blank value outside
    the four key columns becomes a string property and overrides any standard property of the same name.
    """
    property_names = sorted(set(wide_events.columns) - set(EXPORT_KEY_COLUMNS))
    aliases = {name: f"property_{index}" for index, name in enumerate(property_names)}
    custom_fields = {name: col(alias) for name, alias in aliases.items()}
    normalized_events = wide_events.select(
        col("insert_id").cast("string"),
        col("user_id").cast("string").alias("distinct_id"),
        col("event_type").cast("string").alias("event"),
        coalesce(
            parse_epoch_seconds(col("time").cast("string")), lit(fallback_time)
        ).alias("epoch_seconds"),
        *[
            null_if_blank(column_named(name).cast("string")).alias(alias)
            for name, alias in aliases.items()
        ],
    )
    fields = {
        "distinct_id": col("distinct_id"),
        "time": col("epoch_seconds"),
        "$insert_id": col("insert_id"),
        **{name: lit(value) for name, value in (constants or {}).items()},
    }
    fields |= {
        name: coalesce(c, fields[name]) if name in fields else c
        for name, c in custom_fields.items()
    }
    properties = struct(*[c.alias(name) for name, c in fields.items()])
    return normalized_events.select(
        "insert_id",
        "distinct_id",
        "event",
        "epoch_seconds",
        concat_ws(
            ",", *[when(c.isNotNull(), name) for name, c in custom_fields.items()]
        ).alias("property_names"),
        json_object("event", properties.alias("properties")).alias("envelope"),
    )
