"""Derive the analysis tables from upstream source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    to_date,
    weekday,
    when,
)

from growthlens.domain import (
    ACCOUNT_CREATED,
    FEATURE_USED,
    FIRST_MESSAGE,
    MESSAGE_SENT,
    REPORT_DATE,
    SESSION_ENDED,
    SESSION_STARTED,
)
from growthlens.functions.dates import days_between, day_start, seconds
from growthlens.functions.numeric import is_true, zero_if_null
from growthlens.functions.properties import json_object
from growthlens.operators.activity import active_sessions, activity_calendar
from growthlens.operators.funnels import onboarding_times
from growthlens.operators.reshape import union_all
from growthlens.operators.retention import RETURN_WINDOWS, returned_within
from growthlens.operators.skew import join_dimension
from growthlens.sources.schemas import SESSIONS, SUBSCRIPTIONS

# User attributes included in a signup event's properties.
SIGNUP_PROPERTIES = ("signup_source", "plan_type", "country", "platform", "ab_variant")

# Assumed session timing: the message interval, the feature event's offset, and the turn tagged with the feature.
SECONDS_PER_TURN = 30
SECONDS_TO_FEATURE = 60
FEATURE_TURN = 2

# Long sessions are split into chunks of this many events, so multiple tasks can generate them in parallel.
TURNS_PER_CHUNK = 10_000


def user_lifecycle_flags(
    users: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    *,
    origin: Column | None = None,
    step: str = FIRST_MESSAGE,
    activation_hours: int = 24,
    retention_windows: tuple[tuple[int, int], tuple[int, int]] = (
        RETURN_WINDOWS[7],
        RETURN_WINDOWS[30],
    ),
) -> DataFrame:
    """Derive each user's lifecycle flags from their activity and report whether the stored flags differ.

    A user is activated if they completed `step` within `activation_hours` of `origin` (default:
    signup midnight). Day-7 and day-30 retention each require the preceding flag and an active
    session in the corresponding retention window, measured in days after signup.
    """
    origin = day_start("signup_date") if origin is None else origin
    activated = is_true(col(f"{step}_at") <= origin + seconds(activation_hours * 3_600))
    d7_retained = activated & is_true(
        returned_within(col("signup_date"), retention_windows[0])
    )
    d30_retained = d7_retained & is_true(
        returned_within(col("signup_date"), retention_windows[1])
    )
    observed_flags = {
        "activated": activated,
        "d7_retained": d7_retained,
        "d30_retained": d30_retained,
    }
    return (
        users.join(onboarding_times(events, [step]), "user_id", "left")
        .join(activity_calendar(sessions), "user_id", "left")
        .select(
            "user_id",
            f"{step}_at",
            struct(*[flag.alias(name) for name, flag in observed_flags.items()]).alias(
                "observed"
            ),
            struct(*[is_true(name).alias(name) for name in observed_flags]).alias(
                "stored"
            ),
        )
        .withColumn("differs_from_stored", col("observed") != col("stored"))
        .select("user_id", f"{step}_at", "observed.*", "differs_from_stored")
    )


def with_user_attributes(reports: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate session reports and add user attributes and date columns; `product` is null for unmatched users."""
    user_dim = users.select("user_id", "product", "platform", "signup_date")
    return (
        join_dimension(
            reports.distinct(),
            user_dim,
            ["user_id"],
            spread_by="report_id",
            hot_keys_from=reports,
        )
        .withColumn("session_date", to_date("session_start"))
        .withColumn("is_weekday", weekday("session_date") < 5)
        .withColumn("days_since_signup", days_between("signup_date", "session_date"))
        .drop("signup_date")
    )


def enrich_sessions(reports: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich raw session reports with a date, weekday flag, and the user's product, platform and days since signup."""
    base_cols = ("report_id", "session_id", "user_id", "session_start")
    return with_user_attributes(reports.select(*base_cols), users).select(
        *base_cols,
        "session_date",
        "is_weekday",
        "product",
        "platform",
        "days_since_signup",
    )


def with_price(changes: DataFrame, prices: DataFrame) -> DataFrame:
    """Deduplicate plan changes and add the plan price as `revenue_usd`, or null if the plan is not in `prices`."""
    price_list = prices.select(
        col("plan_type").alias("to_plan"), col("price_usd").alias("revenue_usd")
    )
    priced = join_dimension(
        changes.distinct(),
        price_list,
        ["to_plan"],
        spread_by="change_id",
        hot_keys_from=changes,
    )
    return priced.select("change_id", *SUBSCRIPTIONS.names)


def price_subscriptions(
    changes: DataFrame, prices: DataFrame, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return a snapshot of priced plan changes at `as_of`, excluding later changes and nulling later churn dates."""
    return with_price(changes.filter(col("change_date") <= as_of), prices).withColumn(
        "churn_date", when(col("churn_date") <= as_of, col("churn_date"))
    )


def signup_events(users: DataFrame) -> DataFrame:
    """Generate one `account_created` event per user, at midnight of the signup date."""
    return users.select(
        "user_id",
        "product",
        lit(ACCOUNT_CREATED).alias("event_name"),
        day_start("signup_date").alias("event_timestamp"),
        lit(None).cast("string").alias("session_id"),
        lit(None).cast("long").alias("turn_number"),
        json_object(*SIGNUP_PROPERTIES).alias("properties"),
    )


def session_events(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Explode each active session into start, message, feature usage and end events.

    Sessions are read once and expanded into numbered slots. Positive slots are message turns;
    slots -2, -1 and 0 are the start, feature and end events, which each occur at most once.
    """
    start_slot, feature_slot, end_slot = -2, -1, 0
    slot = col("slot")
    feature = col("features_used")
    last_slot = greatest("message_count", lit(end_slot))
    chunk_end = least(col("stretch") + (TURNS_PER_CHUNK - 1), last_slot)
    facts = (
        active_sessions(sessions)
        .select(*SESSIONS.names)
        .drop("session_date", "session_type")
    )
    # Fix the partition count so AQE cannot coalesce by size: a chunk is one small row but may yield many events.
    num_partitions = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (
        join_dimension(
            facts,
            users.select("user_id", "platform"),
            ["user_id"],
            spread_by="session_id",
        )
        .distinct()
        .withColumn(
            "stretch",
            explode(sequence(lit(start_slot), last_slot, lit(TURNS_PER_CHUNK))),
        )
        .repartition(num_partitions, "session_id", "stretch")
        .withColumn("slot", explode(sequence("stretch", chunk_end)))
        .filter((slot != feature_slot) | (feature != ""))
        .filter((slot != end_slot) | col("duration_seconds").isNotNull())
    )

    def choose_by_slot(
        start: object, feature_use: object, end: object, message: object
    ) -> Column:
        cases = (
            when(slot == start_slot, start)
            .when(slot == feature_slot, feature_use)
            .when(slot == end_slot, end)
        )
        return cases.otherwise(message)

    offset_seconds = choose_by_slot(
        0, SECONDS_TO_FEATURE, col("duration_seconds"), (slot - 1) * SECONDS_PER_TURN
    )
    message_feature = when(slot == FEATURE_TURN, feature).otherwise("")
    properties = choose_by_slot(
        json_object("days_since_signup", "platform"),
        json_object(feature.alias("feature_name")),
        json_object(
            "duration_seconds", col("message_count").alias("messages_in_session")
        ),
        json_object(slot.alias("turn_number"), message_feature.alias("feature_used")),
    )
    return slots.select(
        "user_id",
        "product",
        choose_by_slot(
            SESSION_STARTED, FEATURE_USED, SESSION_ENDED, MESSAGE_SENT
        ).alias("event_name"),
        (col("session_start") + seconds(offset_seconds)).alias("event_timestamp"),
        "session_id",
        when(slot > end_slot, slot).alias("turn_number"),
        properties.alias("properties"),
    )


def event_log(*event_dfs: DataFrame) -> DataFrame:
    """Union events from multiple sources into one schema and add an `event_id`.

    The ID concatenates the event's natural key, so it is deterministic and unique without a counter
    or a hash.
    """
    natural_key = concat_ws(
        ":",
        "event_name",
        zero_if_null("turn_number"),
        coalesce("session_id", "user_id"),
    )
    return union_all(event_dfs).select(natural_key.alias("event_id"), "*")
