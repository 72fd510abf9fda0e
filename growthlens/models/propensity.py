"""Propensity models for becoming a power user, upgrading and churning.

Each model trains on an earlier period and scores a later one, using point-in-time features to
avoid leakage. The model and its scores are published together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from growthlens.domain import (
    ACTIVE_SESSION,
    CHURNED_DAYS,
    FREE_PLAN,
    POWER_USER,
    REPORT_DATE,
)
from growthlens.functions.numeric import count_distinct_small, is_true, safe_divide
from growthlens.models.classifier import (
    fit_category_encoder,
    fit_classifier,
    save_and_reload,
    with_score,
)
from growthlens.operators.activity import (
    distinct_active_sessions,
    sessions_near_signup,
    filter_started_by,
)
from growthlens.runtime import cached
from growthlens.sources.publishing import materialize, publishing, table_path

# Account attributes available at signup.
SIGNUP_ATTRIBUTES = (
    "product",
    "plan_type",
    "country",
    "platform",
    "signup_source",
    "ab_variant",
)

# Inclusive ends, in days after signup, of the early models' feature window and of the upgrade label window.
EARLY_DAY = 3
UPGRADE_DAY = 30

# Lookback window: users with a session in this many days up to the cutoff are churn candidates.
RECENT_DAYS = 28


def power_user_early_model(
    users: DataFrame,
    sessions: DataFrame,
    target: str,
    *,
    scored_from: date = date(2026, 3, 1),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Score power-user propensity from early usage for signups since `scored_from`, training on earlier signups."""
    eligible = users.filter(
        col("signup_date") <= as_of - timedelta(days=EARLY_DAY)
    ).withColumns(
        {
            "is_power_user": col("segment") == POWER_USER,
            "is_scored": col("signup_date") >= scored_from,
        }
    )
    examples = eligible.join(_early_usage(eligible, sessions), "user_id", "left")
    return _train_and_score(examples, "is_power_user", SIGNUP_ATTRIBUTES, target)


def upgrade_propensity_model(
    users: DataFrame,
    sessions: DataFrame,
    subscriptions: DataFrame,
    target: str,
    *,
    scored_from: date = date(2026, 2, 1),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Score propensity to upgrade by `UPGRADE_DAY` for signups since `scored_from` still free after `EARLY_DAY`."""
    first_payments = subscriptions.groupBy("user_id").agg(
        F.min("change_date").alias("first_paid_on")
    )
    signup_date = col("signup_date")
    days_to_upgrade = datediff("first_paid_on", "signup_date")
    eligible = users.filter(
        (col("plan_type") == FREE_PLAN)
        & (signup_date <= as_of - timedelta(days=UPGRADE_DAY))
    )
    candidates = (
        eligible.join(first_payments, "user_id", "left")
        .join(_early_usage(eligible, sessions), "user_id", "left")
        .filter(~is_true(days_to_upgrade <= EARLY_DAY))
        .withColumns(
            {
                "upgraded": is_true(days_to_upgrade <= UPGRADE_DAY),
                "is_scored": signup_date >= scored_from,
            }
        )
    )
    attributes = [name for name in SIGNUP_ATTRIBUTES if name != "plan_type"]
    return _train_and_score(candidates, "upgraded", attributes, target)


def churn_risk_model(
    users: DataFrame,
    sessions: DataFrame,
    target: str,
    *,
    training_cutoff: date = date(2026, 2, 28),
    scoring_cutoff: date = date(2026, 3, 31),
) -> DataFrame:
    """Score churn risk (no session in the next `CHURNED_DAYS`) for users recently active at `scoring_cutoff`."""
    if (scoring_cutoff - training_cutoff).days < CHURNED_DAYS:
        raise ValueError(
            f"Training labels are only known {CHURNED_DAYS} days after the training cutoff."
        )
    days_ago = datediff("cutoff", "activity_date")

    def mask_after_cutoff(value: Column) -> Column:
        return when(days_ago >= 0, value)

    def average_per_session(value: Column) -> Column:
        return safe_divide(
            F.sum(mask_after_cutoff(value)), F.sum(mask_after_cutoff(col("sessions")))
        )

    measures = {
        "idle_days": F.min(mask_after_cutoff(days_ago)),
        "active_days": count(mask_after_cutoff(days_ago)),
        **{
            f"active_days_of_{lookback}": count_if(days_ago.between(0, lookback - 1))
            for lookback in (7, 14, RECENT_DAYS)
        },
        "recent_sessions": F.sum(
            when(days_ago.between(0, RECENT_DAYS - 1), col("sessions"))
        ),
        "messages_per_session": average_per_session(col("messages")),
        "feature_share": average_per_session(col("feature_sessions")),
    }
    candidates = (
        _usage_by_day(
            filter_started_by(sessions, scoring_cutoff + timedelta(days=CHURNED_DAYS))
        )
        .withColumn("cutoff", explode(lit([training_cutoff, scoring_cutoff])))
        .groupBy("user_id", "cutoff")
        .agg(
            bool_or(days_ago.between(0, RECENT_DAYS - 1)).alias("is_candidate"),
            (~bool_or(days_ago.between(-CHURNED_DAYS, -1))).alias("churned"),
            *_log_scale_features(measures),
        )
        .filter("is_candidate")
        .join(users, "user_id")
        .select(
            "*",
            *_log_scale_features({"account_age": datediff("cutoff", "signup_date")}),
        )
        .withColumn("is_scored", col("cutoff") == scoring_cutoff)
    )
    return _train_and_score(candidates, "churned", SIGNUP_ATTRIBUTES, target)


def _usage_by_day(sessions: DataFrame) -> DataFrame:
    """Aggregate deduplicated active sessions per user and `activity_date`."""
    return (
        distinct_active_sessions(
            sessions, "user_id", "activity_date", "feature_name", "message_count"
        )
        .groupBy("user_id", "activity_date")
        .agg(
            count("*").alias("sessions"),
            count("feature_name").alias("feature_sessions"),
            F.sum("message_count").alias("messages"),
        )
    )


def _early_usage(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build usage features for `users` from signup to `EARLY_DAY`. Bounces contribute only to the bounce count."""
    day = col("day")
    is_active = col("session_type") == ACTIVE_SESSION
    messages = when(is_active, col("message_count"))
    minutes = when(is_active, col("duration_seconds") / 60)
    measures = {
        "sessions": count_if(is_active),
        "bounces": count_if(~is_active),
        "feature_sessions": count_if(is_active & (col("features_used") != "")),
        "messages": F.sum(messages),
        "minutes": F.sum(minutes),
        "messages_per_session": avg(messages),
        "minutes_per_session": avg(minutes),
        "active_days": count_distinct_small(when(is_active, day)),
        "last_active_day": F.max(when(is_active, day)),
    }
    usage_cols = ("session_type", "features_used", "message_count", "duration_seconds")
    early_sessions = sessions_near_signup(
        users, sessions, day.between(0, EARLY_DAY), *usage_cols
    )
    return early_sessions.groupBy("user_id").agg(*_log_scale_features(measures))


def _log_scale_features(measures: Mapping[str, Column]) -> list[Column]:
    """Log-transform `measures` to dampen outliers from automated accounts. Null and negative values become zero."""
    return [
        log1p(greatest(value, lit(0))).alias(f"log_{name}")
        for name, value in measures.items()
    ]


def _train_and_score(
    examples: DataFrame, label_col: str, attributes: Sequence[str], target: str
) -> DataFrame:
    """Train on labelled examples that are not `is_scored`, score those that are, and publish the model and scores."""
    numeric_cols = [name for name in examples.columns if name.startswith("log_")]
    examples = examples.select(
        "user_id", "is_scored", label_col, *attributes, *numeric_cols
    ).fillna(0.0, numeric_cols)
    with cached(examples), publishing(examples.sparkSession, target) as output_dir:
        training = examples.filter(~col("is_scored") & col(label_col).isNotNull())
        encoder = fit_category_encoder(training, attributes)
        model = fit_classifier(
            training,
            label_col,
            numeric=numeric_cols,
            vectors=["categories"],
            encoders=[encoder],
        )
        scored = with_score(
            save_and_reload(model, output_dir), examples.filter("is_scored")
        )
        return materialize(
            scored.select("user_id", label_col, "score"),
            table_path(output_dir, "scores"),
        )
